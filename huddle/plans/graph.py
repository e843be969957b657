"""The property graph of players, teams, colleges, seasons, draft classes and games.

Every vertex label and edge type is one typed table; a vertex is identified by (label, key) and
an edge by (type, source key, target key[, extra key]). For traversals the typed tables are
unioned into `vertices(id, label, key, props)` and `edges(src, dst, type, props)` with
`id = label ':' key`, so Season 2020 and DraftClass 2020 stay apart.

Construction rules:
  * one element per key; several input rows with one key give the values of one of them;
  * facts about unknown players or games are dropped (semi joins), so no edge dangles;
  * teams, seasons and draft classes named by an edge are created as bare vertices when missing,
    and a bare vertex never replaces a full one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from huddle.operators.joins import lookup_join
from huddle.sources.lake import Lake

# label -> key column of its typed table
VERTEX_KEYS = {
    "Player": "player_id",
    "College": "name",
    "Team": "abbreviation",
    "Season": "year",
    "DraftClass": "year",
    "Game": "game_id",
}

# edge type -> (source label, source column, target label, target column, extra key columns)
EDGE_SPECS = {
    "ATTENDED": ("Player", "player_id", "College", "college", []),
    "COMPETED_IN": ("Player", "player_id", "DraftClass", "year", []),
    "DRAFTED_BY": ("Player", "player_id", "Team", "team", []),
    "PLAYED_IN": ("Team", "team", "Season", "season", []),
    "HOME_IN": ("Team", "team", "Game", "game_id", []),
    "AWAY_IN": ("Team", "team", "Game", "game_id", []),
    "SNAPPED_IN": ("Player", "player_id", "Game", "game_id", []),
    "INJURED_DURING": ("Player", "player_id", "Season", "season", []),
    "SELECTED_IN_DRAFT": ("Player", "player_id", "DraftClass", "season", []),
    "CONTRACTED_BY": ("Player", "player_id", "Team", "team", ["year_signed"]),
}


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the values of one of the rows with that key (the least row, so reruns agree)."""
    props = [c for c in df.columns if c not in keys]
    if not props:
        return df.select(*keys).distinct()
    best = F.min(F.struct(*[F.col(c) for c in props])).alias("__row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("__row")[c].alias(c) for c in props])


@dataclass
class GraphTables:
    """Typed vertex tables by label and edge tables by type."""

    vertices: dict[str, DataFrame] = field(default_factory=dict)
    edges: dict[str, DataFrame] = field(default_factory=dict)

    def add_bare(self, label: str, keys: DataFrame) -> None:
        """Add vertices for keys that have none yet; existing vertices keep their properties."""
        key = VERTEX_KEYS[label]
        keys = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
        if label not in self.vertices:
            self.vertices[label] = keys
            return
        current = self.vertices[label]
        missing = keys.join(current.select(key), key, "left_anti")
        self.vertices[label] = current.unionByName(missing, allowMissingColumns=True)


def player_vertices(master: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Player vertices from the master (height/weight mapped), College vertices and ATTENDED edges."""
    players = one_per_key(
        master.select(
            "player_id", "player_name", "position", "team", "first_season", "last_season",
            F.col("height").cast("double").alias("height_in"), F.col("weight").cast("double").alias("weight_lbs"),
            "college",
        ).where(F.col("player_id").isNotNull()),
        ["player_id"],
    )
    colleges = players.where(F.col("college").isNotNull()).select(F.col("college").alias("name")).distinct()
    attended = players.where(F.col("college").isNotNull()).select("player_id", "college")
    return players, colleges, attended


def prospect_vertices(prospects: DataFrame) -> dict[str, DataFrame]:
    """Fallback graph from combine prospects (used when no master exists); key = player id where known, else name."""
    known_id = F.col("player_id") if "player_id" in prospects.columns else F.lit(None)
    src = prospects.withColumn("player_key", F.coalesce(known_id, F.col("player_name")))
    src = src.where(F.col("player_key").isNotNull())
    players = one_per_key(
        src.select("player_key", "player_name", "position", "height_in", "weight_lbs", "forty_yard", "bench_reps"),
        ["player_key"],
    )
    attended = one_per_key(
        src.where(F.col("school").isNotNull()).select(F.col("player_key").alias("player_id"), F.col("school").alias("college")),
        ["player_id", "college"],
    )
    competed = one_per_key(
        src.where(F.col("draft_year").isNotNull()).select(F.col("player_key").alias("player_id"), F.col("draft_year").alias("year")),
        ["player_id", "year"],
    )
    drafted = one_per_key(
        src.where(F.col("draft_team").isNotNull()).select(
            F.col("player_key").alias("player_id"), F.col("draft_team").alias("team"),
            F.col("draft_round").alias("round"), F.col("draft_pick").alias("pick"), F.col("draft_year").alias("year"),
        ),
        ["player_id", "team"],
    )
    return {"players": players, "attended": attended, "competed": competed, "drafted": drafted}


def team_vertices(master_teams: DataFrame) -> DataFrame:
    """One Team vertex per franchise code (historical codes are their own vertices)."""
    return one_per_key(
        master_teams.select(
            F.col("team_id").alias("abbreviation"), F.col("team_name").alias("full_name"), "conference", "division",
            "is_active", F.col("primary_color").alias("color"), F.col("secondary_color").alias("color2"),
        ).where(F.col("abbreviation").isNotNull()),
        ["abbreviation"],
    )


def team_season_edges(team_stats: DataFrame) -> DataFrame:
    """PLAYED_IN edges (team -> season) carrying the season record; codes as written."""
    return one_per_key(
        team_stats.where(F.col("team").isNotNull() & F.col("season").isNotNull()).select(
            "team", "season", "wins", "losses", "ties", "points_scored", "points_allowed", "score_differential",
            "win_pct", "point_diff_per_game",
        ),
        ["team", "season"],
    )


def game_tables(master_games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Game vertices and HOME_IN / AWAY_IN edges (one per team, game and type)."""
    games = one_per_key(
        master_games.where(F.col("game_id").isNotNull()).select(
            "game_id", "season", "week", "game_type", "home_team", "away_team", "home_score", "away_score",
            "result", "stadium",
        ),
        ["game_id"],
    )
    sides = master_games.where(F.col("game_id").isNotNull()).select(
        "game_id",
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.lit("HOME_IN").alias("type"),
                         F.col("home_score").alias("score"), F.col("result").alias("result")),
                F.struct(F.col("away_team").alias("team"), F.lit("AWAY_IN").alias("type"),
                         F.col("away_score").alias("score"), F.lit(None).cast("int").alias("result")),
            )
        ),
    )
    edges = one_per_key(sides.where(F.col("team").isNotNull()).select("team", "game_id", "type", "score", "result"),
                        ["team", "game_id", "type"])
    return games, edges


def known(df: DataFrame, col: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose `col` is a key of `keys` (a semi join; unknown or null ids are dropped)."""
    return lookup_join(df.where(F.col(col).isNotNull()), keys.select(F.col(key).alias(col)).distinct(), [col], "left_semi")


def snap_edges(snaps: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """SNAPPED_IN edges for resolved snap rows of known players and games, all game types."""
    rows = known(known(snaps, "player_id", players, "player_id"), "game_id", games, "game_id")
    return one_per_key(rows.select("player_id", "game_id", "offense_snaps", "defense_snaps", "st_snaps",
                                   F.col("offense_pct").cast("double")), ["player_id", "game_id"])


def injury_edges(injuries: DataFrame, players: DataFrame) -> DataFrame:
    """One INJURED_DURING edge per known player and season, whatever the report status."""
    rows = known(injuries.where(F.col("season").isNotNull()), "player_id", players, "player_id")
    return one_per_key(
        rows.select("player_id", "season", "report_status", "practice_status",
                    F.col("report_primary_injury").alias("primary_injury"), "week"),
        ["player_id", "season"],
    )


def draft_edges(draft_value: DataFrame, players: DataFrame) -> DataFrame:
    """SELECTED_IN_DRAFT edges (player -> draft class) with pick details and value scores."""
    rows = known(draft_value.where(F.col("season").isNotNull()), "player_id", players, "player_id")
    return one_per_key(
        rows.select("player_id", "season", "round", "pick", "team", "car_av", "draft_value_score", "draft_value_percentile"),
        ["player_id", "season"],
    )


def contract_edges(contracts: DataFrame, players: DataFrame) -> DataFrame:
    """CONTRACTED_BY edges per (player, team, signing year); a null year is one key value of its own."""
    team = F.col("team") if "team" in contracts.columns else F.col("team_abbr")
    rows = known(contracts.withColumn("team", team).where(F.col("team").isNotNull()), "player_id", players, "player_id")
    return one_per_key(
        rows.select("player_id", "team", "year_signed", F.col("cap_hit").cast("double"), F.col("apy").cast("double"),
                    F.col("guaranteed").cast("double"), F.col("years").cast("int")),
        ["player_id", "team", "year_signed"],
    )


def build_graph_tables(
    master: DataFrame | None,
    master_teams: DataFrame | None,
    master_games: DataFrame | None,
    team_stats: DataFrame | None,
    snaps: DataFrame | None,
    injuries: DataFrame | None,
    draft_value: DataFrame | None,
    contracts: DataFrame | None,
    prospects: DataFrame | None = None,
) -> GraphTables:
    """All typed vertex and edge tables; the prospect fallback replaces the master when it is absent."""
    g = GraphTables()
    if master is not None:
        players, colleges, attended = player_vertices(master)
        g.vertices["Player"] = players
        g.vertices["College"] = colleges
        g.edges["ATTENDED"] = attended
    elif prospects is not None:
        fb = prospect_vertices(prospects)
        g.vertices["Player"] = fb["players"].withColumnRenamed("player_key", "player_id")
        g.edges["ATTENDED"] = fb["attended"]
        g.add_bare("College", fb["attended"].select("college"))
        g.edges["COMPETED_IN"] = fb["competed"]
        g.add_bare("DraftClass", fb["competed"].select("year"))
        g.edges["DRAFTED_BY"] = fb["drafted"]
    if master_teams is not None:
        g.vertices["Team"] = team_vertices(master_teams)
    if "DRAFTED_BY" in g.edges:
        g.add_bare("Team", g.edges["DRAFTED_BY"].select("team"))
    if master_games is not None:
        games, sides = game_tables(master_games)
        g.vertices["Game"] = games
        g.edges["HOME_IN"] = sides.where(F.col("type") == "HOME_IN").drop("type")
        g.edges["AWAY_IN"] = sides.where(F.col("type") == "AWAY_IN").drop("type")
        g.add_bare("Team", sides.select("team"))
    if team_stats is not None:
        ts = team_season_edges(team_stats)
        g.edges["PLAYED_IN"] = ts
        g.add_bare("Team", ts.select("team"))
        g.add_bare("Season", ts.select("season"))
    players = g.vertices.get("Player")
    if players is not None:
        if snaps is not None and "Game" in g.vertices:
            g.edges["SNAPPED_IN"] = snap_edges(snaps, players, g.vertices["Game"])
        if injuries is not None:
            inj = injury_edges(injuries, players)
            g.edges["INJURED_DURING"] = inj
            g.add_bare("Season", inj.select("season"))
        if draft_value is not None:
            dr = draft_edges(draft_value, players)
            g.edges["SELECTED_IN_DRAFT"] = dr
            g.add_bare("DraftClass", dr.select("season"))
        if contracts is not None:
            ct = contract_edges(contracts, players)
            g.edges["CONTRACTED_BY"] = ct
            g.add_bare("Team", ct.select("team"))
    return g


def _prop_value(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        col = F.when(~F.isnan(col) & ~F.col(c).isin(float("inf"), float("-inf")), col)
    return col.cast("string")


def _props(df: DataFrame, cols: list[str]) -> Column:
    if not cols:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for c in cols for x in (F.lit(c), _prop_value(df, c))])


def vertex_id(label: str, key: Column) -> Column:
    return F.concat(F.lit(label + ":"), key.cast("string"))


def unify(g: GraphTables) -> tuple[DataFrame, DataFrame]:
    """Union the typed tables into vertices(id, label, key, props) and edges(src, dst, type, props)."""
    vs = None
    for label, df in g.vertices.items():
        key = VERTEX_KEYS[label]
        props = [c for c in df.columns if c != key]
        part = df.select(
            vertex_id(label, F.col(key)).alias("id"), F.lit(label).alias("label"),
            F.col(key).cast("string").alias("key"), _props(df, props).alias("props"),
        )
        vs = part if vs is None else vs.unionByName(part)
    es = None
    for etype, df in g.edges.items():
        src_label, src_col, dst_label, dst_col, _extra = EDGE_SPECS[etype]
        props = [c for c in df.columns if c not in (src_col, dst_col)]
        part = df.select(
            vertex_id(src_label, F.col(src_col)).alias("src"), vertex_id(dst_label, F.col(dst_col)).alias("dst"),
            F.lit(etype).alias("type"), _props(df, props).alias("props"),
        )
        es = part if es is None else es.unionByName(part)
    return vs, es


def write_graph(lake: Lake, g: GraphTables, zone: str = "graph") -> GraphTables:
    """Store typed tables (one dataset per label and edge type) plus the unified tables, partitioned by label/type.

    Returns the typed tables read back from storage, so later traversals start from stored data.
    """
    stored = GraphTables()
    for label, df in g.vertices.items():
        stored.vertices[label] = lake.write(df, zone, f"vertex_{label}")
    for etype, df in g.edges.items():
        stored.edges[etype] = lake.write(df, zone, f"edge_{etype}")
    vs, es = unify(stored)
    lake.write(vs, zone, "vertices", partition_by=["label"])
    lake.write(es, zone, "edges", partition_by=["type"])
    return stored


def read_graph_tables(lake: Lake, zone: str = "graph") -> GraphTables:
    """The typed vertex and edge tables of a stored graph."""
    g = GraphTables()
    for name in lake.datasets(zone):
        if name.startswith("vertex_"):
            g.vertices[name[len("vertex_"):]] = lake.read(zone, name)
        elif name.startswith("edge_"):
            g.edges[name[len("edge_"):]] = lake.read(zone, name)
    return g


def read_graph(lake: Lake, zone: str = "graph") -> tuple[DataFrame, DataFrame]:
    return lake.read(zone, "vertices"), lake.read(zone, "edges")


def graph_summary(g: GraphTables) -> DataFrame:
    """One row per label or edge type: kind, name, rows."""
    parts = []
    for label, df in g.vertices.items():
        parts.append(df.select(F.lit("vertex").alias("kind"), F.lit(label).alias("name")))
    for etype, df in g.edges.items():
        parts.append(df.select(F.lit("edge").alias("kind"), F.lit(etype).alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows"))
