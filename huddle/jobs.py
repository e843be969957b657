"""Named jobs over a landing folder of raw feeds.

Every job takes the session and the landing folder (one `<feed>.parquet` per raw feed), builds
what it needs lazily from the raw tables, writes its declared outputs into a fresh lake below the
session's lake root (`huddle.lake.root`, else the checkpoint folder) and returns its result as a
DataFrame. Keyword arguments carry each job's parameters; their defaults are the standard report.

Raw feeds: rosters, snap_counts, weekly_stats, injury_reports, draft_picks, player_contracts,
player_crosswalk, schedules, franchises, combine_exports (HTML exports) and team_statistics.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.text import athletic_group, canonical_team, durability_group, name_key, resolver_group
from huddle.functions.vocab import (
    ATHLETIC_GROUPS,
    DURABILITY_GROUPS,
    NAME_SUFFIXES,
    RELOCATED_CODES,
    RESOLVER_GROUPS,
    TEAM_ALIASES,
)
from huddle.operators import careers, cleaning, features, masters, peers, resolve, serving, upsert
from huddle.operators.joins import lookup_join
from huddle.plans import graph as graphs
from huddle.plans import lake_build, traversal
from huddle.plans.tables import RESOLVER_ARGS, Tables
from huddle.session import code_digest, ship_package
from huddle.sources import feeds, fs, sinks, views
from huddle.sources.lake import CURATED, STAGED, Lake, Landing, session_lake_root

POSITION_FEEDS = ["rosters", "snap_counts", "weekly_stats", "injury_reports", "draft_picks", "player_contracts"]
NAME_COLUMNS = [
    ("rosters", "full_name"), ("snap_counts", "player"), ("injury_reports", "full_name"),
    ("draft_picks", "pfr_player_name"), ("player_contracts", "player"),
]
TEAM_COLUMNS = [
    ("rosters", "team"), ("snap_counts", "team"), ("injury_reports", "team"), ("draft_picks", "team"),
    ("player_contracts", "team"), ("schedules", "home_team"), ("schedules", "away_team"), ("team_statistics", "team"),
]


# ---- reference SQL ------------------------------------------------------------------------------
# DuckDB SQL over the raw feeds (each registered as a view under its name), stating the result of
# the job beside which it stands, where plain SQL can state it. The tests compare the jobs with it.

def _sql_map(expr: str, mapping: dict, default: str) -> str:
    """A SQL CASE that looks `expr` up in a literal mapping, else `default`."""
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {expr} {whens} ELSE {default} END"


def _sql_team(col: str) -> str:
    return _sql_map(f"upper({col})", TEAM_ALIASES, f"upper({col})")


def _sql_strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


_STAGED_COMBINE_SQL = r"""
combine_rows AS (
    SELECT export_id, unnest(regexp_extract_all(
        CASE WHEN regexp_matches(tbl, '(?is)<tbody\b')
             THEN array_to_string(regexp_extract_all(tbl, '(?is)<tbody\b[^>]*>(.*?)</tbody\s*>', 1), '')
             ELSE regexp_replace(tbl, '(?is)<thead\b.*?</thead\s*>', '', 'g') END,
        '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)) AS tr
    FROM (SELECT export_id,
                 regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?</table\s*>', 0) AS tbl
          FROM combine_exports)
),
combine_cells AS (
    SELECT export_id, list_transform(
        regexp_extract_all(tr, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>', 1),
        lambda c: nullif(trim(regexp_replace(
            replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'),
                '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', chr(39)), '&amp;', '&'),
            '\s+', ' ', 'g')), '')) AS cells
    FROM combine_rows
),
combine_typed AS (
    SELECT export_id, cells, string_split(cells[13], '/') AS dp FROM combine_cells
),
combine AS (
    SELECT CAST(export_id AS BIGINT) AS export_id,
           cells[1] AS player_name, cells[2] AS position, cells[3] AS school,
           CASE WHEN regexp_matches(cells[5], '^\s*(\d+)-(\d+)')
                THEN 12 * CAST(regexp_extract(cells[5], '^\s*(\d+)-(\d+)', 1) AS DOUBLE)
                     + CAST(regexp_extract(cells[5], '^\s*(\d+)-(\d+)', 2) AS DOUBLE) END AS height_in,
           TRY_CAST(cells[6] AS DOUBLE) AS weight_lbs, TRY_CAST(cells[7] AS DOUBLE) AS forty_yard,
           TRY_CAST(cells[8] AS DOUBLE) AS vertical_in, TRY_CAST(cells[9] AS DOUBLE) AS bench_reps,
           TRY_CAST(cells[10] AS DOUBLE) AS broad_jump_in, TRY_CAST(cells[11] AS DOUBLE) AS three_cone,
           TRY_CAST(cells[12] AS DOUBLE) AS shuttle,
           CASE WHEN len(dp) >= 4 THEN trim(dp[1]) END AS draft_team,
           CASE WHEN len(dp) >= 4 THEN trim(dp[2]) END AS draft_round,
           CASE WHEN len(dp) >= 4 THEN TRY_CAST(regexp_extract(dp[3], '(\d+)', 1) AS INTEGER) END AS draft_pick,
           CASE WHEN len(dp) >= 4 THEN TRY_CAST(regexp_extract(dp[4], '(\d{4})', 1) AS INTEGER) END AS draft_year
    FROM combine_typed
)"""

_PROSPECT_COLUMNS_SQL = (
    "player_name, position, school, height_in, weight_lbs, forty_yard, vertical_in, bench_reps, "
    "broad_jump_in, three_cone, shuttle, draft_team, draft_round, draft_pick, draft_year"
)

_MASTER_PLAYERS_CTE_SQL = (
    "master AS (SELECT gsis_id AS player_id, "
    + ", ".join(
        f"arg_max({src}, ({'season'}, {src})) FILTER (WHERE {src} IS NOT NULL) AS {out}"
        for src, out in masters.PLAYER_ATTRIBUTES
    )
    + ", CAST(min(season) AS INTEGER) AS first_season, CAST(max(season) AS INTEGER) AS last_season, "
    + ", ".join(f"arg_max({c}, (season, {c})) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in masters.OUTSIDE_IDS)
    + " FROM rosters WHERE gsis_id IS NOT NULL GROUP BY gsis_id)"
)

_TEAM_STATS_CTE_SQL = """team_stats AS (
    SELECT *,
           CASE WHEN wins + losses + ties <> 0 THEN (wins + 0.5 * ties) / (wins + losses + ties) END AS win_pct,
           CASE WHEN wins + losses + ties <> 0 THEN score_differential / (wins + losses + ties) END AS point_diff_per_game
    FROM team_statistics)"""


def _open(spark: SparkSession, source_dir: str) -> tuple[Landing, Tables, Lake]:
    ship_package(spark)
    landing = Landing(spark, source_dir)
    return landing, Tables(landing.read, landing.exists), Lake.fresh(spark)


STAGED_YEARS = (2010, 2024)


def _staged(spark: SparkSession, source_dir: str, feed: str, years: tuple[int, int]) -> tuple[Lake, DataFrame]:
    """A fresh lake holding the staged copy of one feed, from the first to the last season of `years`."""
    landing, _, lake = _open(spark, source_dir)
    df = feeds.season_window(landing.read(feed), feed, *years)
    return lake, lake.write(df, STAGED, feed)


# ---- staging and masters ----------------------------------------------------------------------

STAGED_COMBINE_SQL = "WITH " + _STAGED_COMBINE_SQL + " SELECT * FROM combine"


def stage_combine_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every combine HTML export into typed prospect rows and write the staged combine table."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.combine, STAGED, "combine")


STAGED_TEAM_STATISTICS_SQL = "WITH " + _TEAM_STATS_CTE_SQL + " SELECT * FROM team_stats"


def stage_team_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the team statistics feed, add win rate and point differential per game, write it staged."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.team_stats, STAGED, "team_statistics")


STAGED_FEED_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, count(*) AS rows_written, 'ok' AS status FROM {feed}" + (f" WHERE {where}" if where else "")
    for feed, where in [
        ("rosters", "season BETWEEN 2010 AND 2024"), ("weekly_stats", "season BETWEEN 2010 AND 2024"),
        ("schedules", "season BETWEEN 2010 AND 2024"), ("snap_counts", "season BETWEEN 2012 AND 2024"),
        ("injury_reports", "season BETWEEN 2010 AND 2024"), ("draft_picks", "season BETWEEN 1980 AND 2024"),
        ("player_contracts", None), ("player_crosswalk", None), ("franchises", None),
    ]
)


def stage_feeds(spark: SparkSession, source_dir: str, start_year: int = 2010, end_year: int = 2024) -> DataFrame:
    """Stage every landed feed within its season bounds; one status row per feed."""
    landing, _, lake = _open(spark, source_dir)
    return lake_build.stage_feeds(landing, lake, start_year, end_year)


CHARTING_FEED_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, count(*) AS rows_written, 'ok' AS status FROM {feed} WHERE season BETWEEN {first} AND 2024"
    for feed, first in [("depth_charts", 2010), ("tracking_stats", 2016), ("advanced_stats", 2018), ("play_charting", 2022)]
)


def stage_charting_feeds(spark: SparkSession, source_dir: str, start_year: int = 2010, end_year: int = 2024) -> DataFrame:
    """Stage depth charts, tracking, advanced and play-charting feeds within their season bounds; one status row per feed."""
    landing, _, lake = _open(spark, source_dir)
    return lake_build.stage_feeds(landing, lake, start_year, end_year, feeds.CHARTING_BOUNDS)


def ingest_team_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Stage team-season statistics from a CSV file with a header; one of under 56 columns fails and writes nothing."""
    ship_package(spark)
    stats = feeds.stage_team_statistics(feeds.read_team_statistics_csv(spark, csv_path))
    return Lake.fresh(spark).write(stats, STAGED, "team_statistics")


SEASON_PARTITION_REWRITE_SQL = """
SELECT * FROM snap_counts WHERE season IN (2023, 2024)
UNION ALL
SELECT * FROM snap_counts WHERE season NOT IN (2023, 2024) AND week <= 10
"""


def write_season_partitions(spark: SparkSession, source_dir: str, seasons: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """Replace only the listed seasons of a season-partitioned snap table; other seasons stay as stored.

    The stored table starts as the snap rows of weeks 1-10; then all rows of the listed seasons replace theirs.
    """
    landing, _, lake = _open(spark, source_dir)
    snaps = landing.read("snap_counts")
    lake.write(snaps.where(F.col("week") <= 10), STAGED, "snap_counts_by_season", partition_by=["season"])
    lake.replace_partitions(
        snaps.where(F.col("season").isin(*seasons)), STAGED, "snap_counts_by_season", "season", list(seasons)
    )
    stored = lake.read(STAGED, "snap_counts_by_season")
    return stored.select("game_id", F.col("season").cast("int").alias("season"),
                         *[c for c in stored.columns if c not in ("game_id", "season")])


MASTER_PLAYERS_SQL = "WITH " + _MASTER_PLAYERS_CTE_SQL + " SELECT * FROM master"


def master_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master row per rostered player; writes curated master_players."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.master_players, CURATED, "master_players")


MASTER_TEAMS_SQL = f"""
SELECT team_abbr AS team_id, team_name, team_nick, team_conf AS conference, team_division AS division,
       team_color AS primary_color, team_color2 AS secondary_color,
       team_abbr NOT IN ({", ".join(repr(c) for c in RELOCATED_CODES)}) AS is_active,
       {_sql_map("team_abbr", TEAM_ALIASES, "team_abbr")} AS canonical_abbr
FROM franchises
"""


def master_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master row per franchise code; writes curated master_teams."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.master_teams, CURATED, "master_teams")


MASTER_GAMES_SQL = f"""
SELECT game_id, season, week, game_type, gameday, gametime,
       {_sql_team("home_team")} AS home_team, {_sql_team("away_team")} AS away_team,
       home_score, away_score, result, total, overtime, stadium, roof, surface, temp, wind,
       away_coach, home_coach, referee, div_game, spread_line, total_line
FROM schedules WHERE game_id IS NOT NULL
"""


def master_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master game table with canonical team codes; writes curated master_games."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.master_games, CURATED, "master_games")


LEGACY_PLAYERS_SQL = "WITH " + _STAGED_COMBINE_SQL + f" SELECT {_PROSPECT_COLUMNS_SQL} FROM combine"


def publish_legacy_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the two files and publish them as curated player_profiles and team_performance."""
    landing, _, lake = _open(spark, source_dir)
    lake_build.stage_files(landing, lake)
    lake_build.publish_legacy_tables(lake)
    return lake.read(CURATED, "player_profiles")


def run_ingestion(spark: SparkSession, source_dir: str, years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Stage files and feeds and publish the legacy tables; one row per table written."""
    landing, _, lake = _open(spark, source_dir)
    return lake_build.run_ingestion(landing, lake, *years)


def build_lake(spark: SparkSession, source_dir: str, years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """The whole batch; one row per curated table with its row count.

    The lake lives below the session's lake root, named by a digest of the inputs, where
    `lake_inventory` and `scan_lake_views` find it.
    """
    _, summary = _built_lake(spark, source_dir, years, rebuild=True)
    return summary


def resume_lake_build(spark: SparkSession, source_dir: str, years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Rebuild masters, resolution, features and legacy tables of the lake that `build_lake` staged from these inputs.

    Raw feeds are read only if staging itself never finished.
    """
    landing, _, _ = _open(spark, source_dir)
    lake = _lake_of(spark, landing, years)
    if not lake.is_complete("staging"):
        lake_build.stage_landing(landing, lake, *years)
    summary = lake_build.resume_lake_build(lake)
    lake.mark_complete("build")
    return summary


def _standing_lake(
    spark: SparkSession, source_dir: str, root: str | None = None, years: tuple[int, int] = STAGED_YEARS, check: bool = False
) -> tuple[Lake, DataFrame | None]:
    """The lake of a landing folder that outlasts changes of its feeds; refreshed if a file changed, or to `check`."""
    landing, _, _ = _open(spark, source_dir)
    name = hashlib.sha256(repr((landing.folder, years)).encode()).hexdigest()[:12]
    lake = Lake(spark, root or f"{session_lake_root(spark)}/standing-{name}")
    files = fs.fingerprint(spark, [landing.path(n) for n in [*LAKE_INPUTS, *feeds.CHARTING_BOUNDS]])
    current = f"{files}-{code_digest()}"
    if not check and lake.is_complete(current):
        return lake, None
    summary = lake_build.refresh_lake(landing, lake, *years)
    lake.mark_complete(current)
    return lake, summary


def refresh_lake(spark: SparkSession, source_dir: str, root: str | None = None, years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Bring the standing lake of a landing folder up to date: one row per curated table, rebuilt or not.

    Feeds are staged only if their rows changed, and only tables that these reach are made anew. The first run
    builds the lake, charted feeds included. `root` is the lake's folder, by default one per landing folder.
    """
    return _standing_lake(spark, source_dir, root, years, check=True)[1]


# ---- vocabularies -----------------------------------------------------------------------------

POSITION_GROUPS_SQL = "WITH " + _STAGED_COMBINE_SQL + f""",
codes AS (
    SELECT DISTINCT raw_position FROM (
        SELECT position AS raw_position FROM combine
        {" ".join(f"UNION ALL SELECT position FROM {feed}" for feed in POSITION_FEEDS)}
    )
)
SELECT raw_position,
       coalesce({_sql_map(f"upper({_sql_strip('raw_position')})", RESOLVER_GROUPS, f"upper({_sql_strip('raw_position')})")}, '') AS resolver_group,
       coalesce({_sql_map(f"upper({_sql_strip('raw_position')})", ATHLETIC_GROUPS, "NULL")}, 'UNK') AS athletic_group,
       coalesce({_sql_map(f"upper({_sql_strip('raw_position')})", DURABILITY_GROUPS, "NULL")}, 'UNK') AS durability_group
FROM codes
"""


def assign_position_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three position-group codes of every raw position code found in any feed."""
    landing, t, _ = _open(spark, source_dir)
    codes = t.combine.select(F.col("position").alias("raw_position"))
    for feed in POSITION_FEEDS:
        if landing.exists(feed):
            codes = codes.unionByName(landing.read(feed).select(F.col("position").alias("raw_position")))
    codes = codes.distinct()
    return codes.select(
        "raw_position",
        resolver_group("raw_position").alias("resolver_group"),
        athletic_group("raw_position").alias("athletic_group"),
        durability_group("raw_position").alias("durability_group"),
    )


NAME_KEYS_SQL = f"""
SELECT name,
       trim(regexp_replace(regexp_replace(regexp_replace(lower(name),
            '\\b({"|".join(NAME_SUFFIXES)})\\b\\.?', '', 'g'), '[^a-z\\s]', ' ', 'g'), '\\s+', ' ', 'g')) AS name_key
FROM (SELECT DISTINCT name FROM (
    {" UNION ALL ".join(f"SELECT {col} AS name FROM {feed}" for feed, col in NAME_COLUMNS)}
) WHERE name IS NOT NULL)
"""


def name_match_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised match key of every distinct player name in every feed."""
    landing, _, _ = _open(spark, source_dir)
    names = None
    for feed, col in NAME_COLUMNS:
        part = landing.read(feed).select(F.col(col).alias("name"))
        names = part if names is None else names.unionByName(part)
    names = names.where(F.col("name").isNotNull()).distinct()
    return names.select("name", name_key("name").alias("name_key"))


TEAM_CODES_SQL = f"""
SELECT raw_code, {_sql_team("raw_code")} AS canonical
FROM (SELECT DISTINCT raw_code FROM (
    {" UNION ALL ".join(f"SELECT {col} AS raw_code FROM {feed}" for feed, col in TEAM_COLUMNS)}
) WHERE raw_code IS NOT NULL)
"""


def canonicalize_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical franchise code of every raw team code seen in any feed."""
    landing, _, _ = _open(spark, source_dir)
    codes = None
    for feed, col in TEAM_COLUMNS:
        part = landing.read(feed).select(F.col(col).alias("raw_code"))
        codes = part if codes is None else codes.unionByName(part)
    codes = codes.where(F.col("raw_code").isNotNull()).distinct()
    return codes.select("raw_code", canonical_team("raw_code").alias("canonical"))


# ---- identity resolution ----------------------------------------------------------------------

def _resolved(spark, source_dir, feed, staged_name, prop):
    _, t, lake = _open(spark, source_dir)
    return lake.write(getattr(t, prop), STAGED, staged_name)


def resolve_snap_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach master player ids to every snap row (crosswalk, then exact or fuzzy name); writes staged snap_counts."""
    return _resolved(spark, source_dir, "snap_counts", "snap_counts", "snaps")


def resolve_injury_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach master player ids to every injury report (own id, then name); writes staged injury_reports."""
    return _resolved(spark, source_dir, "injury_reports", "injury_reports", "injuries")


def resolve_draft_picks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach master player ids to every draft pick (own id, crosswalk, then name); writes staged draft_picks."""
    return _resolved(spark, source_dir, "draft_picks", "draft_picks", "picks")


def resolve_combine_prospects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach master player ids to staged combine prospects by name and position; rewrites staged combine."""
    return _resolved(spark, source_dir, "combine", "combine", "prospects")


WEEKLY_DIRECT_IDS_SQL = """
SELECT *, CASE WHEN player_id IS NOT NULL THEN 'gsis' END AS id_confidence FROM weekly_stats
"""


def resolve_weekly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirm the direct player id of every weekly stat row; writes staged weekly_stats."""
    return _resolved(spark, source_dir, "weekly_stats", "weekly_stats", "weekly")


CONTRACT_DIRECT_IDS_SQL = """
SELECT *, gsis_id AS player_id, CASE WHEN gsis_id IS NOT NULL THEN 'gsis' END AS id_confidence FROM player_contracts
"""


def resolve_player_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach the direct player id to every contract row; writes staged player_contracts."""
    return _resolved(spark, source_dir, "player_contracts", "player_contracts", "contracts")


def resolve_depth_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach master player ids to every depth-chart line (own id, then name); writes staged depth_charts."""
    return _resolved(spark, source_dir, "depth_charts", "depth_charts", "depth_charts")


def resolve_advanced_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach master player ids to every charted player-game (crosswalk, then name alone); writes staged advanced_stats."""
    return _resolved(spark, source_dir, "advanced_stats", "advanced_stats", "charted")


def fuzzy_name_candidates(spark: SparkSession, source_dir: str, threshold: int = 90) -> DataFrame:
    """Every master player whose name scores >= threshold against each distinct snap-feed player name."""
    landing, t, _ = _open(spark, source_dir)
    names = landing.read("snap_counts").select(F.col("player").alias("name")).where(F.col("name").isNotNull()).distinct()
    # Kept, so that keys are made once per name and not once per snap row.
    names = names.persist().withColumn("nk", name_key("name")).where(F.col("nk") != "")
    cands = resolve.fuzzy_candidates(names.select("nk"), resolve.master_name_index(t.master_players), threshold)
    return names.join(cands, "nk").select(
        "name", "player_id", F.col("nk").alias("name_key"), F.col("mk").alias("master_key"), "score"
    )


def resolution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match-rate report of the resolved snap counts."""
    _, t, _ = _open(spark, source_dir)
    return resolve.resolution_summary(t.snaps)


def resolution_report_all_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per confidence level and match rate of every feed that gets player ids; feeds that are missing are left out."""
    landing, t, _ = _open(spark, source_dir)
    tables = {feed: "combine_exports" if feed == "combine" else feed for feed in RESOLVER_ARGS}
    resolved = t.resolve_all({feed: t.source(feed) for feed, table in tables.items() if landing.exists(table)})
    return resolve.match_rates({tables[feed]: df for feed, df in resolved.items()})


# ---- features and scores ----------------------------------------------------------------------

def athletic_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five athletic scores per combine prospect; writes curated player_athletic_profiles."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.athletic, CURATED, "player_athletic_profiles")


def production_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player and season, snap share and expected points combined; writes player_production_profiles."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.production, CURATED, "player_production_profiles")


def durability_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rostered player, injury frequency and availability combined; writes player_durability_profiles."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.durability, CURATED, "player_durability_profiles")


def draft_value_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career value of every pick against its round over all years; writes curated draft_value_history."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(t.draft_value, CURATED, "draft_value_history")


FANTASY_POINTS_ZSCORE_SQL = """
SELECT player_id, season, week, position, fantasy_points,
       CASE WHEN position IS NOT NULL AND season IS NOT NULL AND fantasy_points IS NOT NULL
                 AND count(fantasy_points) OVER w >= 3 AND stddev_pop(fantasy_points) OVER w <> 0
            THEN (fantasy_points - avg(fantasy_points) OVER w) / stddev_pop(fantasy_points) OVER w END AS fantasy_points_z
FROM weekly_stats
WINDOW w AS (PARTITION BY position, season)
"""


def group_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly fantasy points standardised within (position, season)."""
    landing, _, _ = _open(spark, source_dir)
    w = landing.read("weekly_stats")
    z = peers.group_zscores(w, {"fantasy_points_z": "fantasy_points"}, ["position", "season"])
    return z.select("player_id", "season", "week", "position", "fantasy_points", "fantasy_points_z")


APY_PERCENTILE_SQL = """
SELECT gsis_id, team, year_signed, apy,
       CASE WHEN year_signed IS NOT NULL AND apy IS NOT NULL
            THEN 100.0 * (rank() OVER ordered + count(apy) OVER ordered) / 2.0 / count(apy) OVER whole END AS apy_percentile
FROM player_contracts
WINDOW ordered AS (PARTITION BY year_signed ORDER BY apy ASC NULLS LAST),
       whole AS (PARTITION BY year_signed)
"""


def group_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentile of each contract's yearly value among contracts signed the same year."""
    landing, _, _ = _open(spark, source_dir)
    c = landing.read("player_contracts")
    p = peers.group_percentile(c, "apy", ["year_signed"], "apy_percentile")
    return p.select("gsis_id", "team", "year_signed", "apy", "apy_percentile")


STACKED_STAT_TYPES_SQL = """
SELECT 'passing' AS stat_type, player_id, season, week, attempts, passing_yards, passing_epa,
       NULL::INTEGER AS carries, NULL::DOUBLE AS rushing_yards, NULL::DOUBLE AS rushing_epa,
       NULL::INTEGER AS targets, NULL::DOUBLE AS receiving_yards, NULL::DOUBLE AS receiving_epa
FROM weekly_stats WHERE attempts > 0
UNION ALL
SELECT 'rushing', player_id, season, week, NULL, NULL, NULL, carries, rushing_yards, rushing_epa, NULL, NULL, NULL
FROM weekly_stats WHERE carries > 0
UNION ALL
SELECT 'receiving', player_id, season, week, NULL, NULL, NULL, NULL, NULL, NULL, targets, receiving_yards, receiving_epa
FROM weekly_stats WHERE targets > 0
"""


def stack_stat_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passing, rushing and receiving feeds cut from weekly stats, stacked by column name; writes the stacked feed."""
    landing, _, lake = _open(spark, source_dir)
    stacked = feeds.stack_stat_types(feeds.stat_type_feeds(landing.read("weekly_stats")))
    return lake.write(stacked, STAGED, "stat_types")


# ---- lookups and leaderboards -----------------------------------------------------------------

PROSPECTS_BY_POSITION_SCHOOL_TEAM_SQL = "WITH " + _STAGED_COMBINE_SQL + f"""
SELECT {_PROSPECT_COLUMNS_SQL} FROM combine
WHERE position = 'WR' AND school ILIKE '%north%' AND draft_team ILIKE '%harbor%' AND draft_team IS NOT NULL
ORDER BY player_name NULLS LAST
"""


def list_players(spark: SparkSession, source_dir: str, position: str | None = "WR", school: str | None = "north",
                 draft_team: str | None = "harbor", drafted_only: bool = True) -> DataFrame:
    """Combine prospects by exact position and school / drafting-team substrings, ordered by name."""
    _, t, _ = _open(spark, source_dir)
    return serving.list_players(t.players, position, school, draft_team, drafted_only)


MASTER_NAME_SEARCH_SQL = "WITH " + _MASTER_PLAYERS_CTE_SQL + """
SELECT player_id, player_name, position, team, first_season, last_season, college FROM master
WHERE player_name ILIKE '%mar%'
ORDER BY last_season DESC NULLS LAST, player_name, player_id
"""


def search_players(spark: SparkSession, source_dir: str, name: str = "mar") -> DataFrame:
    """Master players whose name contains the text, newest careers first."""
    landing, t, _ = _open(spark, source_dir)
    master = t.master_players if landing.exists("rosters") else None
    return serving.search_players(master, name, t.players)


PROSPECT_NAME_SEARCH_SQL = "WITH " + _STAGED_COMBINE_SQL + f"""
SELECT {_PROSPECT_COLUMNS_SQL} FROM combine WHERE player_name ILIKE '%ka%'
"""


def find_prospects(spark: SparkSession, source_dir: str, name: str = "ka") -> DataFrame:
    """All combine rows whose prospect name contains the text, ignoring case."""
    _, t, _ = _open(spark, source_dir)
    return serving.find_prospects(t.players, name)


def player_full_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per master player: bio plus athletic, durability, draft-value records and production seasons."""
    _, t, _ = _open(spark, source_dir)
    return serving.player_full_profile(t.master_players, t.athletic, t.durability, t.draft_value, t.production)


def athletic_leaderboard(spark: SparkSession, source_dir: str, metric: str = "burst_score",
                         position: str | None = "RB", k: int = 25) -> DataFrame:
    """Top prospects by one athletic score, optionally within one raw position."""
    _, t, _ = _open(spark, source_dir)
    return serving.athletic_leaderboard(t.athletic, metric, position, k)


def production_leaderboard(spark: SparkSession, source_dir: str, position: str | None = "WR",
                           season: int | None = 2023, k: int = 25) -> DataFrame:
    """Top player-seasons by production score for a position and season, with master names."""
    _, t, _ = _open(spark, source_dir)
    return serving.production_leaderboard(t.production, t.master_players, position, season, k)


def draft_value_leaderboard(spark: SparkSession, source_dir: str, round: int = 1, season: int | None = None,
                            k: int = 25) -> DataFrame:
    """Top draft picks of a round by value score, optionally of one year."""
    _, t, _ = _open(spark, source_dir)
    return serving.draft_value_leaderboard(t.draft_value, round, season, k)


TEAM_SEASON_RECORDS_SQL = "WITH " + _TEAM_STATS_CTE_SQL + """
SELECT season, team, wins, losses, ties, win_pct, points_scored, points_allowed, score_differential,
       point_diff_per_game, offense_total_yards_gained_pass, offense_total_yards_gained_run,
       defense_total_yards_gained_pass, defense_total_yards_gained_run
FROM team_stats WHERE team = 'JAX' AND season BETWEEN 2010 AND 2020
ORDER BY season DESC
"""


def team_season_stats(spark: SparkSession, source_dir: str, abbr: str = "jax", season_from: int | None = 2010,
                      season_to: int | None = 2020) -> DataFrame:
    """One team's season records between two years, newest first."""
    _, t, _ = _open(spark, source_dir)
    return serving.team_season_stats(t.team_stats, abbr, season_from, season_to)


TEAM_CODES_LISTED_SQL = """
SELECT DISTINCT team FROM team_statistics WHERE team IS NOT NULL ORDER BY team
"""


def list_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct team codes of the team statistics, ascending."""
    _, t, _ = _open(spark, source_dir)
    return serving.list_teams(t.team_stats)


POSITION_FORTY_SUMMARY_SQL = "WITH " + _STAGED_COMBINE_SQL + """
SELECT position, count(*) AS players, round_even(avg(forty_yard), 2) AS avg_forty
FROM combine GROUP BY position
ORDER BY avg_forty ASC NULLS LAST, position
"""


def position_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospects and mean forty-yard time per combine position, fastest first."""
    _, t, _ = _open(spark, source_dir)
    return serving.position_summary(t.players)


def join_feature_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players present in the master and all three per-player feature tables, scores side by side."""
    _, t, _ = _open(spark, source_dir)
    return serving.join_feature_tables(t.master_players, t.athletic, t.production, t.durability)


DEFAULT_SQL = (
    "SELECT team, count(*) AS players, min(first_season) AS first_season "
    "FROM master_players WHERE position = ? GROUP BY team ORDER BY players DESC, team"
)


def query_sql(spark: SparkSession, source_dir: str, sql: str = DEFAULT_SQL, args: list | dict | None = ("QB",)) -> DataFrame:
    """A caller's read-only SQL with bound parameters over every table of the standing lake, which is refreshed first."""
    lake, _ = _standing_lake(spark, source_dir)
    return views.query_sql(spark, sql, list(args) if isinstance(args, tuple) else args, lake)


# ---- one player's records ---------------------------------------------------------------------

def _of_player(df: DataFrame, player_id: str | None) -> DataFrame:
    """The rows of one player; by default of the smallest id in the table."""
    if player_id is None:
        player_id = df.agg(F.min("player_id")).first()[0]
    return df.where(F.col("player_id") == F.lit(player_id))


def _first_record(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).orderBy(*[F.col(c).asc_nulls_last() for c in ("draft_year", *columns)]).limit(1)


def player_athletic(spark: SparkSession, source_dir: str, player_id: str | None = None) -> DataFrame:
    """Measurements, draft details and five scores of one player; of several matched prospects, the earliest."""
    _, t, _ = _open(spark, source_dir)
    return _first_record(_of_player(t.athletic, player_id), t.athletic.columns)


def player_production(spark: SparkSession, source_dir: str, player_id: str | None = None) -> DataFrame:
    """Season-by-season production of one player, newest season first."""
    _, t, _ = _open(spark, source_dir)
    return _of_player(t.production, player_id).orderBy(F.desc("season"), "position")


def player_durability(spark: SparkSession, source_dir: str, player_id: str | None = None) -> DataFrame:
    """Injuries, availability and durability score of one player among the whole position group."""
    _, t, _ = _open(spark, source_dir)
    return _of_player(t.durability, player_id)


def player_draft_value(spark: SparkSession, source_dir: str, player_id: str | None = None) -> DataFrame:
    """Pick, career value against the round and honours of one player; of several matched picks, the earliest."""
    _, t, _ = _open(spark, source_dir)
    picks = _of_player(t.draft_value, player_id).withColumnRenamed("season", "draft_year")
    return _first_record(picks, [
        "player_id", "player_name", "draft_year", "team", "round", "pick", "position", "car_av", "draft_value_score",
        "draft_value_percentile", "allpro", "probowls", "games", "seasons_started",
    ])


# ---- usage and rosters ------------------------------------------------------------------------

def player_season_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player and regular season: positions, games and the mean share of the team's snaps in each phase."""
    _, t, lake = _open(spark, source_dir)
    usage = features.season_usage(t.snaps)
    return lake.write(usage, CURATED, "positional_usage_profiles")


def team_roster_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and season, rostered players by position group and years of experience."""
    landing, _, lake = _open(spark, source_dir)
    return lake.write(features.roster_composition(landing.read("rosters")), CURATED, "team_roster_composition")


CAREER_CURVES_SQL = f"""
WITH listed AS (
    SELECT DISTINCT gsis_id, season, {_sql_map(f"upper({_sql_strip('position')})", RESOLVER_GROUPS, f"coalesce(upper({_sql_strip('position')}), '')")} AS position_group,
           CAST(season - entry_year AS INTEGER) AS years_experience
    FROM rosters WHERE gsis_id IS NOT NULL
),
points AS (SELECT player_id, season, avg(fantasy_points) AS points FROM weekly_stats WHERE season_type = 'REG' GROUP BY ALL)
SELECT position_group, years_experience, count(*) AS player_seasons, count(following.gsis_id) AS returned,
       count(following.gsis_id) / count(*) AS return_rate, avg(after.points - now.points) AS points_change
FROM listed
LEFT JOIN (SELECT DISTINCT gsis_id, season FROM listed) following
    ON following.gsis_id = listed.gsis_id AND following.season = listed.season + 1
LEFT JOIN points now ON now.player_id = listed.gsis_id AND now.season = listed.season
LEFT JOIN points after ON after.player_id = listed.gsis_id AND after.season = listed.season + 1
WHERE listed.season < (SELECT max(season) FROM listed)
GROUP BY ALL
"""


def career_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per position group and year of experience: how many players stay another season, and how their scoring changes."""
    landing, _, lake = _open(spark, source_dir)
    return lake.write(careers.career_curves(landing.read("rosters"), landing.read("weekly_stats")), CURATED, "career_curves")


def injury_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player, every unbroken spell on the injury report, with the snaps before it and the week of return."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(careers.injury_spells(t.injuries, t.snaps), CURATED, "injury_spells")


def positional_flexibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player and regular season: the depth-chart slots held, and the weeks listed and starting."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(features.position_slots(t.depth_charts), CURATED, "positional_flexibility")


def advanced_production_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player and regular season: play value per snap beside tracking and charted statistics."""
    landing, t, lake = _open(spark, source_dir)
    profiles = features.season_efficiency(t.weekly, t.snaps, landing.read("tracking_stats"), t.charted)
    return lake.write(profiles, CURATED, "advanced_production_profiles")


TEAM_PERFORMANCE_SQL = f"""
WITH played AS (
    SELECT DISTINCT * FROM schedules WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
),
sides AS (
    SELECT {_sql_team("home_team")} AS team, season, home_score AS scored, away_score AS conceded FROM played
    UNION ALL
    SELECT {_sql_team("away_team")}, season, away_score, home_score FROM played
),
records AS (
    SELECT team, season, count(*) AS games, count(*) FILTER (WHERE scored > conceded) AS wins,
           count(*) FILTER (WHERE scored < conceded) AS losses, count(*) FILTER (WHERE scored = conceded) AS ties,
           sum(scored) AS points_for, sum(conceded) AS points_against
    FROM sides GROUP BY team, season
),
yards AS (
    SELECT {_sql_team("team")} AS team, season,
           max(offense_total_yards_gained_pass + offense_total_yards_gained_run) AS offense_yards,
           max(defense_total_yards_gained_pass + defense_total_yards_gained_run) AS defense_yards
    FROM team_statistics GROUP BY 1, 2
)
SELECT team, season, games, wins, losses, ties, points_for, points_against, (wins + 0.5 * ties) / games AS win_pct,
       (points_for - points_against) / games AS point_diff_per_game, offense_yards, defense_yards
FROM records FULL JOIN yards USING (team, season)
"""


def team_performance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per franchise and season: record and points from game results, beside yards gained and allowed."""
    landing, _, lake = _open(spark, source_dir)
    summary = features.team_performance(landing.read("schedules"), landing.read("team_statistics"))
    return lake.write(summary, CURATED, "team_performance_summary")


# ---- profiling and cleaning -------------------------------------------------------------------

def lake_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dataset of the staged and curated zones after a full build, with rows, columns and size."""
    lake, _ = _built_lake(spark, source_dir)
    return cleaning.lake_inventory(lake)


def scan_lake_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register every lake dataset (after a full build) as a view, with the legacy aliases; list them."""
    lake, _ = _built_lake(spark, source_dir)
    return views.register_lake_views(lake)


# Columns of the roster feed with their Spark type names.
_ROSTER_TYPES = [
    ("gsis_id", "string"), ("season", "integer"), ("full_name", "string"), ("position", "string"),
    ("team", "string"), ("college", "string"), ("draft_club", "string"), ("draft_number", "integer"),
    ("entry_year", "integer"), ("rookie_year", "integer"), ("birth_date", "date"), ("height", "double"),
    ("weight", "double"), ("espn_id", "string"), ("sportradar_id", "string"), ("yahoo_id", "string"),
    ("rotowire_id", "string"), ("pff_id", "string"), ("pfr_id", "string"), ("fantasy_data_id", "string"),
    ("sleeper_id", "string"),
]

ROSTER_PROFILE_SQL = f"""
WITH staged AS (SELECT * FROM rosters WHERE season BETWEEN 2010 AND 2024),
counts AS (
    SELECT count(*) AS total_rows, {", ".join(f"count(*) - count({c}) AS {c}" for c, _ in _ROSTER_TYPES)}
    FROM staged
),
per_column AS (
    UNPIVOT counts ON {", ".join(c for c, _ in _ROSTER_TYPES)} INTO NAME column_name VALUE null_count
)
SELECT column_name, data_type, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN total_rows > 0 THEN round_even(CAST(null_count AS DOUBLE) * 100.0 / total_rows, 1) ELSE 0.0 END
           AS null_pct,
       total_rows
FROM per_column
JOIN (VALUES {", ".join(f"('{c}', '{t}')" for c, t in _ROSTER_TYPES)}) AS types(column_name, data_type)
USING (column_name)
"""


def profile_dataset(spark: SparkSession, source_dir: str, dataset: str = "rosters",
                    years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Per column type, null count and null percentage of a staged dataset; its first rows go to the lake's reports."""
    lake, _ = _staged(spark, source_dir, dataset, years)
    _, df = lake.find(dataset)
    lake.report(cleaning.preview(df), f"{dataset}-preview")
    return cleaning.profile_dataset(df)


ROSTERS_WITHOUT_IDS_SQL = """
SELECT * EXCLUDE (pff_id, yahoo_id) FROM rosters WHERE season BETWEEN 2010 AND 2024
"""


def drop_columns(spark: SparkSession, source_dir: str, dataset: str = "rosters",
                 columns: tuple[str, ...] = ("pff_id", "yahoo_id"),
                 years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Remove columns from a staged dataset (unknown names are an error); the remaining ones are listed in the lake's reports."""
    lake, df = _staged(spark, source_dir, dataset, years)
    kept = lake.write(cleaning.drop_columns(df, list(columns)), STAGED, dataset)
    lake.report(spark.createDataFrame(kept.dtypes, "column_name string, data_type string"), f"{dataset}-drop_columns")
    return kept


def _clean(spark, source_dir, dataset, years, fn, *args):
    """Rewrite a staged dataset and store the step's counts in the lake's reports."""
    lake, df = _staged(spark, source_dir, dataset, years)
    out, report = fn(df, *args)
    lake.report(report, f"{dataset}-{fn.__name__}")
    return lake.write(out, STAGED, dataset)


CAR_AV_MEAN_FILLED_SQL = """
SELECT * REPLACE (coalesce(car_av, (SELECT avg(car_av) FROM draft_picks WHERE season BETWEEN 1980 AND 2024)) AS car_av)
FROM draft_picks WHERE season BETWEEN 1980 AND 2024
"""


def fill_nulls_mean(spark: SparkSession, source_dir: str, dataset: str = "draft_picks", column: str = "car_av",
                    years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Fill nulls of a numeric column with its mean; rewrites the staged dataset."""
    return _clean(spark, source_dir, dataset, years, cleaning.fill_nulls_mean, column)


GUARANTEED_MEDIAN_FILLED_SQL = """
SELECT * REPLACE (coalesce(guaranteed, (SELECT quantile_cont(guaranteed, 0.5) FROM player_contracts)) AS guaranteed)
FROM player_contracts
"""


def fill_nulls_median(spark: SparkSession, source_dir: str, dataset: str = "player_contracts",
                      column: str = "guaranteed",
                      years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Fill nulls of a numeric column with its exact median; rewrites the staged dataset."""
    return _clean(spark, source_dir, dataset, years, cleaning.fill_nulls_median, column)


COLLEGE_MODE_FILLED_SQL = """
SELECT * REPLACE (coalesce(college, (
    SELECT college FROM rosters WHERE season BETWEEN 2010 AND 2024 AND college IS NOT NULL
    GROUP BY college ORDER BY count(*) DESC, college LIMIT 1)) AS college)
FROM rosters WHERE season BETWEEN 2010 AND 2024
"""


def fill_nulls_mode(spark: SparkSession, source_dir: str, dataset: str = "rosters", column: str = "college",
                    years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Fill nulls of a column with its most frequent value (smallest on ties); rewrites the staged dataset."""
    return _clean(spark, source_dir, dataset, years, cleaning.fill_nulls_mode, column)


SNAP_POSITION_FILLED_SQL = """
SELECT * REPLACE (coalesce(position, 'UNK') AS position) FROM snap_counts WHERE season BETWEEN 2012 AND 2024
"""


def fill_nulls_value(spark: SparkSession, source_dir: str, dataset: str = "snap_counts", column: str = "position",
                     value: str | float = "UNK",
                     years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Fill nulls of a column with a type-checked caller value; rewrites the staged dataset."""
    return _clean(spark, source_dir, dataset, years, cleaning.fill_nulls_value, column, value)


WEEKLY_RENAMED_SQL = """
SELECT player_id, player_name, player_display_name AS full_name, position, position_group, recent_team AS team,
       season, week, season_type, completions, attempts, passing_yards, passing_epa, passing_cpoe, carries,
       rushing_yards, rushing_epa, receptions, targets, receiving_yards, receiving_epa, target_share, fantasy_points
FROM weekly_stats WHERE season BETWEEN 2010 AND 2024
"""


def rename_columns(spark: SparkSession, source_dir: str, dataset: str = "weekly_stats",
                   mapping: dict | None = None,
                   years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Rename columns simultaneously, ignoring unknown names; rewrites the staged dataset."""
    mapping = mapping or {"player_display_name": "full_name", "recent_team": "team", "no_such": "x"}
    lake, df = _staged(spark, source_dir, dataset, years)
    return lake.write(cleaning.rename_columns(df, mapping), STAGED, dataset)


INJURY_REPORTS_FILTERED_SQL = """
SELECT * FROM injury_reports
WHERE season BETWEEN 2010 AND 2024 AND report_status IS NOT NULL AND week <= 18
"""


def filter_rows(spark: SparkSession, source_dir: str, dataset: str = "injury_reports",
                predicate: str = "report_status IS NOT NULL AND week <= 18",
                years: tuple[int, int] = STAGED_YEARS) -> DataFrame:
    """Keep the rows satisfying a predicate; rewrites the staged dataset."""
    return _clean(spark, source_dir, dataset, years, cleaning.filter_rows, predicate)


# ---- sinks --------------------------------------------------------------------------------------

def export_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draft value history written as JSON records (explicit nulls, non-finite numbers as null), read back."""
    _, t, lake = _open(spark, source_dir)
    df = t.draft_value.select("player_id", "player_name", "season", "round", "pick", "car_av",
                              "draft_value_score", "draft_value_percentile")
    path = f"{lake.root}/exports/draft_value_history-{uuid.uuid4().hex[:8]}.json"
    sinks.export_json(df, path)
    return sinks.read_json(spark, path, df.schema)


def export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated prospects written as CSV with a header (nulls empty, awkward text quoted), read back."""
    _, t, lake = _open(spark, source_dir)
    df = t.players.select("player_name", "position", "school", "height_in", "draft_team", "draft_pick")
    path = f"{lake.root}/exports/players-{uuid.uuid4().hex[:8]}.csv"
    sinks.export_csv(df, path)
    return sinks.read_csv(spark, path, df.schema)


MASTER_AFTER_UPSERT_SQL = "WITH " + _MASTER_PLAYERS_CTE_SQL + """
SELECT player_id, player_name, team, first_season, last_season FROM master
"""


def upsert_by_key(spark: SparkSession, source_dir: str, through_season: int = 2020) -> DataFrame:
    """Merge the full master into one built from seasons up to `through_season`; rewrites it atomically."""
    landing, _, lake = _open(spark, source_dir)
    rosters = landing.read("rosters")
    stored = lake.write(masters.master_players(rosters.where(F.col("season") <= through_season)), CURATED, "master_players")
    merged = upsert.upsert_by_key(stored, masters.master_players(rosters), ["player_id"])
    return lake.write(merged, CURATED, "master_players").select(
        "player_id", "player_name", "team", "first_season", "last_season"
    )


# ---- graph --------------------------------------------------------------------------------------

def _graph_tables(t: Tables, landing: Landing) -> graphs.GraphTables:
    has_master = landing.exists("rosters")
    return graphs.build_graph_tables(
        t.master_players if has_master else None,
        t.master_teams if landing.exists("franchises") else None,
        t.master_games if landing.exists("schedules") else None,
        t.team_stats if landing.exists("team_statistics") else None,
        t.snaps if landing.exists("snap_counts") and has_master else None,
        t.injuries if landing.exists("injury_reports") and has_master else None,
        t.draft_value if landing.exists("draft_picks") and has_master else None,
        t.contracts if landing.exists("player_contracts") and has_master else None,
        prospects=None if has_master else t.combine,
    )


GRAPH_INPUTS = [
    "rosters", "franchises", "schedules", "team_statistics", "snap_counts", "injury_reports", "draft_picks",
    "player_contracts", "player_crosswalk", "combine_exports",
]
LAKE_INPUTS = GRAPH_INPUTS + ["weekly_stats"]


def _derived_lake(spark: SparkSession, landing: Landing, kind: str, inputs: list[str]) -> Lake:
    """The lake holding `kind` derived, by this version of the code, from the current versions of the named feeds."""
    inputs_digest = fs.fingerprint(spark, [landing.path(n) for n in inputs])
    return Lake.for_inputs(spark, f"{kind}-{code_digest()}", inputs_digest)


def _stored_graph(spark: SparkSession, source_dir: str, rebuild: bool = False) -> tuple[Lake, graphs.GraphTables]:
    """The graph of the landing folder's current feeds: read when already built from them, else built and stored.

    Graph queries run over the stored graph, as a graph database serves queries over a graph
    loaded once; a rewritten feed changes the input digest and so leads to a new build.
    """
    landing, t, _ = _open(spark, source_dir)
    lake = _derived_lake(spark, landing, "graph", GRAPH_INPUTS)
    if not rebuild and lake.is_complete("graph"):
        return lake, graphs.read_graph_tables(lake)
    g = graphs.write_graph(lake, _graph_tables(t, landing))
    lake.mark_complete("graph")
    return lake, g


def _lake_of(spark: SparkSession, landing: Landing, years: tuple[int, int]) -> Lake:
    return _derived_lake(spark, landing, f"lake-{years[0]}-{years[1]}", LAKE_INPUTS)


def _built_lake(
    spark: SparkSession, source_dir: str, years: tuple[int, int] = STAGED_YEARS, rebuild: bool = False
) -> tuple[Lake, DataFrame | None]:
    """The lake built from the landing folder's current feeds; built (and its summary returned) when missing."""
    landing = Landing(spark, source_dir)
    ship_package(spark)
    lake = _lake_of(spark, landing, years)
    if not rebuild and lake.is_complete("build"):
        return lake, None
    summary = lake_build.build_lake(landing, lake, *years)
    lake.mark_complete("build")
    return lake, summary


def build_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the whole property graph; one row per vertex label and edge type with its count."""
    _, g = _stored_graph(spark, source_dir, rebuild=True)
    return graphs.graph_summary(g)


PLAYER_VERTICES_SQL = "WITH " + _MASTER_PLAYERS_CTE_SQL + """
SELECT player_id, player_name, position, team, first_season, last_season,
       height AS height_in, weight AS weight_lbs, college
FROM master
"""


def graph_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player vertices from the master with College vertices and ATTENDED edges; stores all three."""
    _, t, lake = _open(spark, source_dir)
    players, colleges, attended = graphs.player_vertices(t.master_players)
    lake.write(colleges, "graph", "vertex_College")
    lake.write(attended, "graph", "edge_ATTENDED")
    return lake.write(players, "graph", "vertex_Player")


def graph_prospects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fallback Player vertices from combine prospects with ATTENDED, COMPETED_IN and DRAFTED_BY edges."""
    _, t, lake = _open(spark, source_dir)
    fb = graphs.prospect_vertices(t.combine)
    lake.write(fb["attended"], "graph", "edge_ATTENDED")
    lake.write(fb["competed"], "graph", "edge_COMPETED_IN")
    lake.write(fb["drafted"], "graph", "edge_DRAFTED_BY")
    return lake.write(fb["players"], "graph", "vertex_Player")


TEAM_VERTICES_SQL = f"""
SELECT team_abbr AS abbreviation, team_name AS full_name, team_conf AS conference, team_division AS division,
       team_abbr NOT IN ({", ".join(repr(c) for c in RELOCATED_CODES)}) AS is_active,
       team_color AS color, team_color2 AS color2
FROM franchises
"""


def graph_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team vertices, one per franchise code including historical codes."""
    _, t, lake = _open(spark, source_dir)
    return lake.write(graphs.team_vertices(t.master_teams), "graph", "vertex_Team")


def graph_team_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """PLAYED_IN edges with each season record; missing Team and Season vertices are added."""
    _, t, lake = _open(spark, source_dir)
    g = graphs.GraphTables(vertices={"Team": graphs.team_vertices(t.master_teams)})
    edges = graphs.team_season_edges(t.team_stats)
    g.add_bare("Team", edges.select("team"))
    g.add_bare("Season", edges.select("season"))
    lake.write(g.vertices["Team"], "graph", "vertex_Team")
    lake.write(g.vertices["Season"], "graph", "vertex_Season")
    return lake.write(edges, "graph", "edge_PLAYED_IN")


def graph_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game vertices with HOME_IN and AWAY_IN edges; missing Team vertices are added. Returns the edges."""
    _, t, lake = _open(spark, source_dir)
    games, sides = graphs.game_tables(t.master_games)
    g = graphs.GraphTables(vertices={"Team": graphs.team_vertices(t.master_teams)})
    g.add_bare("Team", sides.select("team"))
    lake.write(games, "graph", "vertex_Game")
    lake.write(g.vertices["Team"], "graph", "vertex_Team")
    return lake.write(sides, "graph", "edge_TEAM_GAME")


def graph_snaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """SNAPPED_IN edges for resolved snap rows of known players and games."""
    _, t, lake = _open(spark, source_dir)
    players, _, _ = graphs.player_vertices(t.master_players)
    games, _ = graphs.game_tables(t.master_games)
    return lake.write(graphs.snap_edges(t.snaps, players, games), "graph", "edge_SNAPPED_IN")


def graph_injuries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One INJURED_DURING edge per known player and season; missing Season vertices are added."""
    _, t, lake = _open(spark, source_dir)
    players, _, _ = graphs.player_vertices(t.master_players)
    edges = graphs.injury_edges(t.injuries, players)
    lake.write(edges.select(F.col("season").alias("year")).distinct(), "graph", "vertex_Season")
    return lake.write(edges, "graph", "edge_INJURED_DURING")


def graph_draft(spark: SparkSession, source_dir: str) -> DataFrame:
    """SELECTED_IN_DRAFT edges for known players; DraftClass vertices for every season used."""
    _, t, lake = _open(spark, source_dir)
    players, _, _ = graphs.player_vertices(t.master_players)
    edges = graphs.draft_edges(t.draft_value, players)
    lake.write(edges.select(F.col("season").alias("year")).distinct(), "graph", "vertex_DraftClass")
    return lake.write(edges, "graph", "edge_SELECTED_IN_DRAFT")


def graph_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """CONTRACTED_BY edges per (player, team, signing year); missing Team vertices are added."""
    _, t, lake = _open(spark, source_dir)
    players, _, _ = graphs.player_vertices(t.master_players)
    edges = graphs.contract_edges(t.contracts, players)
    g = graphs.GraphTables(vertices={"Team": graphs.team_vertices(t.master_teams)})
    g.add_bare("Team", edges.select("team"))
    lake.write(g.vertices["Team"], "graph", "vertex_Team")
    return lake.write(edges, "graph", "edge_CONTRACTED_BY")


def filter_known_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine resolved snap rows whose player or game is unknown, with the reason; writes them."""
    _, t, lake = _open(spark, source_dir)
    snaps = t.snaps
    ids = t.master_players.select("player_id")
    game_ids = t.master_games.select("game_id").distinct()
    # Rows with a null key never match, so they are set apart before any join: the unresolved rows,
    # a large share of the feed, never meet in one shuffle partition.
    with_id = snaps.where(F.col("player_id").isNotNull())
    bad_player = snaps.where(F.col("player_id").isNull()).unionByName(
        lookup_join(with_id, ids, ["player_id"], "left_anti")
    )
    known_player = lookup_join(with_id, ids, ["player_id"], "left_semi")
    bad_game = known_player.where(F.col("game_id").isNull()).unionByName(
        lookup_join(known_player.where(F.col("game_id").isNotNull()), game_ids, ["game_id"], "left_anti")
    )
    out = bad_player.withColumn("reason", F.lit("player")).unionByName(bad_game.withColumn("reason", F.lit("game")))
    stored = lake.write(out, STAGED, "snap_counts_quarantine")
    return stored.select("game_id", "pfr_player_id", "player", "player_id", "week", "reason")


def neighbors(spark: SparkSession, source_dir: str, player_id: str = "00-0000001", depth: int = 2) -> DataFrame:
    """Vertices within `depth` undirected hops of one player, nearest first, at most 100."""
    lake, _ = _stored_graph(spark, source_dir)
    vs, es = graphs.read_graph(lake)
    return traversal.neighbors(vs, es, player_id, depth)


def shortest_path(spark: SparkSession, source_dir: str, from_text: str = "00-0000001", to_text: str = "LV") -> DataFrame:
    """Shortest undirected path of at most six hops between the vertices named by two texts."""
    lake, _ = _stored_graph(spark, source_dir)
    vs, es = graphs.read_graph(lake)
    return traversal.shortest_path(vs, es, from_text, to_text)


def graph_player_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Player vertex: properties with college, draft selection and drafting team."""
    _, g = _stored_graph(spark, source_dir)
    return traversal.player_profiles(g)


def graph_player_search(spark: SparkSession, source_dir: str, text: str = "Mar") -> DataFrame:
    """Graph profiles of players whose name contains the text (case counts)."""
    _, g = _stored_graph(spark, source_dir)
    return traversal.player_search(g, text)


def career_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player: teams by signing year, snaps per season, injury seasons and draft record."""
    _, g = _stored_graph(spark, source_dir)
    return traversal.career_path(g)


def team_draft_history(spark: SparkSession, source_dir: str, abbr: str = "ari", year: int | None = None) -> DataFrame:
    """Players a team drafted, newest class first."""
    _, g = _stored_graph(spark, source_dir)
    return traversal.team_draft_history(g, abbr, year)


def team_roster(spark: SparkSession, source_dir: str, abbr: str = "lv", season: int | None = 2022) -> DataFrame:
    """Every player with a contract to a team signed in or before a season."""
    _, g = _stored_graph(spark, source_dir)
    return traversal.team_roster(g, abbr, season)


def college_draft_outcomes(spark: SparkSession, source_dir: str, college: str = "North Ridge") -> DataFrame:
    """Players from one college with their draft outcome."""
    _, g = _stored_graph(spark, source_dir)
    return traversal.college_draft_outcomes(g, college)


def graph_export(spark: SparkSession, source_dir: str, limit: int = 500) -> DataFrame:
    """Up to `limit` vertices and, independently, up to `limit` edges for display."""
    lake, _ = _stored_graph(spark, source_dir)
    vs, es = graphs.read_graph(lake)
    return traversal.graph_export(vs, es, limit)


__all__ = [name for name in dir() if not name.startswith("_")] + ["features"]
