"""Master tables: one row per player, per franchise code and per game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.text import canonical_team, literal_map, team_alias_exact
from huddle.functions.vocab import RELOCATED_CODES, TEAM_ALIASES

# Roster attributes carried into the master, in output order, with their output names.
PLAYER_ATTRIBUTES = [
    ("full_name", "player_name"),
    ("position", "position"),
    ("team", "team"),
    ("college", "college"),
    ("draft_club", "draft_club"),
    ("draft_number", "draft_number"),
    ("entry_year", "entry_year"),
    ("rookie_year", "rookie_year"),
    ("birth_date", "birth_date"),
    ("height", "height"),
    ("weight", "weight"),
]
OUTSIDE_IDS = [
    "espn_id", "sportradar_id", "yahoo_id", "rotowire_id",
    "pff_id", "pfr_id", "fantasy_data_id", "sleeper_id",
]


def master_players(rosters: DataFrame) -> DataFrame:
    """One row per rostered player (`gsis_id`, renamed `player_id`).

    Career span is the min and max roster season. Every other attribute is, column by column, the
    value from the latest season in which it is known; several known values in that season resolve
    to the greatest. One grouped aggregate: partial aggregation runs map-side, no self-join.
    """
    cols = set(rosters.columns)

    def newest(src: str):
        c = F.col(src)
        return F.max(F.when(c.isNotNull(), F.struct(F.col("season").alias("s"), c.alias("v"))))["v"]

    attrs = []
    for src, out in PLAYER_ATTRIBUTES:
        attrs.append((newest(src) if src in cols else F.lit(None)).alias(out))
    ids = [(newest(c) if c in cols else F.lit(None).cast("string")).alias(c) for c in OUTSIDE_IDS]
    agg = (
        rosters.where(F.col("gsis_id").isNotNull())
        .groupBy(F.col("gsis_id").alias("player_id"))
        .agg(*attrs, F.min("season").alias("first_season"), F.max("season").alias("last_season"), *ids)
    )
    return agg.select(
        "player_id", "player_name", "position", "team", "college", "draft_club",
        F.col("draft_number").cast("int").alias("draft_number"),
        F.col("entry_year").cast("int").alias("entry_year"),
        F.col("rookie_year").cast("int").alias("rookie_year"),
        "birth_date",
        F.col("height").cast("double").alias("height"),
        F.col("weight").cast("double").alias("weight"),
        F.col("first_season").cast("int").alias("first_season"),
        F.col("last_season").cast("int").alias("last_season"),
        *OUTSIDE_IDS,
    )


def master_teams(franchises: DataFrame) -> DataFrame:
    """One row per franchise code, historical codes kept, with an active flag and canonical code."""
    code = F.col("team_abbr")
    return franchises.select(
        code.alias("team_id"),
        "team_name",
        "team_nick",
        F.col("team_conf").alias("conference"),
        F.col("team_division").alias("division"),
        F.col("team_color").alias("primary_color"),
        F.col("team_color2").alias("secondary_color"),
        F.coalesce(~code.isin(*RELOCATED_CODES), F.lit(True)).alias("is_active"),
        team_alias_exact(code).alias("canonical_abbr"),
    )


GAME_COLUMNS = [
    ("game_id", "string"), ("season", "int"), ("week", "int"), ("game_type", "string"),
    ("gameday", "string"), ("gametime", "string"), ("home_team", "string"), ("away_team", "string"),
    ("home_score", "int"), ("away_score", "int"), ("result", "int"), ("total", "int"),
    ("overtime", "int"), ("stadium", "string"), ("roof", "string"), ("surface", "string"),
    ("temp", "double"), ("wind", "double"), ("away_coach", "string"), ("home_coach", "string"),
    ("referee", "string"), ("div_game", "int"), ("spread_line", "double"), ("total_line", "double"),
]


def master_games(schedules: DataFrame) -> DataFrame:
    """Schedules with canonical team codes; rows without a game id dropped; no deduplication.

    `result` is taken as given when the column exists (nulls included) and only derived from the
    scores for input that lacks the column.
    """
    cols = set(schedules.columns)
    out = []
    for name, typ in GAME_COLUMNS:
        if name in ("home_team", "away_team"):
            c = canonical_team(name)
        elif name == "result" and name not in cols:
            c = F.col("home_score") - F.col("away_score")
        elif name in cols:
            c = F.col(name)
        else:
            c = F.lit(None)
        out.append(c.cast(typ).alias(name))
    return schedules.where(F.col("game_id").isNotNull()).select(*out)


def team_code_map(codes: DataFrame, column: str = "raw_code") -> DataFrame:
    """Raw team code -> canonical franchise code."""
    return codes.select(F.col(column).alias("raw_code"), canonical_team(column).alias("canonical"))


__all__ = ["master_players", "master_teams", "master_games", "team_code_map", "TEAM_ALIASES", "literal_map"]
