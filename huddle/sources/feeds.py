"""Staging of landed feeds: season-bounded copies of the raw tables, plus the team statistics file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

# Feeds staged by `stage_feeds`, with their season bounds: (floor, use_start_year).
# None as floor means no season filter at all (static tables).
FEED_BOUNDS = {
    "rosters": (None, True),
    "weekly_stats": (None, True),
    "schedules": (None, True),
    "snap_counts": (2012, True),
    "injury_reports": (2009, True),
    "draft_picks": (1980, False),
    "player_contracts": None,
    "player_crosswalk": None,
    "franchises": None,
}

# Charted and sensor-based feeds, which start later.
CHARTING_BOUNDS = {
    "depth_charts": (2001, True),
    "tracking_stats": (2016, True),
    "advanced_stats": (2018, True),
    "play_charting": (2022, True),
}

TEAM_STATS_MIN_COLUMNS = 56


def season_window(df: DataFrame, feed: str, start_year: int, end_year: int) -> DataFrame:
    """Rows of a feed inside its season bounds (a null season is outside every bound)."""
    bounds = (FEED_BOUNDS | CHARTING_BOUNDS)[feed]
    if bounds is None:
        return df
    floor, use_start = bounds
    lo = start_year if use_start else floor
    if use_start and floor is not None:
        lo = max(start_year, floor)
    return df.where(F.col("season").between(lo, end_year))


def stage_team_statistics(df: DataFrame) -> DataFrame:
    """Validate the team-season feed (at least 56 columns) and add win rate and point differential per game.

    g = wins + losses + ties; win_pct = (wins + ties / 2) / g and point_diff_per_game =
    score_differential / g, both null when g is 0 or a count is null. Codes are kept as written.
    """
    if len(df.columns) < TEAM_STATS_MIN_COLUMNS:
        raise ValueError(
            f"team statistics need at least {TEAM_STATS_MIN_COLUMNS} columns, got {len(df.columns)}"
        )
    g = F.col("wins") + F.col("losses") + F.col("ties")
    return df.withColumns(
        {
            "win_pct": F.try_divide(F.col("wins") + F.lit(0.5) * F.col("ties"), g).cast("double"),
            "point_diff_per_game": F.try_divide(F.col("score_differential"), g).cast("double"),
        }
    )


def read_team_statistics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header line. A column's type comes from all its values: a number type, else string."""
    found = spark.read.csv(path, header=True, inferSchema=True).schema
    kept = StructType([f if isinstance(f.dataType, NumericType) else StructField(f.name, StringType()) for f in found])
    return spark.read.csv(path, header=True, schema=kept)


STAT_TYPES = {
    "passing": ("attempts", ["player_id", "season", "week", "attempts", "passing_yards", "passing_epa"]),
    "rushing": ("carries", ["player_id", "season", "week", "carries", "rushing_yards", "rushing_epa"]),
    "receiving": ("targets", ["player_id", "season", "week", "targets", "receiving_yards", "receiving_epa"]),
}


def stat_type_feeds(weekly: DataFrame) -> dict[str, DataFrame]:
    """Per-type stat feeds cut from weekly stats: players with attempts, carries or targets."""
    return {
        name: weekly.where(F.col(gate) > 0).select(*cols) for name, (gate, cols) in STAT_TYPES.items()
    }


def stack_stat_types(feeds: dict[str, DataFrame]) -> DataFrame:
    """Append per-type feeds into one table tagged with `stat_type`; columns align by name, missing ones are null."""
    out = None
    for name, df in feeds.items():
        tagged = df.select(F.lit(name).alias("stat_type"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
