"""Careers over time: who stays in the league, and how spells of injury interrupt playing time.

Weeks and seasons of one player are few, so windows and arrays over them stay small whatever the size of the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.text import resolver_group
from huddle.functions.vocab import INJURY_STATUSES, REGULAR_SEASON


def career_curves(rosters: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per position group and year of experience: players, how many are listed again next season, and how their points change.

    The last season of `rosters` counts only as a next one. points_change is the mean change of fantasy points per
    regular-season game, over players who have games in both seasons.
    """
    listed = rosters.where("gsis_id IS NOT NULL").select(
        "gsis_id", "season", resolver_group("position").alias("position_group"),
        (F.col("season") - F.col("entry_year")).cast("int").alias("years_experience"),
    ).distinct()
    last = listed.agg(F.max("season")).first()[0]
    points = weekly.where((F.col("season_type") == REGULAR_SEASON) & F.col("player_id").isNotNull()).groupBy(
        F.col("player_id").alias("gsis_id"), "season"
    ).agg(F.avg("fantasy_points").alias("points"))
    seasons = listed.select("gsis_id", "season", F.lit(1).alias("on_roster")).unionByName(points, allowMissingColumns=True)
    seasons = seasons.groupBy("gsis_id", "season").agg(F.max("on_roster").alias("on_roster"), F.max("points").alias("points"))
    following = F.lead(F.struct("season", "on_roster", "points")).over(Window.partitionBy("gsis_id").orderBy("season"))
    seasons = seasons.withColumn("following", following).select(
        "gsis_id", "season", "points", F.when(F.col("following.season") == F.col("season") + 1, F.col("following")).alias("following")
    )
    return listed.where(F.col("season") < F.lit(last)).join(seasons, ["gsis_id", "season"]).groupBy("position_group", "years_experience").agg(
        F.count("*").alias("player_seasons"), F.count("following.on_roster").alias("returned"),
        (F.count("following.on_roster") / F.count("*")).alias("return_rate"),
        F.avg(F.col("following.points") - F.col("points")).alias("points_change"),
    )


def injury_spells(injuries: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per player, each unbroken run of regular-season weeks on the injury report, with the snaps around it.

    snaps_before covers the three weeks before the run, return_week is the first week with a snap after it. In seasons
    without any snap counts the sums are null; repeated snap rows count once.
    """
    keys = ["player_id", "season"]
    reported = injuries.where(
        (F.col("game_type") == REGULAR_SEASON) & F.col("report_status").isin(INJURY_STATUSES) & F.col("player_id").isNotNull()
    ).groupBy(*keys, "week").agg(F.collect_set("report_primary_injury").alias("names"))
    run = F.col("week") - F.row_number().over(Window.partitionBy(*keys).orderBy("week"))
    spells = reported.withColumn("run", run).groupBy(*keys, "run").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("injuries"),
    )
    played = snaps.where(F.col("game_type") == REGULAR_SEASON)
    counted = played.select("season").distinct().withColumn("counted", F.lit(True))
    weeks = played.where("player_id IS NOT NULL").distinct().groupBy(*keys, "week").agg(
        F.sum(F.col("offense_snaps") + F.col("defense_snaps") + F.col("st_snaps")).cast("long").alias("snaps")
    ).groupBy(*keys).agg(F.collect_list(F.struct("week", "snaps")).alias("weeks"))

    def total(first: str, last: str):
        inside = F.expr(f"filter(coalesce(weeks, array()), w -> w.week BETWEEN {first} AND {last})")
        return F.when(F.col("counted"), F.aggregate(inside, F.lit(0).cast("long"), lambda n, w: n + w["snaps"]))

    return spells.join(counted, "season", "left").join(weeks, keys, "left").select(
        "player_id", F.col("season").cast("int").alias("season"), F.col("first_week").cast("int").alias("first_week"),
        F.col("last_week").cast("int").alias("last_week"), "injuries",
        total("first_week - 3", "first_week - 1").alias("snaps_before"), total("first_week", "last_week").alias("snaps_during"),
        F.expr("array_min(transform(filter(weeks, w -> w.week > last_week AND w.snaps > 0), w -> w.week))").cast("int").alias("return_week"),
    )
