"""Physical plans: filters reach the scans, no Cartesian products, no Python in the feature tables."""

import os

from huddle import jobs
from huddle.operators import features
from huddle.plans.graph import GraphTables
from huddle.plans.tables import Tables
from huddle.sources.lake import Landing

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_filter_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.team_season_stats(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "EqualTo(team,JAX)" in plan
    assert "GreaterThanOrEqual(season,2010)" in plan
    # 14 output columns; the 40 other statistics columns are never read
    assert "offense_sacks" not in plan


def test_feature_tables_run_without_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    landing = Landing(spark, folder)
    # Feature builders take resolved tables; stored tables stand in for them here.
    raw_snaps = landing.read("snap_counts")
    snaps = raw_snaps.withColumn("player_id", raw_snaps["pfr_player_id"])
    weekly = landing.read("weekly_stats")
    injuries = landing.read("injury_reports").withColumnRenamed("gsis_id", "player_id")
    picks = landing.read("draft_picks").withColumnRenamed("gsis_id", "player_id")
    built = [
        features.production_profiles(snaps, weekly),
        features.durability_profiles(landing.read("rosters"), injuries, snaps),
        features.draft_value_history(picks),
    ]
    for df in built:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        assert not any(node in plan for node in PAIR_NODES), plan


def test_resolution_has_no_pairwise_join_and_no_shuffle_of_the_feed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    landing = Landing(spark, folder)
    snaps = Tables(landing.read, landing.exists).snaps
    plan = _plan(snaps)
    assert not any(node in plan for node in PAIR_NODES), plan
    joins = [line for line in plan.split("\n") if "Join" in line]
    # the outermost join attaches the decisions to the feed: a broadcast, so the feed is not shuffled
    assert "BroadcastHashJoin" in joins[0], plan


def _players(spark):
    return spark.range(3).selectExpr("string(id) player_id", "'A' player_name", "'QB' position")
