"""A feed that is rewritten within a session changes every result that rests on it."""

import shutil

import pytest
from pyspark.sql import functions as F

from huddle import jobs
from huddle.operators.features import roster_composition, season_usage


@pytest.fixture()
def folder(data_dir, tmp_path):
    shutil.copytree(f"{data_dir}/sf0.001", tmp_path / "feeds")
    (tmp_path / "feeds").chmod(0o755)
    return str(tmp_path / "feeds")


def test_results_follow_a_rewritten_feed(spark, folder, tmp_path):
    before = jobs.master_players(spark, folder).count()
    resolved = jobs.resolve_snap_counts(spark, folder).where("player_id IS NOT NULL").count()
    few = [r[0] for r in spark.read.parquet(f"{folder}/rosters.parquet").select("gsis_id").where("gsis_id IS NOT NULL").distinct().orderBy("gsis_id").limit(10).collect()]
    spark.read.parquet(f"{folder}/rosters.parquet").where(F.col("gsis_id").isin(few)).write.parquet(str(tmp_path / "corrected"))
    (tmp_path / "feeds" / "rosters.parquet").rename(tmp_path / "old")
    (tmp_path / "corrected").rename(tmp_path / "feeds" / "rosters.parquet")
    assert before > 10 and jobs.master_players(spark, folder).count() == 10
    assert jobs.resolve_snap_counts(spark, folder).where("player_id IS NOT NULL").count() < resolved


def test_cleaning_reports_are_stored(spark, folder):
    nulls = spark.read.parquet(f"{folder}/draft_picks.parquet").where("season BETWEEN 1980 AND 2024 AND car_av IS NULL").count()
    jobs.fill_nulls_mean(spark, folder)
    root = spark.conf.get("huddle.lake.root")
    reports = spark.read.parquet(f"{root}/lake-*/reports/draft_picks-fill_nulls_mean")
    assert nulls in {r.nulls_filled for r in reports.collect()}


def test_records_of_one_player(spark, folder):
    assert jobs.player_athletic(spark, folder, "no such id").count() == 0
    production = jobs.player_production(spark, folder).collect()
    assert production and len({r.player_id for r in production}) == 1
    assert [r.season for r in production] == sorted((r.season for r in production), reverse=True)
    assert jobs.player_durability(spark, folder).count() == 1
    assert jobs.player_draft_value(spark, folder).count() == 1


def test_feature_tables_can_be_queried(spark, folder):
    rows = jobs.query_sql(spark, folder, "SELECT count(*) AS n FROM player_athletic_profiles", None).first()
    assert rows.n == jobs.athletic_profiles(spark, folder).count()


def test_usage_and_composition(spark):
    snaps = spark.createDataFrame(
        [("a", 2020, "REG", "QB", 10, 0, 0, 0.5, 0.0, None), ("a", 2020, "REG", None, 0, 0, 0, 0.0, None, None),
         ("a", 2020, "REG", "QB", None, 0, 0, None, 0.0, None), ("a", 2020, "WC", "QB", 9, 0, 0, 1.0, 0.0, 0.0)],
        "player_id string, season int, game_type string, position string, offense_snaps int, defense_snaps int, st_snaps int, "
        "offense_pct double, defense_pct double, st_pct double",
    )
    assert [tuple(r) for r in season_usage(snaps).collect()] == [("a", 2020, ["QB"], 1, 10, 0, 0, 0.25, 0.0, None)]
    made_up = spark.createDataFrame(
        [("a", "oak", 2020, 2018, "hb"), ("a", "LV", 2020, 2018, "RB"), ("b", "LV", 2020, 2018, None), (None, "LV", 2020, 2018, "QB")],
        "gsis_id string, team string, season int, entry_year int, position string",
    )
    assert sorted(map(tuple, roster_composition(made_up).collect())) == [("LV", 2020, "", 2, 1), ("LV", 2020, "RB", 2, 1)]
