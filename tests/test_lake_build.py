"""A lake build stopped partway and resumed ends with the same curated tables as one uninterrupted build."""

import os

import pytest

from huddle.operators import features
from huddle.plans import lake_build
from huddle.sources.lake import CURATED, Lake, Landing


def _same_rows(a, b) -> bool:
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_resume_after_a_stop_equals_one_build(spark, data_dir, monkeypatch):
    landing = Landing(spark, os.path.join(data_dir, "sf0.001"))
    whole = Lake.fresh(spark)
    summary = {r["table_name"]: r["row_count"] for r in lake_build.build_lake(landing, whole).collect()}

    stopped = Lake.fresh(spark)
    lake_build.stage_landing(landing, stopped)

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(features, "durability_profiles", stop)
        with pytest.raises(RuntimeError):
            lake_build.build_from_staged(stopped)
    # masters and resolved staged tables were written before the stop; durability was not
    assert stopped.exists(CURATED, "master_players")
    assert not stopped.exists(CURATED, "player_durability_profiles")

    resumed = {r["table_name"]: r["row_count"] for r in lake_build.resume_lake_build(stopped).collect()}
    assert resumed == summary
    for name in summary:
        assert _same_rows(whole.read(CURATED, name), stopped.read(CURATED, name)), name

    # a second resume (a rerun) changes nothing
    lake_build.resume_lake_build(stopped)
    for name in summary:
        assert _same_rows(whole.read(CURATED, name), stopped.read(CURATED, name)), name


def test_a_missing_feed_is_reported_and_the_others_still_stage(spark, data_dir):
    source = Landing(spark, os.path.join(data_dir, "sf0.001"))
    landing_root = Lake.fresh(spark).root + "/landing"
    for feed in ("rosters", "franchises"):
        source.read(feed).write.parquet(f"{landing_root}/{feed}.parquet")
    status = {
        r["feed"]: (r["status"], r["rows_written"])
        for r in lake_build.stage_feeds(Landing(spark, landing_root), Lake.fresh(spark)).collect()
    }
    assert status["franchises"] == ("ok", source.read("franchises").count())
    assert status["rosters"] == ("ok", source.read("rosters").where("season BETWEEN 2010 AND 2024").count())
    for feed in ("snap_counts", "weekly_stats", "schedules", "injury_reports", "draft_picks", "player_contracts",
                 "player_crosswalk"):
        assert status[feed] == ("failed", 0), feed


def test_team_statistics_with_too_few_columns_fail_and_write_nothing(spark, data_dir):
    source = Landing(spark, os.path.join(data_dir, "sf0.001"))
    lake = Lake.fresh(spark)
    landing_root = lake.root + "/landing"
    stats = source.read("team_statistics")
    stats.select(*stats.columns[:55]).write.parquet(f"{landing_root}/team_statistics.parquet")
    source.read("combine_exports").write.parquet(f"{landing_root}/combine_exports.parquet")
    with pytest.raises(ValueError):
        lake_build.stage_files(Landing(spark, landing_root), lake)
    assert not lake.exists("staged", "team_statistics")
    # the full feed stages, with the two rates added
    ok = Lake.fresh(spark)
    counts = lake_build.stage_files(source, ok)
    assert counts["team_statistics"] == stats.count()
    assert {"win_pct", "point_diff_per_game"} <= set(ok.read("staged", "team_statistics").columns)
