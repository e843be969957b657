"""A corrected feed leads to new versions of just the tables it reaches, equal to those of a whole build."""

import os

import pytest
from pyspark.sql import functions as F

from huddle.operators import features
from huddle.plans import lake_build
from huddle.sources.lake import CURATED, STAGED, Lake, Landing

BY_CROSSWALK = {
    "draft_value_history", "player_production_profiles", "player_durability_profiles", "player_season_usage", "advanced_production_profiles",
}


def rebuilt(df):
    return {r.table_name for r in df.collect() if r.rebuilt}


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_dependent_tables_are_made_anew(spark, data_dir, monkeypatch):
    folder, lake = os.path.join(data_dir, "sf0.001"), Lake.fresh(spark)
    landing = Landing(spark, folder)
    crosswalk = landing.read("player_crosswalk")
    few, reordered = f"{lake.root}/few.parquet", f"{lake.root}/reordered.parquet"
    crosswalk.where("db_season < 2024").write.parquet(few)
    crosswalk.orderBy(F.desc("name")).repartition(3).write.parquet(reordered)

    first = lake_build.refresh_lake(Landing(spark, folder, {"player_crosswalk": few}), lake)
    assert first.where("rebuilt").count() == 14
    untouched = {name: lake.path(CURATED, name) for name in lake.datasets(CURATED) if name not in BY_CROSSWALK}

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:  # a refresh that stops halfway is completed by the next one
        m.setattr(features, "durability_profiles", stop)
        with pytest.raises(RuntimeError):
            lake_build.refresh_lake(landing, lake)
    second = rebuilt(lake_build.refresh_lake(landing, lake))
    assert second == BY_CROSSWALK - {"player_production_profiles"}  # that one was finished before the stop
    assert {name: lake.path(CURATED, name) for name in untouched} == untouched

    staged = lake.path(STAGED, "player_crosswalk")
    assert rebuilt(lake_build.refresh_lake(landing, lake)) == set()
    assert rebuilt(lake_build.refresh_lake(Landing(spark, folder, {"player_crosswalk": reordered}), lake)) == set()
    assert lake.path(STAGED, "player_crosswalk") == staged

    whole = Lake.fresh(spark)
    lake_build.build_lake(landing, whole)
    for name in whole.datasets(CURATED):
        assert same_rows(whole.read(CURATED, name), lake.read(CURATED, name)), name
