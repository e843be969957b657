"""Datasets are replaced at once: whatever a writer has done so far, readers find one whole table."""

import pytest

from huddle.sources import fs
from huddle.sources.lake import CURATED, STAGED, Lake


def test_readers_find_a_whole_table_between_all_steps(spark, monkeypatch):
    lake = Lake.fresh(spark)
    lake.write(spark.range(3), STAGED, "t")
    seen = []
    for name in ("touch", "remove_own", "_fs"):
        step = getattr(fs, name)

        def watched(session, path, *args, step=step, name=name):
            if name != "_fs" or "_versions" in path:
                with monkeypatch.context() as plain:
                    plain.setattr(fs, "_fs", original)
                    seen.append(Lake(session, lake.root).read(STAGED, "t").count())
            return step(session, path, *args)

        if name == "_fs":
            original = step
        monkeypatch.setattr(fs, name, watched)
    for n in (5, 7, 9):
        assert lake.write(spark.range(n), STAGED, "t").count() == n
    assert set(seen) == {3, 5, 7, 9}
    assert seen == sorted(seen)


def test_a_stop_before_the_switch_leaves_the_old_version(spark, monkeypatch):
    lake = Lake.fresh(spark)
    lake.write(spark.range(3), STAGED, "t")

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(fs, "touch", stop)
        with pytest.raises(RuntimeError):
            lake.write(spark.range(5), STAGED, "t")
        with pytest.raises(RuntimeError):
            lake.write(spark.range(5), CURATED, "new")
    assert lake.read(STAGED, "t").count() == 3
    assert not lake.exists(CURATED, "new") and lake.datasets(CURATED) == []


def test_a_query_begun_before_a_write_still_runs(spark):
    lake = Lake.fresh(spark)
    before = lake.write(spark.range(3), STAGED, "t")
    assert lake.write(before.union(before), STAGED, "t").count() == 6
    assert before.count() == 3


def test_roll_back(spark):
    lake = Lake.fresh(spark)
    lake.write(spark.range(3), STAGED, "t", origin="a")
    with pytest.raises(KeyError):
        lake.roll_back(STAGED, "t")
    lake.write(spark.range(5), STAGED, "t", origin="b")
    assert lake.roll_back(STAGED, "t").count() == 3 and lake.origin(STAGED, "t") == "a"
    assert lake.write(spark.range(7), STAGED, "t").count() == 7
