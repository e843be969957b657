"""The size-checked lookup join gives a plain join's rows on both of its paths."""

import pytest

from huddle.operators.joins import lookup_join


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_rows", [2_000_000, 0])
def test_lookup_join_equals_plain_join(spark, how, max_rows):
    # A third of the big side holds one hot key; some rows have null keys.
    big_rows = [("hot", i) for i in range(300)] + [(f"k{i % 40}", i) for i in range(500)] + [(None, i) for i in range(100)]
    big = spark.createDataFrame(big_rows, "k string, v int")
    small = spark.createDataFrame(
        [("hot", "H"), ("k1", "one"), ("k2", "two"), ("k3", None), ("missing", "m"), (None, "null key")],
        "k string, label string",
    )
    got = lookup_join(big, small, ["k"], how, max_rows=max_rows, salt_buckets=4)
    expected = big.join(small, ["k"], how)
    assert sorted(got.columns) == sorted(expected.columns)
    cols = expected.columns
    assert got.select(*cols).exceptAll(expected).isEmpty()
    assert expected.exceptAll(got.select(*cols)).isEmpty()
    assert got.count() == expected.count()


def test_large_lookup_side_is_not_broadcast(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    joined = lookup_join(df, df, ["k"], max_rows=0)
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
