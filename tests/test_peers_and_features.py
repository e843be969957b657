import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from huddle.operators import features
from huddle.operators.peers import group_percentile, group_zscores, value_ranges


def test_zscore_examples(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("a", 5.0), ("a", 5.0), ("a", 10.0), ("a", None),
         ("b", 1.0), ("b", 2.0), ("b", None), ("c", 0.1), ("c", 0.1), ("c", 0.1), (None, 3.0)],
        "g string, x double",
    )
    got = group_zscores(df, {"z": "x"}, ["g"]).collect()
    az = sorted((r.x, r.z) for r in got if r.g == "a" and r.x is not None)
    assert [round(z, 6) for _, z in az] == [-1.414214, 0.0, 0.0, 1.414214]
    assert all(r.z is None for r in got if r.g != "a" or r.x is None)


def test_zscore_properties(spark):
    rows = [("g%d" % (i % 3), float((i * 37) % 101)) for i in range(300)]
    z = group_zscores(spark.createDataFrame(rows, "g string, x double"), {"z": "x"}, ["g"])
    stats = z.groupBy("g").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).collect()
    for r in stats:
        assert abs(r.m) < 1e-9 and abs(r.s - 1) < 1e-9


def test_percentile_examples(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 5.0), (1, 5.0), (1, 10.0), (1, None), (None, 4.0)], "y int, v double")
    got = sorted((r.v if r.v is not None else -1, r.p) for r in group_percentile(df, "v", ["y"], "p").collect() if r.y == 1)
    assert got == [(-1, None), (0.0, 25.0), (5.0, 62.5), (5.0, 62.5), (10.0, 100.0)]
    assert [r.p for r in group_percentile(df, "v", ["y"], "p").collect() if r.y is None] == [None]


def test_speed_score_and_strict_composites(spark):
    rows = [("p%d" % i, "WR", 70.0 + i, 200.0, 4.5, 30.0 + i, 110.0 + i, 7.0, 4.2, 10.0 + i) for i in range(4)]
    rows.append(("z", "WR", 70.0, 200.0, 0.0, None, 120.0, 7.0, 4.2, None))
    df = spark.createDataFrame(rows, "player_name string, position string, height_in double, weight_lbs double, "
                                     "forty_yard double, vertical_in double, broad_jump_in double, three_cone double, "
                                     "shuttle double, bench_reps double").withColumn("player_id", F.lit(None).cast("string"))
    for c in ["school", "draft_round"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ["draft_year", "draft_pick"]:
        df = df.withColumn(c, F.lit(None).cast("int"))
    out = {r.player_name: r for r in features.athletic_profiles(df).collect()}
    assert round(out["p0"].speed_score, 6) == 97.546106
    assert out["z"].speed_score is None
    assert out["z"].burst_score is None
    assert out["p0"].agility_score is None
    assert out["p0"].position_group == "WR"
    assert out["p0"].size_score == pytest.approx(70.0 * 200 / (sum(70.0 + i for i in range(4)) * 200 / 4 * 4 / 5 + 70 * 200 / 5))


def test_draft_value(spark):
    rows = [("a", 1, 0.0, 1.0), ("b", 1, 5.0, 2.0), ("c", 1, 5.0, 3.0), ("d", 1, 10.0, 4.0), ("e", None, 3.0, 3.0)]
    df = spark.createDataFrame(rows, "pfr_player_name string, round int, car_av double, w_av double")
    got = {r.player_name: r for r in features.draft_value_history(df).collect()}
    assert got["a"].draft_value_score is None and got["a"].draft_value_percentile is None
    assert got["b"].draft_value_score == 0.0 and got["b"].draft_value_percentile == 62.5
    assert round(got["d"].draft_value_score, 6) == 1.414214 and got["d"].draft_value_percentile == 100.0
    assert got["e"].draft_value_score is None


def test_draft_value_falls_back_to_weighted_value_only_when_all_missing(spark):
    df = spark.createDataFrame([("a", 1, None, 3.0), ("b", 1, None, 4.0)], "pfr_player_name string, round int, car_av double, w_av double")
    assert sorted(r.car_av for r in features.draft_value_history(df).collect()) == [3.0, 4.0]
    df2 = spark.createDataFrame([("a", 1, None, 3.0), ("b", 1, 9.0, 4.0)], "pfr_player_name string, round int, car_av double, w_av double")
    assert sorted((r.car_av is None, r.car_av) for r in features.draft_value_history(df2).collect()) == [(False, 9.0), (True, None)]


def test_durability(spark):
    rosters = spark.createDataFrame([("p1", 2020), ("p1", 2021), ("p1", 2021), ("p2", 2020), (None, 2020)], "gsis_id string, season int")
    injuries = spark.createDataFrame(
        [("p1", "REG", "Out"), ("p1", "REG", "out"), ("p1", "POST", "Out"), ("p1", "REG", "Questionable")],
        "player_id string, game_type string, report_status string",
    )
    snaps = [("p1", "REG", 2020, w, 10, "SS") for w in range(1, 18)] + [("p1", "REG", 2021, w, 5, "CB") for w in range(1, 18)]
    snaps += [("p1", "REG", 2021, 1, 0, None)]
    snap_df = spark.createDataFrame(snaps, "player_id string, game_type string, season int, week int, offense_snaps int, position string")
    got = {r.player_id: r for r in features.durability_profiles(rosters, injuries, snap_df).collect()}
    assert set(got) == {"p1", "p2"}
    p1 = got["p1"]
    assert (p1.seasons_active, p1.total_injury_events, p1.games_played, p1.position, p1.position_group) == (2, 2, 17, "SS", "DB")
    assert p1.games_played_rate == 0.5 and p1.injury_frequency == 1.0
    p2 = got["p2"]
    assert (p2.total_injury_events, p2.games_played, p2.position, p2.position_group) == (0, 0, None, "UNK")


def test_production_outer_join(spark):
    snaps = spark.createDataFrame(
        [("p1", 2020, "WR", "REG", 0.5, 10), ("p1", 2020, "WR", "REG", None, 0), ("p1", 2020, None, "REG", 0.9, 5),
         ("p2", 2020, "WR", "POST", 0.9, 5)],
        "player_id string, season int, position string, game_type string, offense_pct double, offense_snaps int",
    )
    weekly = spark.createDataFrame(
        [("p1", 2020, "REG", 1.0, None, 2.0, 60.0, 0.2), ("p3", 2020, "REG", None, None, None, None, None)],
        "player_id string, season int, season_type string, passing_epa double, rushing_epa double, receiving_epa double, "
        "passing_cpoe double, target_share double",
    )
    got = {r.player_id: r for r in features.production_profiles(snaps, weekly).collect()}
    assert set(got) == {"p1", "p3"}
    p1 = got["p1"]
    assert (p1.position, p1.snap_share, p1.games_with_snaps, p1.total_epa, p1.games_played, p1.epa_per_game) == (
        "WR", 0.5, 1, 3.0, 1, 3.0)
    p3 = got["p3"]
    assert p3.position == "UNK" and p3.snap_share is None and p3.games_with_snaps is None and p3.total_epa == 0.0
    assert math.isclose(p3.epa_per_game, 0.0)


def test_ranks_of_one_large_group_are_computed_in_ranges(spark):
    rows = [("all", float(i * i % 3001)) for i in range(6000)] + [("few", 1.0), ("few", None), (None, 2.0), ("few", 1.0), ("few", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")
    values = sorted(x for g, x in rows if g == "all")
    expected = {x: 100 * (bisect_left(values, x) + bisect_right(values, x) + 1) / 2 / len(values) for x in set(values)}
    got = group_percentile(df, "x", ["g"], "pct").collect()
    assert len(got) == len(rows)
    assert all(abs(r.pct - expected[r.x]) < 1e-9 for r in got if r.g == "all")
    assert sorted((r.pct for r in got if r.g != "all"), key=str) == [75.0, 75.0, None, None, None]
    ranges = value_ranges(df.where("g = 'all'").distinct(), ["g"], "x").groupBy("__range").count().collect()
    assert len(ranges) > 1 and max(r["count"] for r in ranges) < len(expected) / 2
