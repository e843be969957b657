"""Charted feeds, efficiency, slots, team records and match rates on small hand-computed tables."""

import pytest

from huddle import jobs
from huddle.operators import features, resolve
from huddle.sources.lake import STAGED, Lake


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_slots_and_weeks(spark):
    depth = spark.createDataFrame(
        [("A", 2020, 3, "REG", "LT", "1 "), ("A", 2020, 3, "REG", "RT", "2"), ("A", 2020, 4, "REG", "LT", "2"),
         ("A", 2020, 4, "REG", "LT", "2"), ("A", 2020, 5, "POST", "C", "1"), (None, 2020, 3, "REG", "LT", "1"),
         ("B", 2020, 1, "REG", None, None)],
        "player_id string, season int, week int, game_type string, depth_position string, depth_team string",
    )
    assert _rows(features.position_slots(depth)) == [("A", 2020, ["LT", "RT"], 2, 2, 1), ("B", 2020, [], 0, 1, 0)]


def test_efficiency_of_each_source(spark):
    weekly = spark.createDataFrame(
        [("A", 2020, "REG", 1.0, None, 2.0), ("A", 2020, "REG", None, None, None), ("A", 2020, "POST", 9.0, 9.0, 9.0)],
        "player_id string, season int, season_type string, passing_epa double, rushing_epa double, receiving_epa double",
    )
    snaps = spark.createDataFrame(
        [("A", 2020, "REG", 6), ("A", 2020, "REG", 0), ("C", 2020, "REG", 5)],
        "player_id string, season int, game_type string, offense_snaps int",
    )
    tracking = spark.createDataFrame(
        [("B", 2020, "REG", 4.0, None, None), ("B", 2020, "REG", None, 2.0, None)],
        "player_gsis_id string, season int, season_type string, cpoe double, avg_separation double, rush_yards_over_expected double",
    )
    charted = spark.createDataFrame(
        [("A", 2020, "REG", 1.5, 2, None), ("A", 2020, "REG", None, 3, None), (None, 2020, "REG", 1.0, 1, 1)],
        "player_id string, season int, game_type string, yprr double, broken_tackles int, times_pressured int",
    )
    assert _rows(features.season_efficiency(weekly, snaps, tracking, charted)) == [
        ("A", 2020, 3.0, 6, 0.5, None, None, None, 1.5, 5, None),
        ("B", 2020, None, None, None, 4.0, 2.0, None, None, None, None),
    ]


def test_match_rates_count_every_level_and_an_empty_feed(spark):
    kind = "player_id string, id_confidence string"
    found = spark.createDataFrame([("A", "gsis"), ("A", "gsis"), (None, None)], kind)
    rates = {(r.feed, r.confidence): tuple(r)[2:] for r in resolve.match_rates({"x": found, "y": found.limit(0)}).collect()}
    assert len(rates) == 10
    assert rates["x", "gsis"] == (2, 3, 2, 0.6667) and rates["x", "unresolved"] == (1, 3, 2, 0.6667)
    assert rates["x", "fuzzy"][0] == 0 and rates["y", "exact"] == (0, 0, 0, 0.0)


def test_csv_ingestion_types_and_width(spark):
    folder = Lake.fresh(spark).root
    names = ["team", "season", "wins", "losses", "ties", "score_differential", "mixed", *[f"c{i}" for i in range(49)]]
    rows = [["LV", "2020", "1", "1", "0", "7", "1", *["1.5"] * 49], ["NO", "2021", None, "1", "0", "7", "x", *["2"] * 49]]
    table = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    table.write.csv(f"{folder}/wide.csv", header=True)
    staged = jobs.ingest_team_csv(spark, f"{folder}/wide.csv")
    types = dict(staged.dtypes)
    assert (types["season"], types["wins"], types["c0"], types["mixed"]) == ("int", "int", "double", "string")
    assert [(r.team, r.win_pct, r.point_diff_per_game) for r in staged.orderBy("team").collect()] == [("LV", 0.5, 3.5), ("NO", None, None)]
    table.drop("c48").write.csv(f"{folder}/narrow.csv", header=True)
    with pytest.raises(ValueError):
        jobs.ingest_team_csv(spark, f"{folder}/narrow.csv")


def test_a_listed_partition_without_new_rows_is_emptied(spark):
    lake = Lake.fresh(spark)
    table = spark.createDataFrame([(1, 2020), (2, 2021), (3, 2022)], "n int, season int")
    lake.write(table, STAGED, "t", partition_by=["season"])
    new = spark.createDataFrame([(9, 2020)], "n int, season int")
    assert _rows(lake.replace_partitions(new, STAGED, "t", "season", [2020, 2021])) == [(3, 2022), (9, 2020)]


def test_graph_without_a_master_is_keyed_by_name(spark, data_dir):
    folder = Lake.fresh(spark).root
    for name in ("combine_exports", "franchises"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    players = jobs.graph_prospects(spark, folder)
    assert players.count() > 0 and players.where("player_key <> player_name").isEmpty()
    counts = {r.name: r.rows for r in jobs.build_graph(spark, folder).collect()}
    assert counts["Player"] == players.count() and counts["DRAFTED_BY"] > 0
