import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from huddle.operators import masters, upsert
from huddle.sources import sinks
from huddle.sources.lake import STAGED, Lake


def test_master_players_newest_known_values(spark):
    rows = [
        ("p1", 2020, "A Name", "WR", "AAA", "X", datetime.date(1999, 1, 1)),
        ("p1", 2021, "A Name", None, "BBB", None, None),
        ("p1", 2021, "A Name", "TE", "CCC", None, None),
        ("p2", 2019, "B", "QB", "DDD", None, None),
        (None, 2022, "Ghost", "QB", "ZZZ", "Y", None),
    ]
    df = spark.createDataFrame(rows, "gsis_id string, season int, full_name string, position string, team string, "
                                     "college string, birth_date date")
    got = {r.player_id: r for r in masters.master_players(df).collect()}
    assert set(got) == {"p1", "p2"}
    p1 = got["p1"]
    assert (p1.team, p1.college, p1.position, p1.first_season, p1.last_season) == ("CCC", "X", "TE", 2020, 2021)
    assert p1.birth_date == datetime.date(1999, 1, 1) and p1.espn_id is None


def test_master_teams_and_games(spark):
    fr = spark.createDataFrame([("OAK", 1, "Old", "O", "AFC", "W", "c1", None), ("LV", 2, "New", "N", "AFC", "W", "c1", "c2")],
                               "team_abbr string, team_id int, team_name string, team_nick string, team_conf string, "
                               "team_division string, team_color string, team_color2 string")
    got = {r.team_id: r for r in masters.master_teams(fr).collect()}
    assert (got["OAK"].is_active, got["OAK"].canonical_abbr) == (False, "LV")
    assert (got["LV"].is_active, got["LV"].canonical_abbr) == (True, "LV")
    sch = spark.createDataFrame([("g1", "oak", "JAC", 24, 17, None), (None, "a", "b", 1, 2, 3), ("g1", "oak", "JAC", 24, 17, None)],
                                "game_id string, home_team string, away_team string, home_score int, away_score int, result int")
    games = masters.master_games(sch).collect()
    assert len(games) == 2 and games[0].home_team == "LV" and games[0].away_team == "JAX" and games[0].result is None
    derived = masters.master_games(sch.drop("result")).collect()
    assert derived[0].result == 7


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2), (None, 9)], "k string, v int")
    incoming = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    once = upsert.upsert_by_key(stored, incoming, ["k"])
    twice = upsert.upsert_by_key(once, incoming, ["k"])
    expect = sorted([("a", 1), ("b", None), ("c", 3), (None, 9)], key=str)
    assert sorted([tuple(r) for r in once.collect()], key=str) == expect
    assert sorted([tuple(r) for r in twice.collect()], key=str) == expect


def test_atomic_rewrite_keeps_old_data_on_failure(spark):
    lake = Lake.fresh(spark)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    lake.write(df, STAGED, "t")
    bad = lake.read(STAGED, "t").select((F.col("x") / F.lit(0)).cast("int").alias("x"), F.raise_error(F.lit("boom")).alias("y"))
    with pytest.raises(Exception):
        lake.write(bad, STAGED, "t")
    assert sorted(r.x for r in lake.read(STAGED, "t").collect()) == [1, 2]
    same_source = lake.read(STAGED, "t").withColumn("x", F.col("x") + 10)
    assert sorted(r.x for r in lake.write(same_source, STAGED, "t").collect()) == [11, 12]


def test_partition_replace(spark):
    lake = Lake.fresh(spark)
    base = spark.createDataFrame([(2020, 1), (2021, 1), (2021, 2)], "season int, week int")
    lake.write(base, STAGED, "p", partition_by=["season"])
    lake.replace_partitions(spark.createDataFrame([(2021, 9)], "season int, week int"), STAGED, "p", "season", [2021])
    got = sorted(tuple(r) for r in lake.read(STAGED, "p").select("season", "week").collect())
    assert got == [(2020, 1), (2021, 9)]


def test_json_and_csv_round_trip(spark):
    lake = Lake.fresh(spark)
    df = spark.createDataFrame(
        [("a, b", 1.5, None), ('say "hi"', float("nan"), 3), ("line\nbreak", float("inf"), 4), (None, None, None)],
        "s string, d double, n int",
    )
    jpath = os.path.join(lake.root.replace("file:", ""), f"j-{uuid.uuid4().hex}")
    sinks.export_json(df, jpath)
    back = sinks.read_json(spark, jpath, df.schema).collect()
    assert sorted(back, key=str) == sorted(sinks.finite_only(df).collect(), key=str)
    raw = "".join(open(os.path.join(jpath, f)).read() for f in os.listdir(jpath) if f.endswith(".json"))
    assert '"n":null' in raw
    cpath = os.path.join(lake.root.replace("file:", ""), f"c-{uuid.uuid4().hex}")
    clean = sinks.finite_only(df)
    sinks.export_csv(clean, cpath)
    back = sinks.read_csv(spark, cpath, df.schema).collect()
    assert sorted(back, key=str) == sorted(clean.collect(), key=str)
