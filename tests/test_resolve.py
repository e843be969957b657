from huddle.operators.resolve import direct_and_crosswalk, master_name_index, name_decisions, resolution_summary, resolve_ids

MASTER = [("1", "Tobin Marsh", "WR"), ("2", "John Lee", "CB"), ("3", "Sam Ortega", "QB"), ("4", "Sam Ortega", "LB"),
          ("5", "Kai Dunn", "FS"), ("6", "Kai Dunn", "CB"), ("7", "Mark Stone", "TE"), ("8", "Eli Banks", "RB")]


def _master(spark):
    return spark.createDataFrame(MASTER, "player_id string, player_name string, position string")


def test_resolution_rules(spark):
    xw = spark.createDataFrame([("x1", "2", 2024), ("x1", "7", 2023), ("x2", None, 2024)],
                               "pfr_id string, gsis_id string, db_season int")
    rows = [
        ("99", None, None, None, "99", "gsis"),
        (None, "x1", "Tobin Marsh", None, "2", "pfr_id"),
        (None, None, "Sam Ortega", "OLB", "4", "exact"),
        (None, None, "Kai Dunn", "SS", None, None),
        (None, None, "Tobin Marsh Jr.", "QB", "1", "exact"),
        (None, None, "Sam Ortega", None, "3", "fuzzy"),
        (None, None, "Marsh Tobin", "WR", "1", "fuzzy"),
        (None, None, "Jon Lee", "QB", "2", "fuzzy"),
        (None, None, "Mark Stome", "TE", "7", "fuzzy"),
        (None, None, "Eli Bonks", "RB", None, None),
        (None, "x2", "", None, None, None),
        (None, None, None, "WR", None, None),
        (None, None, "Sam Ortega", "OLB", "4", "exact"),
    ]
    df = spark.createDataFrame(rows, "gid string, pfr string, name string, pos string, want_id string, want_conf string")
    out = resolve_ids(df, _master(spark), xw, gsis_id_col="gid", pfr_id_col="pfr", name_col="name", position_col="pos")
    got = out.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.player_id, r.id_confidence) == (r.want_id, r.want_conf), r
    assert out.columns[-2:] == ["player_id", "id_confidence"]


def test_name_keys_are_not_made_for_every_row(spark):
    df = spark.range(5).selectExpr("string(id) name", "'QB' pos")
    plan = direct_and_crosswalk(df, name_col="name", position_col="pos")._jdf.queryExecution().executedPlan().toString()
    assert "regexp_replace" not in plan


def test_tables_of_names_are_not_broadcast(spark):
    queries = spark.createDataFrame([("jon lee", "QB")], "nk string, grp string")
    plan = name_decisions(queries, master_name_index(_master(spark)))._jdf.queryExecution().executedPlan().toString()
    # Counts of single characters may be: there are few.
    assert [line for line in plan.split("\n") if "BroadcastHashJoin" in line and "token" not in line] == []


def test_resolved_feed_does_not_hold_the_matching_of_names(spark):
    df = spark.createDataFrame([("Jon Lee", "QB"), ("Tobin Marsh", "WR")], "name string, pos string")
    out = resolve_ids(df, _master(spark), name_col="name", position_col="pos")
    assert "levenshtein" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r.player_id for r in out.collect()} == {"1", "2"}


def test_direct_id_column_named_player_id(spark):
    df = spark.createDataFrame([("00-1", 2020), (None, 2021)], "player_id string, season int")
    out = resolve_ids(df, _master(spark), gsis_id_col="player_id").collect()
    assert [(r.player_id, r.id_confidence) for r in out] == [("00-1", "gsis"), (None, None)]


def test_summary(spark):
    df = spark.createDataFrame([("1", "gsis"), ("2", "fuzzy"), (None, None)], "player_id string, id_confidence string")
    r = resolution_summary(df).collect()[0]
    assert (r.total_rows, r.resolved, r.unresolved, r.resolution_rate) == (3, 2, 1, 0.6667)
    assert (r.gsis, r.pfr_id, r.exact, r.fuzzy) == (1, 0, 0, 1)
    empty = resolution_summary(df.limit(0)).collect()[0]
    assert empty.resolution_rate == 0.0 and empty.total_rows == 0
