"""Read-only SQL: Spark's parser admits single queries only; parameters bind."""

import pytest

from huddle import jobs
from huddle.sources.views import is_read_only, query_sql, register_lake_views


@pytest.mark.parametrize("sql", [
    "SELECT 1",
    "WITH t AS (SELECT 1 AS x) SELECT x FROM t",
    "VALUES (1), (2)",
    "SELECT 'drop table x; insert' AS harmless_text",
    "SELECT a, count(*) AS n FROM t WHERE b IN (SELECT b FROM u) GROUP BY a HAVING n > 1 ORDER BY n DESC LIMIT 5",
    "SELECT *, rank() OVER (PARTITION BY a ORDER BY b) FROM t JOIN u USING (a) LATERAL VIEW explode(x) e AS y",
])
def test_queries_are_admitted(spark, sql):
    assert is_read_only(spark, sql)


@pytest.mark.parametrize("sql", [
    "INSERT INTO t VALUES (1)",
    "DROP TABLE t",
    "SET spark.sql.shuffle.partitions = 1",
    "CACHE TABLE t",
    "SELECT 1; DROP TABLE t",
    "CREATE TEMPORARY VIEW v AS SELECT 1",
    "SELECT java_method('java.lang.System', 'getProperty', 'user.home')",
    "SELECT * FROM (SELECT reflect('java.util.UUID', 'randomUUID'))",
    "SELECT * FROM parquet.`/some/folder`",
    f"SELECT {', '.join(map(str, range(60)))}, java_method('java.util.UUID', 'randomUUID')",
    "WITH t AS (SELECT 1 AS a) SELECT a FROM t ORDER BY transform(array(a), x -> reflect('java.util.UUID', 'randomUUID'))",
    "SELECT IDENTIFIER('java_method')('java.util.UUID', 'randomUUID')",
    "SELECT * FROM IDENTIFIER('parquet.`/some/folder`')",
    "SELECT 1 WHERE EXISTS (SELECT * FROM csv.`/some/file`)",
    "SELECT TRANSFORM (a) USING 'cat' AS (b) FROM t",
])
def test_commands_are_rejected(spark, sql):
    assert not is_read_only(spark, sql)
    with pytest.raises(ValueError):
        query_sql(spark, sql)


def test_parameters_bind(spark):
    spark.createDataFrame([("Mara", "WR"), ("Omar", "QB"), ("Lee", "WR")], "name string, position string") \
        .createOrReplaceTempView("people_for_sql_test")
    rows = query_sql(
        spark, "SELECT name FROM people_for_sql_test WHERE position = ? AND name ILIKE ? ORDER BY name", ["WR", "%mar%"]
    ).collect()
    assert [r["name"] for r in rows] == ["Mara"]


def test_all_lake_views_are_found_in_any_case(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("player_profiles", "TEAM_PERFORMANCE", "Combine", "player_crosswalk", "depth_charts", "players", "Player_Athletic_Profiles"):
        assert jobs.query_sql(spark, folder, f"SELECT count(*) AS n FROM {name}", None).first().n > 0, name
    # the same rows as the listed views have
    lake = jobs._standing_lake(spark, folder)[0]
    for row in register_lake_views(lake).collect():
        assert jobs.query_sql(spark, folder, f"SELECT count(*) AS n FROM {row.view_name}", None).first().n == row.rows
