import html

from pyspark.sql import functions as F

from huddle.functions.parsing import draft_parts, height_inches, to_double
from huddle.functions.text import (
    athletic_group, canonical_team, durability_group, name_key, resolver_group, team_alias_exact, token_sorted,
)


def test_name_keys(spark):
    rows = [("Tobin Marsh Jr.",), ("D'Arcy Vale III",), ("V. Reed",), ("José Núñez",), ("Jr.",), (None,),
            ("  Sam   ORTEGA  sr",), ("Ivan Ivanov",)]
    df = spark.createDataFrame(rows, "n string")
    got = {r.n: r.k for r in df.select("n", name_key("n").alias("k")).collect()}
    assert got["Tobin Marsh Jr."] == "tobin marsh"
    assert got["D'Arcy Vale III"] == "d arcy vale"
    assert got["V. Reed"] == "reed"
    assert got["José Núñez"] == "jos n ez"
    assert got["Jr."] == ""
    assert got[None] == ""
    assert got["  Sam   ORTEGA  sr"] == "sam ortega"
    assert got["Ivan Ivanov"] == "ivan ivanov"


def test_token_sort(spark):
    df = spark.createDataFrame([("marsh tobin",), ("tobin marsh",)], "k string")
    assert {r.s for r in df.select(token_sorted("k").alias("s")).collect()} == {"marsh tobin"}


def test_team_codes(spark):
    df = spark.createDataFrame([("oak",), ("JAC",), ("xyz",), (None,), ("LAR",), ("lar",)], "c string")
    got = [(r.c, r.canon, r.exact) for r in df.select("c", canonical_team("c").alias("canon"),
                                                       team_alias_exact("c").alias("exact")).collect()]
    assert ("oak", "LV", "oak") in got
    assert ("JAC", "JAX", "JAX") in got
    assert ("xyz", "XYZ", "xyz") in got
    assert (None, None, None) in got
    assert ("lar", "LA", "lar") in got


def test_position_groups(spark):
    df = spark.createDataFrame([(" olb ",), ("DE",), ("SS",), ("K",), ("EDGE",), (None,), ("",)], "p string")
    got = {r.p: (r.r, r.a, r.d) for r in df.select(
        "p", resolver_group("p").alias("r"), athletic_group("p").alias("a"), durability_group("p").alias("d")).collect()}
    assert got[" olb "] == ("LB", "EDGE", "EDGE")
    assert got["DE"] == ("DL", "EDGE", "EDGE")
    assert got["SS"] == ("DB", "S", "DB")
    assert got["K"] == ("K", "SPEC", "SPEC")
    assert got["EDGE"] == ("EDGE", "UNK", "UNK")
    assert got[None] == ("", "UNK", "UNK")
    assert got[""] == ("", "UNK", "UNK")


def test_parsers(spark):
    df = spark.createDataFrame(
        [("6-2", "Harbor Gulls / 3rd / 70th pick / 2021", "4.5"),
         ("5-11x", "Harbor Gulls / 3rd / 2021", "DNP"),
         ("74", None, "NaN"),
         (None, " A / 1st / pick / 20x ", " 7 ")],
        "ht string, drafted string, num string",
    )
    parts = draft_parts("drafted")
    rows = df.select(height_inches("ht").alias("h"), to_double("num").alias("x"),
                     *[v.alias(k) for k, v in parts.items()]).collect()
    assert [r.h for r in rows] == [74.0, 71.0, None, None]
    assert [r.x for r in rows] == [4.5, None, None, 7.0]
    assert (rows[0].draft_team, rows[0].draft_round, rows[0].draft_pick, rows[0].draft_year) == ("Harbor Gulls", "3rd", 70, 2021)
    assert (rows[1].draft_team, rows[1].draft_pick, rows[1].draft_year) == (None, None, None)
    assert (rows[3].draft_team, rows[3].draft_round, rows[3].draft_pick, rows[3].draft_year) == ("A", "1st", None, None)


def test_html_staging(spark):
    from huddle.sources.html_tables import stage_combine

    # a made-up export: comment before the table, th row header, empty cells, blank lines, entities
    html = (
        "<html><!--[if gte mso 9]><xml>x</xml><![endif]--><body><table><thead><tr><th>Player</th><th>Pos</th>"
        "<th>School</th><th>College</th><th>Ht</th><th>Wt</th><th>40yd</th><th>Vertical</th><th>Bench</th>"
        "<th>Broad Jump</th><th>3Cone</th><th>Shuttle</th><th>Drafted (tm/rnd/yr)</th></tr></thead><tbody>\n"
        "<tr><th>Al  Ray&amp;Co</th><td>WR</td><td>Bay &amp; Hill</td><td>Stats</td><td>6-1</td><td>201</td>"
        "<td>4.41</td><td></td><td>DNP</td><td>120</td><td></td><td></td>"
        "<td>Harbor Gulls / 2nd / 40th pick / 2019</td></tr>\n\n  \n"
        "<tr><th>Bo Lee</th><td>SAF</td><td></td><td></td><td>74</td><td>190</td><td></td><td>35</td>"
        "<td>12</td><td></td><td>7.1</td><td>4.2</td><td></td></tr></tbody></table></body></html>"
    )
    df = spark.createDataFrame([(1, "x.xls", html)], "export_id long, file_name string, html string")
    rows = stage_combine(df).orderBy("player_name").collect()
    assert len(rows) == 2
    a, b = rows
    assert a.player_name == "Al Ray&Co" and a.school == "Bay & Hill" and a.height_in == 73.0
    assert a.vertical_in is None and a.bench_reps is None and a.forty_yard == 4.41
    assert (a.draft_team, a.draft_round, a.draft_pick, a.draft_year) == ("Harbor Gulls", "2nd", 40, 2019)
    assert b.school is None and b.height_in is None and b.draft_team is None and b.shuttle == 4.2


def test_exports_of_one_file_are_parsed_by_many_tasks(spark):
    from huddle.sources.html_tables import stage_combine

    html = "<table><tbody><tr><th>Al Ray</th><td>WR</td></tr></tbody></table>"
    exports = spark.createDataFrame([(i, html) for i in range(40)], "export_id long, html string").coalesce(1)
    rows = stage_combine(exports).select("export_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.export_id for r in rows) == list(range(40))
    assert len({r.task for r in rows}) > 1


def test_character_references_and_several_bodies(spark):
    from huddle.sources.html_tables import decode_references, explode_table

    texts = ["A&amp;M", "&lt;b&gt; &quot;x&quot; &#39;", "Jos&eacute; &#233;&#xE9;&#x1F600;", "AT&T; &nosuch; &;", "&amp;lt;", "a & b", "&#55296; &#0;", "&NotEqualTilde;", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(decode_references(F.col("t"))).collect()]
    assert got[:6] == [html.unescape(t) for t in texts[:6]] and got[6:] == ["&#55296; &#0;", "≂̸", "", None]
    page = "<table><thead><tr><th>h</th></tr></thead><tbody><tr><td>1 &amp; 2</td></tr></tbody><tbody><tr><th> </th><td><b>3</b></td></tr></tbody></table>"
    rows = explode_table(spark.createDataFrame([(page,)], "html string")).orderBy("row_number").collect()
    assert [r.cells for r in rows] == [["1 & 2"], [None, "3"]]
    assert "Python" not in explode_table(spark.createDataFrame([(page,)], "html string"))._jdf.queryExecution().toString()
