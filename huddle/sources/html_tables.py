"""Staging of HTML table exports (spreadsheet-named HTML files, one <table> per document).

Rows and cells are cut out and decoded with Spark's own expressions, one document per row of the
input. Documents are dealt out first: they compress so well that a single task would read very many.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.parsing import draft_parts, height_inches, to_double
from huddle.functions.text import squish

_TABLE = r"(?is)<table\b.*?</table\s*>"
_THEAD = r"(?is)<thead\b.*?</thead\s*>"
_TBODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody\s*>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>"
_TAG = r"(?s)<[^>]*>"
_COMMENT = r"(?s)<!--.*?-->"


_REFERENCE = r"^(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);"


def decode_references(text: Column) -> Column:
    """Replace character references by their characters: names (&amp;) and numbers (&#233;, &#xE9;), each with its semicolon.

    Unknown names and numbers that are no character stay as written.
    """
    named = F.from_json(F.lit(json.dumps({name[:-1]: char for name, char in html5.items() if name.endswith(";")})), "map<string,string>")

    def decoded(part: Column, i: Column) -> Column:
        name = F.regexp_extract(part, _REFERENCE, 1)
        code = F.when(name.rlike("^#[0-9]"), F.substring(name, 2, 7).cast("int")).when(
            name.startswith("#"), F.conv(F.substring(name, 3, 6), 16, 10).cast("int")
        )
        is_character = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        number = F.when(is_character, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        char = F.when(name.startswith("#"), number).when(name != "", F.try_element_at(named, name))
        rest = F.substr(part, F.length(name) + 2)
        return F.when(i == 0, part).otherwise(F.coalesce(F.concat(char, rest), F.concat(F.lit("&"), part)))

    return F.when(text.contains("&"), F.array_join(F.transform(F.split(text, "&"), decoded), "")).otherwise(text)


def table_rows(html_col: Column) -> Column:
    """Array of the body rows (inner HTML of each <tr>, of every <tbody>) of the first <table> of a document."""
    doc = F.regexp_replace(html_col, _COMMENT, "")
    table = F.regexp_extract(doc, _TABLE, 0)
    body = F.when(F.regexp_like(table, F.lit(r"(?is)<tbody\b")), F.array_join(F.regexp_extract_all(table, F.lit(_TBODY), 1), "")).otherwise(
        F.regexp_replace(table, _THEAD, "")
    )
    return F.regexp_extract_all(body, F.lit(_ROW), 1)


def row_cells(row_col: Column) -> Column:
    """Array of cell texts of one row: tags removed, references decoded, white space squeezed; empty cells null."""

    def cleaned(cell: Column) -> Column:
        text = squish(decode_references(F.regexp_replace(cell, _TAG, "")))
        return F.when(text != "", text)

    return F.transform(F.regexp_extract_all(row_col, F.lit(_CELL), 1), cleaned)


def explode_table(exports: DataFrame, html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per body row of each document: the kept columns, the row number and the cleaned cells."""
    keep = keep or []
    rows = exports.select(*keep, F.posexplode(table_rows(F.col(html_column))).alias("row_number", "tr"))
    return rows.select(*keep, "row_number", row_cells(F.col("tr")).alias("cells"))


def stage_combine(exports: DataFrame) -> DataFrame:
    """Typed prospect rows from combine exports; cells map by position to the 13 export headers.

    The College link column is dropped, heights become inches, drills and weight become doubles
    (non-numeric text such as 'DNP' is null) and the Drafted text is split into team, round,
    pick and year. Repeated prospects stay.
    """
    spread = exports.repartition(2 * exports.sparkSession.sparkContext.defaultParallelism)
    rows = explode_table(spread, keep=["export_id"])

    def cell(i: int) -> Column:
        return F.try_element_at(F.col("cells"), F.lit(i + 1))

    drafted = draft_parts(cell(12))
    return rows.select(
        F.col("export_id").cast("bigint").alias("export_id"),
        cell(0).alias("player_name"),
        cell(1).alias("position"),
        cell(2).alias("school"),
        height_inches(cell(4)).alias("height_in"),
        to_double(cell(5)).alias("weight_lbs"),
        to_double(cell(6)).alias("forty_yard"),
        to_double(cell(7)).alias("vertical_in"),
        to_double(cell(8)).alias("bench_reps"),
        to_double(cell(9)).alias("broad_jump_in"),
        to_double(cell(10)).alias("three_cone"),
        to_double(cell(11)).alias("shuttle"),
        drafted["draft_team"].alias("draft_team"),
        drafted["draft_round"].alias("draft_round"),
        drafted["draft_pick"].alias("draft_pick"),
        drafted["draft_year"].alias("draft_year"),
    )
