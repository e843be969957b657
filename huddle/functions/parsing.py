"""Parsers for the text fields of the combine exports, applied as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huddle.functions.text import strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def height_inches(c) -> Column:
    """'6-2' -> 74.0. Only text starting with digits-dash-digits parses; anything else is null."""
    text = _col(c)
    feet = F.regexp_extract(text, r"^\s*(\d+)-(\d+)", 1).try_cast("double")
    inches = F.regexp_extract(text, r"^\s*(\d+)-(\d+)", 2).try_cast("double")
    return feet * 12 + inches


def to_double(c) -> Column:
    """Numeric text to double; unparseable text and NaN become null."""
    v = strip(_col(c).cast("string")).try_cast("double")
    return F.when(~F.isnan(v), v)


def draft_parts(c) -> dict[str, Column]:
    """Split 'Team / 3rd / 70th pick / 2021' into team, round text, pick and year.

    Fewer than four '/'-separated parts give four nulls. The pick is the first digit run of the
    third part and the year the first four consecutive digits of the fourth.
    """
    parts = F.split(_col(c), "/")
    ok = F.size(parts) >= 4

    def part(i: int) -> Column:
        return F.when(ok, strip(F.try_element_at(parts, F.lit(i))))

    pick = F.regexp_extract(part(3), r"(\d+)", 1).try_cast("int")
    year = F.regexp_extract(part(4), r"(\d{4})", 1).try_cast("int")
    return {
        "draft_team": part(1),
        "draft_round": part(2),
        "draft_pick": F.when(ok, pick),
        "draft_year": F.when(ok, year),
    }
