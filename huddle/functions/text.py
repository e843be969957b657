"""Text keys: team codes, position groups and player-name match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huddle.functions.vocab import (
    ATHLETIC_GROUPS,
    DURABILITY_GROUPS,
    NAME_SUFFIXES,
    RESOLVER_GROUPS,
    TEAM_ALIASES,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    """A map literal built from a Python dict (keys and values as strings)."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def strip(c) -> Column:
    """Remove surrounding white space of any kind (Spark's trim only removes blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def squish(c) -> Column:
    """Strip surrounding white space and turn inner white-space runs into one blank."""
    return strip(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def canonical_team(c) -> Column:
    """Upper-case a team code and replace relocated or vendor codes by the franchise code.

    Unknown codes stay upper-cased, null stays null; no trimming.
    """
    up = F.upper(_col(c))
    return F.coalesce(F.try_element_at(literal_map(TEAM_ALIASES), up), up)


def team_alias_exact(c) -> Column:
    """Case-sensitive alias lookup: a code not in the alias map stays as it is."""
    code = _col(c)
    return F.coalesce(F.try_element_at(literal_map(TEAM_ALIASES), code), code)


def position_code(c) -> Column:
    """Trimmed, upper-cased position code."""
    return F.upper(strip(c))


def resolver_group(c) -> Column:
    """Position group used to separate namesakes; '' for a missing position."""
    code = position_code(c)
    return F.coalesce(F.try_element_at(literal_map(RESOLVER_GROUPS), code), code, F.lit(""))


def athletic_group(c) -> Column:
    """Position group for athletic comparisons; UNK for unknown or missing codes."""
    return F.coalesce(F.try_element_at(literal_map(ATHLETIC_GROUPS), position_code(c)), F.lit("UNK"))


def durability_group(c) -> Column:
    """Position group for durability comparisons; UNK for unknown or missing codes."""
    return F.coalesce(F.try_element_at(literal_map(DURABILITY_GROUPS), position_code(c)), F.lit("UNK"))


_SUFFIX_PATTERN = r"(?U)\b(" + "|".join(NAME_SUFFIXES) + r")\b\.?"


def name_key(c) -> Column:
    """Match key of a person's name.

    Lower-case; delete generational suffixes (whole words, optional dot) anywhere; every character
    outside a-z becomes a blank; collapse blank runs; trim. A null name gives ''.
    """
    k = F.lower(_col(c))
    k = F.regexp_replace(k, _SUFFIX_PATTERN, "")
    k = F.regexp_replace(k, r"(?U)[^a-z\s]", " ")
    k = F.regexp_replace(k, r"(?U)\s+", " ")
    return F.coalesce(F.trim(k), F.lit(""))


def token_sorted(c) -> Column:
    """Tokens of a blank-separated key sorted and re-joined with one blank."""
    return F.array_join(F.array_sort(F.split(_col(c), " ")), " ")
