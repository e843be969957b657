"""Keyed merge of new rows into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert_by_key(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `incoming` replace stored rows with the same key (all values, nulls included);
    stored keys absent from `incoming` stay; nothing is deleted. Merging the same rows again
    changes nothing.

    An anti join keeps the untouched stored rows and a union adds the incoming ones: no window,
    no sort, one shuffle on the key.
    """
    incoming = incoming.select(*stored.columns)
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming)
