"""Joins against derived lookup tables whose size is only known at run time.

A lookup side is counted first. Up to `max_rows` rows it is broadcast, so the large side keeps its
partitioning and is never shuffled. A broadcast passes through the driver, which holds it several times over,
so `max_rows` stays at some tens of megabytes. Beyond that the join shuffles both sides, with the large side
salted: each large row gets one of `salt_buckets` salts (a hash of the row) and the lookup side
is replicated once per salt, so neither a hot key nor the null keys of an outer join end up in one
task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
SALT_BUCKETS = 16


def counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Persist a derived table and count it, so that it is computed once for the check and the join."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.count()


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    max_rows: int = BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
    known_rows: int | None = None,
) -> DataFrame:
    """`big.join(small, on, how)` for a lookup side of unknown size; output columns as a plain join.

    `known_rows` is an upper bound on the lookup side that holds by construction (for example,
    one row per code of a fixed vocabulary); within the broadcast limit it replaces the count.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if known_rows is not None and known_rows <= max_rows:
        return big.join(F.broadcast(small), on, how)
    small, n = counted(small)
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    salt = "__salt"
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)))
    replicated = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
    # Spark takes the replicated side to be no larger than the side itself, and might broadcast it after all.
    return salted_big.join(replicated.hint("merge"), on + [salt], how).drop(salt)
