"""Peer-relative statistics: z-scores, ratios to the group mean and percentile ranks within groups.

Group statistics are computed with one aggregate (partial aggregation runs before the shuffle, so
a hot group costs one row per task) and attached with a size-checked lookup join. The large table
is therefore never sorted or shuffled by a handful of group keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.joins import lookup_join
from huddle.sources.lake import cut_lineage


def finite(c) -> Column:
    """A double column with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def group_zscores(
    df: DataFrame,
    values: dict[str, str],
    groups: list[str],
    min_count: int = 3,
    max_groups: int | None = None,
) -> DataFrame:
    """Add one z-score column per entry of `values` (output name -> input column).

    z = (x - group mean) / population standard deviation of the group's non-null x. Null when x is
    null, a group key is null, the group has fewer than `min_count` non-null values, or the
    deviation is 0. `max_groups` bounds the number of groups where the key domain is closed (a
    fixed vocabulary); the statistics are then broadcast without counting them first.
    """
    tag = "__zs"
    aggs = []
    for i, src in enumerate(values.values()):
        x = finite(src)
        aggs += [
            F.count(x).alias(f"{tag}n{i}"),
            F.avg(x).alias(f"{tag}m{i}"),
            F.stddev_pop(x).alias(f"{tag}s{i}"),
        ]
    stats = df.where(_all_not_null(groups)).groupBy(*groups).agg(*aggs)
    joined = lookup_join(df, stats, groups, "left", known_rows=max_groups)
    outs = []
    for i, (out, src) in enumerate(values.items()):
        n, m, s = F.col(f"{tag}n{i}"), F.col(f"{tag}m{i}"), F.col(f"{tag}s{i}")
        x = finite(src)
        outs.append(F.when(x.isNotNull() & (n >= min_count) & (s != 0), (x - m) / s).alias(out))
    return joined.select(*[F.col(c) for c in df.columns], *outs)


def ratio_to_group_mean(
    df: DataFrame, value: Column, groups: list[str], out: str, max_groups: int | None = None
) -> DataFrame:
    """value / (group mean of the non-null values) where that mean is positive, else null."""
    tag = "__ratio_v"
    with_v = df.withColumn(tag, finite(value))
    stats = with_v.where(_all_not_null(groups)).groupBy(*groups).agg(F.avg(tag).alias("__ratio_m"))
    joined = lookup_join(with_v, stats, groups, "left", known_rows=max_groups)
    m = F.col("__ratio_m")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(m > 0, F.col(tag) / m).alias(out),
    )


def value_ranges(counts: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Add `__range`, the number of the range of (group, value) that a row lies in.

    Ranges hold about the same number of rows, so a large group is cut into many. They are stored, since two
    later steps have to see the same ones.
    """
    ranges = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(counts.repartitionByRange(ranges, *groups, value).withColumn("__range", F.spark_partition_id()))


def group_percentile(df: DataFrame, value: str, groups: list[str], out: str) -> DataFrame:
    """100 * (average 1-based ascending rank of the tied values) / (non-null count of the group).

    Rows are first reduced to one row per (group, value) with its multiplicity, so repeated
    values -- however hot -- cost one row. These are counted per value range; a rank is the running
    sum within the range plus what lies in the lower ranges of the group.
    """
    x = finite(value)
    counts = (
        df.where(_all_not_null(groups) & x.isNotNull())
        .groupBy(*groups, x.alias("__pv"))
        .agg(F.count(F.lit(1)).alias("__pc"))
    )
    counts = value_ranges(counts, groups, "__pv")
    whole = Window.partitionBy(*groups)
    lower = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*groups, "__range").agg(F.sum("__pc").alias("__n")).select(
        *groups, "__range", F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__lower"), F.sum("__n").over(whole).alias("__all")
    )
    within = Window.partitionBy(*groups, "__range").orderBy("__pv").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("__below", F.coalesce(F.sum("__pc").over(within), F.lit(0))).join(ranges, [*groups, "__range"])
    below = F.col("__lower") + F.col("__below")
    ranks = ranked.select(*groups, "__pv", (F.lit(100.0) * (below + (F.col("__pc") + 1) / 2.0) / F.col("__all")).alias(out))
    keyed = df.withColumn("__pv", x)
    joined = lookup_join(keyed, ranks, groups + ["__pv"], "left")
    return joined.select(*[F.col(c) for c in df.columns], out)
