"""Player identity resolution: attach a master `player_id` to rows of any feed.

Passes, first hit wins, every input row kept:

1. direct id  -- a non-null id column is taken as the player id (confidence 'gsis');
2. crosswalk  -- an outside id found in the id crosswalk ('pfr_id');
3. name       -- the normalised name, using the position group to separate namesakes ('exact'),
                 else the best fuzzy match of the name against the master ('fuzzy').

The name pass works on the distinct (name key, position group) pairs of the still-unresolved
rows, so a name repeated on millions of rows is decided once; the decisions are then attached to
the rows by the name and position as written, with a size-checked lookup join. Fuzzy matching is an exact similarity join
(:mod:`huddle.operators.similarity`), never a comparison of all pairs. Tables of names are merged: they grow
with the feeds, and a broadcast would pass them through the driver.

Name rules for one (key, group), in order:
  empty key -> unresolved; a group is given and exactly one master row with that key is in it ->
  that player; several -> unresolved (no fuzzy attempt); exactly one master row with the key ->
  that player; otherwise the five best fuzzy matches scoring >= threshold (score descending, then
  player id), restricted to those in the group if any are, and the first of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.text import name_key, resolver_group, token_sorted
from huddle.operators.joins import lookup_join
from huddle.operators.similarity import similar_pairs
from huddle.sources.lake import cut_lineage

FUZZY_TOP = 5


def crosswalk_index(crosswalk: DataFrame) -> DataFrame:
    """pfr_id -> gsis_id, from rows with both ids; per pfr_id the row of the latest db_season."""
    order = F.struct(F.col("db_season"), F.col("gsis_id").cast("string"))
    if "db_season" not in crosswalk.columns:
        order = F.col("gsis_id").cast("string")
    return (
        crosswalk.where(F.col("pfr_id").isNotNull() & F.col("gsis_id").isNotNull())
        .groupBy(F.col("pfr_id").cast("string").alias("pfr_id"))
        .agg(F.max_by(F.col("gsis_id").cast("string"), order).alias("gsis_id"))
    )


def master_name_index(master: DataFrame) -> DataFrame:
    """(player_id, mk, mgrp) for master rows with an id and a non-empty name key."""
    pos = F.col("position") if "position" in master.columns else F.lit(None).cast("string")
    return (
        master.select(
            F.col("player_id").cast("string").alias("player_id"),
            name_key("player_name").alias("mk"),
            resolver_group(pos).alias("mgrp"),
        )
        .where(F.col("player_id").isNotNull() & (F.col("mk") != ""))
    )


def fuzzy_candidates(keys: DataFrame, index: DataFrame, threshold: int = 90) -> DataFrame:
    """Every (nk, player_id, mgrp, score) whose token-sorted keys score >= threshold.

    `keys` has the name keys `nk`; `index` is :func:`master_name_index`.
    """
    probe = keys.select("nk").distinct().withColumn("a", token_sorted(F.col("nk")))
    idx = index.withColumn("b", token_sorted(F.col("mk")))
    pairs = similar_pairs(probe.select("a"), idx.select("b"), threshold)
    return (
        probe.join(pairs.hint("merge"), "a")
        .join(idx.hint("merge"), "b")
        .select("nk", "player_id", "mk", "mgrp", "score")
    )


def name_decisions(queries: DataFrame, index: DataFrame, threshold: int = 90) -> DataFrame:
    """Decide every distinct (nk, grp): returns (nk, grp, player_id, id_confidence), unresolved rows omitted."""
    index = cut_lineage(index)  # read by every join below, so that name keys are made once
    q = queries.select("nk", "grp").where(F.col("nk") != "").distinct()
    by_key = index.groupBy(F.col("mk").alias("nk")).agg(
        F.count(F.lit(1)).alias("n_key"), F.min("player_id").alias("id_key")
    )
    by_group = index.where(F.col("mgrp") != "").groupBy(F.col("mk").alias("nk"), F.col("mgrp").alias("grp")).agg(
        F.count(F.lit(1)).alias("n_grp"), F.min("player_id").alias("id_grp")
    )
    looked = q.join(by_group.hint("merge"), ["nk", "grp"], "left").join(by_key.hint("merge"), ["nk"], "left")
    given = F.col("grp") != ""
    n_grp = F.coalesce(F.col("n_grp"), F.lit(0))
    n_key = F.coalesce(F.col("n_key"), F.lit(0))
    looked = looked.withColumn(
        "exact_id",
        F.when(given & (n_grp == 1), F.col("id_grp")).when(given & (n_grp > 1), F.lit(None)).when(
            n_key == 1, F.col("id_key")
        ),
    ).withColumn("decided", (given & (n_grp >= 1)) | (n_key == 1))
    looked = looked.persist()

    exact = looked.where(F.col("decided") & F.col("exact_id").isNotNull()).select(
        "nk", "grp", F.col("exact_id").alias("player_id"), F.lit("exact").alias("id_confidence")
    )

    pending = looked.where(~F.col("decided")).select("nk", "grp")
    cands = fuzzy_candidates(pending, index, threshold)
    best = Window.partitionBy("nk").orderBy(F.col("score").desc(), F.col("player_id").asc())
    top = cands.withColumn("rk", F.row_number().over(best)).where(F.col("rk") <= FUZZY_TOP)
    chosen = (
        pending.join(top.hint("merge"), "nk")
        .groupBy("nk", "grp")
        .agg(
            F.min_by(
                "player_id",
                F.struct(
                    F.when((F.col("grp") != "") & (F.col("mgrp") == F.col("grp")), 0).otherwise(1),
                    -F.col("score"),
                    F.col("player_id"),
                ),
            ).alias("player_id")
        )
        .select("nk", "grp", "player_id", F.lit("fuzzy").alias("id_confidence"))
    )
    return exact.unionByName(chosen)


def direct_and_crosswalk(
    df: DataFrame,
    crosswalk: DataFrame | None = None,
    *,
    gsis_id_col: str | None = None,
    pfr_id_col: str | None = None,
    name_col: str | None = None,
    position_col: str | None = None,
) -> DataFrame:
    """`df` with the id passes applied: `__pid` and `__conf` so far, plus the name `__name` and position
    `__pos` as written when a name pass follows. Passes whose column is absent are skipped.

    The direct id is read before anything named `player_id` is written, so a feed whose id column
    is itself `player_id` keeps its ids.
    """
    cols = df.columns
    work = df
    pid = F.lit(None).cast("string")
    conf = F.lit(None).cast("string")

    if gsis_id_col and gsis_id_col in cols:
        work = work.withColumn("__pid1", F.col(gsis_id_col).cast("string"))
        conf = F.when(F.col("__pid1").isNotNull(), F.lit("gsis"))
        pid = F.col("__pid1")

    if pfr_id_col and pfr_id_col in cols and crosswalk is not None:
        xw = crosswalk_index(crosswalk).select(F.col("pfr_id").alias("__pfr"), F.col("gsis_id").alias("__pid2"))
        work = lookup_join(work.withColumn("__pfr", F.col(pfr_id_col).cast("string")), xw, ["__pfr"], "left")
        conf = F.when(pid.isNotNull(), conf).when(F.col("__pid2").isNotNull(), F.lit("pfr_id"))
        pid = F.coalesce(pid, F.col("__pid2"))

    extra = {"__pid": pid, "__conf": conf}
    if name_col and name_col in cols:
        pos = F.col(position_col) if position_col and position_col in cols else F.lit(None).cast("string")
        extra["__name"] = F.col(name_col).cast("string")
        extra["__pos"] = F.coalesce(pos.cast("string"), F.lit(""))
    return work.withColumns(extra).select(*[F.col(f"`{c}`") for c in cols], *extra.keys())


def _spellings(work: DataFrame) -> DataFrame:
    """Every distinct name and position of the unresolved rows, with name key `nk` and position group `grp`.

    The pairs are kept, so that keys are made once per spelling and not once per row.
    """
    pairs = work.where(F.col("__pid").isNull() & F.col("__name").isNotNull()).select("__name", "__pos").distinct().persist()
    return pairs.select("__name", "__pos", name_key("__name").alias("nk"), resolver_group("__pos").alias("grp"))


def pending_names(work: DataFrame) -> DataFrame | None:
    """Distinct (nk, grp) of the rows the id passes left unresolved; None when there is no name pass."""
    return _spellings(work).select("nk", "grp").distinct() if "__name" in work.columns else None


def attach_names(work: DataFrame, decisions: DataFrame | None) -> DataFrame:
    """Finish resolution: unresolved rows take the name decision of their (nk, grp); output columns
    are the input columns (an existing `player_id` keeps its place) plus `player_id` and `id_confidence`."""
    cols = [c for c in work.columns if not c.startswith("__") and c != "id_confidence"]
    pid, conf = F.col("__pid"), F.col("__conf")
    if decisions is not None and "__name" in work.columns:
        d = _spellings(work).join(decisions.hint("merge"), ["nk", "grp"]).select(
            "__name", "__pos", F.col("player_id").alias("__pid3"), F.col("id_confidence").alias("__conf3")
        )
        work = lookup_join(work, d, ["__name", "__pos"], "left")
        conf = F.when(pid.isNotNull(), conf).otherwise(F.col("__conf3"))
        pid = F.coalesce(pid, F.col("__pid3"))
    select = [pid.alias("player_id") if c == "player_id" else F.col(f"`{c}`") for c in cols]
    if "player_id" not in cols:
        select.append(pid.alias("player_id"))
    select.append(conf.alias("id_confidence"))
    return work.select(*select)


def resolve_ids(
    df: DataFrame,
    master: DataFrame,
    crosswalk: DataFrame | None = None,
    *,
    gsis_id_col: str | None = None,
    pfr_id_col: str | None = None,
    name_col: str | None = None,
    position_col: str | None = None,
    threshold: int = 90,
    decisions: DataFrame | None = None,
) -> DataFrame:
    """Add `player_id` and `id_confidence` to every row of `df`; passes whose column is absent are skipped.

    `decisions` (nk, grp, player_id, id_confidence) may be given when they were computed once for
    several feeds (:func:`name_decisions` over the union of their pending names); a decision
    depends only on the name key and position group, so sharing them changes no result.
    """
    work = direct_and_crosswalk(
        df, crosswalk, gsis_id_col=gsis_id_col, pfr_id_col=pfr_id_col, name_col=name_col, position_col=position_col
    )
    if decisions is None and "__name" in work.columns:
        # Stored, so that the plans of all that is made from this feed don't hold the matching of names.
        decisions = cut_lineage(name_decisions(pending_names(work), master_name_index(master), threshold))
    return attach_names(work, decisions)


def resolution_summary(resolved: DataFrame) -> DataFrame:
    """One row: totals, resolved share (half-even to four places, 0 when empty) and counts per confidence."""
    agg = resolved.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("player_id").alias("resolved"),
        *[F.count_if(F.col("id_confidence") == c).alias(c) for c in ("gsis", "pfr_id", "exact", "fuzzy")],
    )
    total = F.col("total_rows")
    return agg.select(
        "total_rows",
        "resolved",
        (total - F.col("resolved")).alias("unresolved"),
        F.when(total > 0, F.bround(F.col("resolved") / total, 4)).otherwise(F.lit(0.0)).alias("resolution_rate"),
        *[F.col(c).cast("bigint").alias(c) for c in ("gsis", "pfr_id", "exact", "fuzzy")],
    )


def match_rates(resolved: dict[str, DataFrame]) -> DataFrame:
    """Five rows per resolved feed, one per confidence level, each beside the feed's totals; an empty feed has zeros."""
    levels = F.array(*[
        F.struct(F.lit(c).alias("confidence"), F.col(c).alias("row_count"))
        for c in ("gsis", "pfr_id", "exact", "fuzzy", "unresolved")
    ])
    parts = [
        resolution_summary(df).select(F.lit(feed).alias("feed"), F.inline(levels), "total_rows", "resolved", "resolution_rate")
        for feed, df in resolved.items()
    ]
    return reduce(DataFrame.unionByName, parts)
