"""Exact similarity join on names: every pair whose score reaches a threshold, without comparing all pairs.

score(a, b) = 200 * LCS(a, b) / (len(a) + len(b)) on token-sorted name keys.

Blocking (partition-based, after Li, Deng, Wang and Feng, "Pass-Join", PVLDB 2011): a pair scoring
at least t is at most (len(a) + len(b)) * (100 - t) / 100 insertions and deletions apart; their number k is
even where the lengths differ by an even number, else odd. Cut b into k + 1 segments; at least one segment
survives intact in a, shifted by at most k positions. The index side (b) emits its segments for each k that
some length of a allows, two or three at most for names; the probe side (a) emits, for every compatible length of b, the
substrings that could equal each segment. An equi-join on (text, len(b), k, segment number) yields every
qualifying pair. Lengths are pruned first: a score of t needs 200 * min(len) >= t * (len(a) + len(b)).
Pairs are dropped within the join if over k letters differ in whether they occur an odd number of times, or if the
Levenshtein distance is over k, as a change of one character counts there as one step and here as two; only the
others are compared for their common subsequence.

A segment that many index names have ("john") would pair all of them with every probe that has it. Such common
segments need another match: what surrounds the segment in a and in b is still at most k insertions and
deletions apart, so it is cut and matched the same way, and only names that agree in both are paired.

When k + 1 exceeds len(b) (thresholds below about 67) segments would be empty, so those lengths
use a prefix filter instead: a qualifying pair shares at least m = ceil(t * (len(a) + len(b)) / 200)
characters counted with multiplicity (the LCS is a common sub-multiset), so with every string's
character tokens ('c#i' for the i-th occurrence of c) ordered by global rarity, the first
len - m + 1 tokens of the two strings intersect. Each side uses the least m its length allows, so
the candidates are a superset of the matches, and rare tokens keep them few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.lcs import lcs_length_udf
from huddle.operators.joins import lookup_join
from huddle.sources.lake import cut_lineage


def _check(threshold: int) -> int:
    if not isinstance(threshold, int) or not 0 < threshold <= 100:
        raise ValueError("threshold must be an integer in 1..100")
    return threshold


def max_indels(length: Column, t: int, partner: Column | None = None) -> Column:
    """The most insertions and deletions between two strings that score at least `t`, by their lengths (by default, equal)."""
    total = length + (length if partner is None else partner)
    most = F.floor(total * F.lit(100 - t) / F.lit(100)).cast("int")
    return most - F.pmod(most - total, F.lit(2))


def length_band(length: Column, t: int) -> tuple[Column, Column]:
    """Lengths of partners that can still reach the threshold: [ceil(t*l/(200-t)), floor(l*(200-t)/t)]."""
    lo = F.ceil(length * F.lit(t) / F.lit(200 - t)).cast("int")
    hi = F.floor(length * F.lit(200 - t) / F.lit(t)).cast("int")
    return lo, hi


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """Spread rows over enough tasks to keep every core busy, however few bytes they are: each grows into many rows."""
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(2 * tasks, *columns)


def _seq(lo: Column, hi: Column) -> Column:
    """sequence(lo, hi), empty when lo > hi (Spark would count down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def _segment(length: Column, k: Column, j: Column) -> tuple[Column, Column]:
    """Start (0-based) and length of segment j of a string of `length` cut into k + 1 parts."""
    n = k + 1
    base = F.floor(length / n).cast("int")
    extra = (length - base * n).cast("int")
    start = j * base + F.least(j, extra)
    size = base + F.when(j < extra, 1).otherwise(0)
    return start, size


def _occurrence_tokens(c: Column) -> Column:
    """The characters of a string as tokens 'c#i', i counting earlier occurrences of c (from 1)."""
    chars = F.split(c, "")
    return F.transform(
        chars,
        lambda ch, i: F.concat(ch, F.lit("#"), F.size(F.filter(F.slice(chars, 1, i + 1), lambda x: x == ch)).cast("string")),
    )


def letter_parities(c: Column) -> Column:
    """A bit for every letter that occurs an odd number of times. An insertion or deletion changes one bit."""
    return F.aggregate(F.split(c, ""), F.lit(0).cast("bigint"), lambda bits, ch: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(ch))))


def _min_common(length: Column, t: int) -> Column:
    """Least number of shared characters a qualifying partner of any allowed length implies."""
    lo, _ = length_band(length, t)
    return F.ceil((length + lo) * F.lit(t) / F.lit(200)).cast("int")


def _prefix_candidates(a_side: DataFrame, b_side: DataFrame, t: int) -> DataFrame:
    """(a, b) pairs whose rarest-first token prefixes intersect and whose lengths are compatible."""
    a_tok = a_side.select(F.col("a").alias("s"), F.lit("a").alias("side"))
    b_tok = b_side.select(F.col("b").alias("s"), F.lit("b").alias("side"))
    both = a_tok.unionByName(b_tok).withColumn("tokens", _occurrence_tokens(F.col("s")))
    exploded = both.select("s", "side", F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = lookup_join(exploded, freq, ["token"], "inner")
    prefix_len = F.length("s") - _min_common(F.length("s"), t) + 1
    prefixes = (
        ranked.groupBy("s", "side")
        .agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("ordered"))
        .select("s", "side", F.explode(F.slice("ordered", 1, F.greatest(prefix_len, F.lit(1)))).alias("p"))
        .select("s", "side", F.col("p.token").alias("token"))
    )
    left = prefixes.where(F.col("side") == "a").select(F.col("s").alias("a"), "token")
    right = prefixes.where(F.col("side") == "b").select(F.col("s").alias("b"), "token")
    lo, hi = length_band(F.length("a"), t)
    return left.join(right.hint("merge"), "token").where(F.length("b").between(lo, hi)).select("a", "b").distinct()


def _shifts(la: Column, lb: Column, start: Column, size: Column, room: Column, t: int) -> Column:
    """Where a segment that lies intact in both strings can begin in the probe, which has `room` characters.

    A segment shifted by s costs at least |s| edits before it and |delta - s| after it, where delta = la - lb;
    the pair allows at most floor((la + lb)(100 - t) / 100) edits.
    """
    delta = la - lb
    budget = F.floor((la + lb) * F.lit(100 - t) / F.lit(100)).cast("int")
    half = F.floor((budget - F.abs(delta)) / 2).cast("int")
    first = F.greatest(F.lit(0), start + F.least(F.lit(0), delta) - half)
    last = F.least(room - size, start + F.greatest(F.lit(0), delta) + half)
    return F.when(F.abs(delta) <= budget, _seq(first, last)).otherwise(F.array().cast("array<int>"))


def segment_candidates(probes: DataFrame, index: DataFrame, t: int, most: int, matches: int = 3) -> DataFrame:
    """Pairs that share a segment which at most `most` index names have, or else up to `matches` segments: a, b,
    their edits k, and `apart`, a quick lower bound of the edits that they need.

    `probes` has a, its length la, and the length lb and edits k of partners; `index` has b, lb and k, one row
    for each k that partners may have. The key of a name is a hash of lb, k and the segments matched so far, and
    `rest` is what surrounds these. Both sides are dealt out by the key and merged: they have far more rows than
    Spark expects, too many to broadcast. What a further match starts from is stored, so that no plan holds the
    steps before it.
    """
    def cut(side: DataFrame) -> DataFrame:
        pieces = side.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("k"))))
        start, size = _segment(F.col("left"), F.col("k"), F.col("i"))
        return pieces.withColumns({"start": start, "size": size})

    def matched(side: DataFrame) -> DataFrame:
        """Move the segment at `start` from the rest to the key."""
        segment = F.substring(F.col("rest"), F.col("start") + 1, F.col("size"))
        rest = F.concat(F.substring(F.col("rest"), F.lit(1), F.col("start")), F.substring(F.col("rest"), F.col("start") + F.col("size") + 1, F.length("rest")))
        return side.withColumns({"key": F.xxhash64("key", "i", segment), "rest": rest, "left": F.col("left") - F.col("size")})

    begin = {"left": F.col("lb"), "key": F.xxhash64("lb", "k")}
    left, right = probes.withColumns({**begin, "rest": F.col("a"), "abits": letter_parities(F.col("a"))}), index.withColumns({**begin, "rest": F.col("b"), "bbits": letter_parities(F.col("b"))})
    found = []
    for step in range(matches):
        right = dealt(matched(cut(right)).select("b", "bbits", "lb", "k", "left", "key", "rest"), "key")
        left = cut(left)
        shifts = _shifts(F.col("la"), F.col("lb"), F.col("start"), F.col("size"), F.length("rest"), t)
        left = matched(left.withColumn("start", F.explode(shifts))).select("a", "abits", "la", "lb", "k", "left", "key", "rest")
        left = dealt(left, "key")
        partners = right
        if step < matches - 1:
            common = cut_lineage(right.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > most).select("key")).hint("merge")
            if not common.isEmpty():
                partners = right.join(common, "key", "left_anti")
                right = cut_lineage(right.join(common, "key", "left_semi"))
                further = cut_lineage(left.join(common, "key", "left_semi"))
        pairs = left.join(partners.select("b", "bbits", "key").hint("merge"), "key")
        found.append(pairs.select("a", "b", "k", F.bit_count(F.col("abits").bitwiseXOR(F.col("bbits"))).alias("apart")))
        if partners is right:
            break
        left = further
    return reduce(DataFrame.unionByName, found)


def similar_pairs(probe: DataFrame, index: DataFrame, threshold: int = 90, most: int = 1000) -> DataFrame:
    """All (a, b, lcs, score) with score(a, b) >= threshold; see :func:`segment_candidates` for `most`.

    `probe` has a string column `a`, `index` a string column `b`; both are made distinct here.
    The test is done in integers: 200 * LCS >= t * (len(a) + len(b)).
    """
    t = _check(threshold)
    a_side = probe.select("a").where(F.col("a").isNotNull() & (F.length("a") > 0)).distinct().transform(dealt, "a")
    b_side = index.select("b").where(F.col("b").isNotNull() & (F.length("b") > 0)).distinct().transform(dealt, "b")

    b_side = b_side.withColumn("lb", F.length("b").cast("int"))
    edits = F.transform(_seq(*length_band(F.col("lb"), t)), lambda la: max_indels(F.col("lb"), t, la))
    b_side = b_side.withColumn("k", F.explode(F.array_distinct(edits)))
    blocked_b = b_side.where(F.col("k") + 1 <= F.col("lb"))
    banded_b = b_side.where(F.col("k") + 1 > F.col("lb"))

    a_len = a_side.withColumn("la", F.length("a").cast("int"))
    lo, hi = length_band(F.col("la"), t)
    probes = a_len.select("a", "la", F.explode(_seq(lo, hi)).alias("lb"))
    probes = probes.withColumn("k", max_indels(F.col("lb"), t, F.col("la")))
    blocked_probes = probes.where(F.col("k") + 1 <= F.col("lb"))
    banded_probes = probes.where(F.col("k") + 1 > F.col("lb"))

    close = (F.col("apart") <= F.col("k")) & (F.call_function("levenshtein", F.col("a"), F.col("b"), F.col("k")) >= 0)
    blocked = segment_candidates(blocked_probes, blocked_b, t, most).where(close).select("a", "b")
    if 3 * t <= 200:  # above, every length has room for its segments
        blocked = blocked.unionByName(_prefix_candidates(banded_probes.select("a").distinct(), banded_b.select("b").distinct(), t))
    scored = dealt(blocked.distinct()).withColumn("lcs", lcs_length_udf(F.col("a"), F.col("b")))
    total = F.length("a") + F.length("b")
    return scored.where(F.lit(200) * F.col("lcs") >= F.lit(t) * total).select(
        "a", "b", "lcs", (F.lit(200.0) * F.col("lcs") / total).alias("score")
    )
