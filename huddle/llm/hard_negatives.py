"""Hard negatives for contrastive training, ranked by exact integer inner products.

Components are rounded down to integers. Several candidates' components, shifted to be positive, share one wide
integer in fields that cannot run into each other. Each product with an anchor's component then serves all
these candidates at once, and the fields of the sum are their exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = 53  # a float64 holds integers of this many bits exactly, and its matrix product is the fastest
ANCHORS, VECTORS, FEWEST = 16_384, 131_072, 4_096  # rows of a block of anchors and of vectors, and the least worth a task

Range = tuple[int, int]


def packed_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers: int64, or Python integers where these are too small."""
    largest = 4 * (anchors.shape[1] + 1) * int(abs(anchors).max(initial=1)) * int(abs(vectors).max(initial=1))
    if largest >= 1 << EXACT or largest * len(vectors) >= 1 << 62:
        whole = np.frompyfunc(int, 1, 1)
        anchors, vectors = whole(anchors), whole(vectors)
    low_a, low_v = anchors.min(axis=0), vectors.min(axis=0)
    a, v = anchors - low_a, vectors - low_v
    width = int((a @ v.max(axis=0)).max()).bit_length() or 1
    fields = EXACT // width if a.dtype != object else 8
    places = np.array([width * j for j in range(fields)], a.dtype if a.dtype == object else np.int64)
    together = np.resize(v, (-(-len(v) // fields), fields, v.shape[1]))  # the last word may hold rows that are dropped below
    words = (together * (2**places)[:, None]).sum(axis=1)
    products = a @ words.T
    if a.dtype != object:
        products = products.astype(np.int64)
    parts = (products[:, :, None] >> places) & ((1 << width) - 1)
    scores = parts.reshape(len(a), -1)[:, : len(v)]
    taken = (a @ low_v)[:, None] + (vectors @ low_a)[None, :]  # what shifting both sides took from each product
    return scores + taken.astype(scores.dtype)


def best_rows(
    anchors: np.ndarray, vectors: np.ndarray, windows: Sequence[Sequence[Range | None]], count: int, barred: np.ndarray | None = None
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per anchor and window of scores (low, high; None: all), the first `count` rows of `vectors` and their scores.

    Higher scores come first, equal ones in order of rows. `barred(anchor rows)` tells which vectors an anchor may not have.
    """
    n = len(vectors)
    step = max(1, 4_000_000 // n)
    for start in range(0, len(anchors), step):
        rows = slice(start, start + step)
        keys = packed_scores(anchors[rows], vectors) * n + np.arange(n - 1, -1, -1)  # one number holds score and place
        least = keys.min() - 1
        if barred is not None:
            keys[barred[0][rows, None] == barred[1][None, :]] = least
        keys.sort(axis=1)
        for i, ranked in enumerate(keys, start):
            first = np.searchsorted(ranked, least, "right")
            for w, window in enumerate(windows[i]):
                low, high = (first, n) if window is None else np.searchsorted(ranked, [window[0] * n, (window[1] + 1) * n])
                best = ranked[max(first, low, high - count) : max(first, high)][::-1]
                yield i, w, n - 1 - best % n, best // n


def _whole_numbers(vectors: pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """Components times `scale`, rounded down; shorter vectors go on with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = np.floor(pc.list_flatten(vectors).to_numpy().astype(float) * scale)
    return out


def _cell(anchors: pa.Table, vectors: pa.Table, scale: int) -> tuple[np.ndarray, ...]:
    """Matrices, ids and labels of both sides; vectors in order of their ids."""
    vectors = vectors.sort_by("vec_id")
    size = max(pc.max(pc.list_value_length(side["embedding"])).as_py() for side in (anchors, vectors))
    matrices = (_whole_numbers(side["embedding"], size, scale) for side in (anchors, vectors))
    return (*matrices, *(side[c].to_numpy() for c in ("vec_id", "label") for side in (anchors, vectors)))


def _table(schema: str, parts: list[tuple]) -> pa.Table:
    """A table of longs from tuples of columns; a single number stands for a whole column."""
    names = [column.split()[0] for column in schema.split(", ")]
    sizes = [len(part[-1]) for part in parts]
    columns = zip(*parts) if parts else [[]] * len(names)
    return pa.table({
        name: pa.array(np.concatenate([np.broadcast_to(x, n) for x, n in zip(column, sizes)]) if parts else [], pa.int64())
        for name, column in zip(names, columns)
    })


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels within a range of scores.

    `vectors` has vec_id (unique), embedding and label; the rows where `is_anchor` holds are the queries, and all
    rows are searched. A score is the inner product of components times `scale`, rounded down. A negative's score lies
    between the two `percent` of the positive's. Higher scores come first, equal ones by smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a null
    label, a null vector, or a null or non-finite component take no part; shorter vectors count as if zeros
    followed. An anchor without positives or without negatives in range gives no rows, and neither does an empty
    table. Other columns don't matter. A score beyond 64 bits is an error.

    Blocks of anchors meet blocks of vectors, each pair in one task, so one label may hold any share of the rows.
    """
    known = F.col("embedding").isNotNull() & F.col("label").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(known & finite).select("vec_id", F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    across, down = n_anchors // ANCHORS + 1, max(n // VECTORS, min(2 * cores, n // FEWEST)) + 1

    def block(salt: int, blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(blocks)).cast("int")

    def everywhere(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def in_blocks(anchors: DataFrame, function, schema: str) -> DataFrame:
        left = anchors.withColumn("a", block(1, across)).withColumn("v", everywhere(down)).groupBy("a", "v")
        others = rows.drop("anchor").toDF("vec_id", "label", "embedding")  # new columns, so that Spark tells both sides apart
        right = others.withColumn("v", block(2, down)).withColumn("a", everywhere(across)).groupBy("a", "v")
        return left.cogroup(right).applyInArrow(function, schema)

    def first(df: DataFrame, by: list[str], score: str, row: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), row)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    positive_schema = "anchor_id long, positive_id long, positive_score long"

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            a, v, a_ids, v_ids, a_labels, v_labels = _cell(left, right, scale)
            for label in np.intersect1d(a_labels, v_labels):
                chosen, among = np.flatnonzero(a_labels == label), np.flatnonzero(v_labels == label)
                for i, _, found, scores in best_rows(a[chosen], v[among], [[None]] * len(chosen), positives + 1):
                    anchor, found = a_ids[chosen[i]], v_ids[among[found.astype(int)]]
                    other = found != anchor
                    out.append((anchor, found[other], scores[other]))
        return _table(positive_schema, out)

    negative_schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            a, v, a_ids, v_ids, *labels = _cell(left, right, scale)
            known = left["positives"].to_pylist()
            low, high = percent
            windows = [[(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in of_anchor] for of_anchor in known]
            for i, w, found, scores in best_rows(a, v, windows, negatives, labels):
                positive = known[i][w]
                out.append((a_ids[i], positive["positive_id"], positive["positive_score"], v_ids[found.astype(int)], scores))
        return _table(negative_schema, out)

    anchors = rows.where("anchor").drop("anchor")
    best = first(in_blocks(anchors, same_label, positive_schema), ["anchor_id"], "positive_score", "positive_id", positives)
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = in_blocks(anchors.join(lists, "vec_id"), other_labels, negative_schema)
    ranked = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
