"""Removal of long repeated word sequences with a compacted de Bruijn graph.

Every window of k words is an edge of the graph. Consecutive edges of a text whose least inner gram (their
anchor) is the same one are compacted to a path before anything is shuffled; equal windows always have equal
anchors. Joins then find paths that occur more than once: all their edges repeat. Only where different paths
share an anchor, the graph branches, and the edges are read again at the paths' source coordinates and
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.storage import stored

GRAM = 12  # words of an anchor; shorter windows have shorter ones
FACTOR = np.uint64(0xD1342543DE82EF95)
INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
KEY = ["doc_id", "text_hash"]


class WindowHashes:
    """64-bit hashes of any run of words of one text."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        self.shift = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, INVERSE))), dtype=np.uint64)
        power = np.cumprod(np.full(n, FACTOR), dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power, dtype=np.uint64)))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * self.shift[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTOR
        return mixed ^ (mixed >> np.uint64(29))


def anchored_paths(words: list[bytes], k: int) -> tuple[np.ndarray, ...]:
    """anchor, path hash, first window and number of windows of each path of a text."""
    hashes, gram = WindowHashes(words), min(GRAM, k)
    starts = np.arange(len(words) - gram + 1)
    grams = hashes.of(starts, starts + gram)
    windows = np.lib.stride_tricks.sliding_window_view(grams, k - gram + 1)
    place = np.arange(len(windows)) + windows.argmin(1)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    count = np.diff(np.append(first, len(windows)))
    return grams[place[first]].view(np.int64), hashes.of(first, first + count + k - 1).view(np.int64), first, count


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _paths(keyed: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, rows = [], []
                for row, text in enumerate(part.column(2)):
                    words = text.as_py().encode().split()
                    if len(words) >= k:
                        found.append(anchored_paths(words, k))
                        rows.append(np.full(len(found[-1][0]), row))
                if found:
                    anchor, path, first, count = map(np.concatenate, zip(*found))
                    source = pa.array(np.concatenate(rows))
                    yield _batch({"doc_id": part.column(0).take(source), "text_hash": part.column(1).take(source), "anchor": anchor, "path": path, "first": first, "count": count})

    return keyed.mapInArrow(run, "doc_id long, text_hash long, anchor long, path long, first long, count long")


def _edges(texts: DataFrame, k: int) -> DataFrame:
    """The single windows of the paths in column `paths`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text, paths in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = WindowHashes(text.encode().split())
                count = np.array([p["count"] for p in paths])
                at = np.repeat([p["first"] for p in paths], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield _batch({
                    "doc_id": pa.array([doc_id] * len(at), pa.int64()), "text_hash": np.full(len(at), text_hash), "at": at,
                    "anchor": np.repeat([p["anchor"] for p in paths], count), "edge": hashes.of(at, at + k).view(np.int64),
                })

    return texts.mapInArrow(run, "doc_id long, text_hash long, at long, anchor long, edge long")


def _with(keyed: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join texts with one row per text; ids may be null."""
    rows = rows.withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
    return keyed.join(rows, F.expr("text_hash = hash AND doc_id <=> id"), how).drop("id", "hash")


def repeated_spans(keyed: DataFrame, k: int) -> DataFrame:
    """doc_id, text_hash and spans (first window, number of windows) whose windows all occur elsewhere too."""
    paths = stored(_paths(keyed, k))
    kinds = stored(
        paths.groupBy("anchor", "path").agg(F.count("*").alias("copies"), F.min(F.struct(*KEY, "first", "count")).alias("source"))
    )
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    branching = kinds.join(anchors, "anchor").select("source.*", "anchor").groupBy(*KEY).agg(
        F.collect_list(F.struct("anchor", "first", "count")).alias("paths")
    )
    edges = stored(_edges(_with(keyed, branching, "inner").select(*KEY, "text", "paths"), k))
    shared = edges.groupBy("anchor", "edge").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "edge")
    single = edges.join(shared, ["anchor", "edge"]).select(*KEY, F.col("at").alias("first"), F.lit(1).cast("long").alias("count"))
    whole = paths.join(kinds.where("copies > 1").select("anchor", "path"), ["anchor", "path"]).select(*KEY, "first", "count")
    return whole.unionByName(single).groupBy(*KEY).agg(F.collect_set(F.struct("first", "count")).alias("spans"))


def remove_repeated(docs: DataFrame, k: int = 35) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text (the words that stay, joined by one space).

    Words are runs without ASCII white space, taken as they are. A word goes if it lies in a window of `k`
    words that also starts anywhere else, in the same text or another; repeated rows therefore empty each
    other. Null texts have no words. Rows are told apart by doc_id and text, and ids may be null.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spans = stored(repeated_spans(keyed, k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                for span in spans.as_py() or ():
                    edge[span["first"]] += 1
                    edge[span["first"] + span["count"] + k - 1] -= 1
                stays = np.cumsum(edge)[:-1] == 0
                total.append(len(words))
                removed.append(int((~stays).sum()))
                kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]).decode())
            yield _batch({"doc_id": batch.column(0), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    return _with(keyed, spans, "left").select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")
