"""Quality classifier: a document is the average of learned vectors of its words and character n-grams.

Features are hashed into a fixed number of buckets, each with a vector; a softmax layer reads the average.
Vectors and layer are trained together by stochastic gradient descent. For scoring, layer and vectors are
multiplied out: one number per bucket is all that executors need.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.labelled import fold, labelled_sample

BUCKET_BITS = 18
DIMENSIONS = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
ALWAYS, REPEATED = np.uint64(1), np.uint64(2)  # features of every text, and of a word that follows itself


def _bucket(keys: np.ndarray, kind: int) -> np.ndarray:
    return ((keys * MIX + np.uint64(kind)) * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and the texts they belong to, for words, pairs of words and character 3- and 4-grams.

    Character n-grams (of UTF-8 bytes) lie within a word and may include the space on either side.
    """
    parts = [b" " + text.encode() + b" " for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    space = (data == 32) | ((data >= 9) & (data <= 13))
    data = np.where(space, np.uint8(32), data).astype(np.uint32)

    yield _bucket(np.full(len(parts), ALWAYS), 0), np.arange(len(parts), dtype=np.int32)
    three = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    inside = ~space[1:-1]
    yield _bucket(three[inside].astype(np.uint64), 3), owner[:-2][inside]
    inside = inside[:-1] & inside[1:]
    yield _bucket((three[:-1].astype(np.uint64) << np.uint64(8) | data[3:])[inside], 4), owner[:-3][inside]

    start = np.flatnonzero(~space[1:] & space[:-1]) + 1
    if len(start):
        # A word's key sums its mixed bytes and places.
        stop = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate(([0], start, [len(data)]))))
        mixed = (data.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)) * MIX
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed ^ mixed >> np.uint64(31), dtype=np.uint64)))
        word, of = sums[stop] - sums[start], owner[start]
        yield _bucket(word, 1), of
        pair = of[1:] == of[:-1]
        same = word[1:] == word[:-1]
        yield _bucket(np.where(same, REPEATED, word[:-1] * np.uint64(3) + word[1:])[pair], 2), of[1:][pair]


def train(texts: list[str], labels: list[int], epochs: int = 6, rate: float = 12.0, seed: int = 0) -> np.ndarray:
    """The score of every bucket: how much it speaks for label 1, in log odds. One text at a time, rate falling to 0."""
    bags = []
    for text in texts:
        bucket, count = np.unique(np.concatenate([b for b, _ in features([text])]), return_counts=True)
        bags.append((bucket, (count / count.sum()).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((2, DIMENSIONS), np.float32)
    steps, total = 0, epochs * len(bags)
    for _ in range(epochs):
        for at in random.permutation(len(bags)):
            bucket, share = bags[at]
            step = rate * (1 - steps / total)
            steps += 1
            hidden = share @ vectors[bucket]
            odds = np.exp((out := layer @ hidden) - out.max())
            error = odds / odds.sum()
            error[labels[at]] -= 1
            back = error @ layer
            layer -= 0.1 * step * np.outer(error, hidden)
            vectors[bucket] -= step * np.outer(share, back)
    return vectors @ (layer[1] - layer[0])


def trained_model(sample: DataFrame) -> bytes:
    """Train on all of `sample` (text, label) in one task; return the buckets' scores as 32-bit floats (1 MB)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
        if not texts:
            return
        order = sorted(range(len(texts)), key=texts.__getitem__)  # the same whatever order rows arrive in
        scores = train([texts[i] for i in order], [labels[i] for i in order])
        yield pa.RecordBatch.from_pydict({"model": [scores.astype("<f4").tobytes()]})

    row = sample.select("text", "label").repartition(1).mapInArrow(run, "model binary").first()
    return bytes(row["model"]) if row else bytes(4 << BUCKET_BITS)  # no task runs for an empty sample


def score_texts(docs: DataFrame, model: bytes, kept: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `kept` columns and score: the probability of label 1, from the whole text. Null counts as empty, which has a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    read = list(dict.fromkeys([*kept, "text"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.frombuffer(shared.value, "<f4")
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
                for bucket, of in features([text or "" for text in part.column(read.index("text")).to_pylist()]):
                    total += np.bincount(of, scores[bucket], part.num_rows)
                    count += np.bincount(of, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(1 / (1 + np.exp(-total / count)))], [*kept, "score"])

    return docs.select(read).mapInArrow(run, docs.select(*kept).schema.add("score", "double"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, target: str = "quality", folds: int = 4, held_out: int = 2, threshold: float = 0.7, sample_rows: int = 4_000,
    kept: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One row per document: its `kept` columns (doc_id among them), held_out, score (0 to 1) and predicted (1 from `threshold` on).

    Trained on up to `sample_rows` labelled documents outside fold `held_out`; only texts are read. Without
    any labels every score is 0.5. Repeated rows get equal scores; a null id is never held out.
    """
    model = trained_model(labelled_sample(docs, labels, target, folds, held_out, sample_rows))
    scored = score_texts(docs, model, kept)
    return scored.select(
        *kept, F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
