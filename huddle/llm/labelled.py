"""Labelled samples for classifiers that are trained in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`. A null id is in none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """text and label of at most `rows` labelled documents outside the held-out fold.

    They are chosen by a hash of their id, so the sample is the same on every run. The bound keeps training
    in one task whatever the size of the corpus; null labels and null texts are left out.
    """
    chosen = (
        labels.where(F.col(target).isNotNull() & (fold("doc_id", folds) != held_out))
        .groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
