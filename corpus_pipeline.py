"""The text corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and gets all documents the one before it kept. Its result is written
as Parquet and read again, so a lost executor costs one stage at most. The first stage numbers the rows it
keeps in a last column, whose name no other column has. Later ones tell documents apart by it, as ids may be
repeated or null. Documents may have further columns of any name; an empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import decontaminate, exact_dedup, prefix_bpe, quality, simhash
from huddle.llm.queries import table
from huddle.llm.storage import stored, tokenizer_file


def _by_row(docs: DataFrame) -> DataFrame:
    """The row's number, as doc_id, and text."""
    return docs.select(F.col(docs.columns[-1]).alias("doc_id"), "text")


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of `docs` whose number is in the only column of `rows`."""
    kept = rows.toDF("kept row")
    return docs.join(kept, docs[docs.columns[-1]] == kept["kept row"], "left_semi")


def _keep_firsts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group, the row with the smallest id, null ids last. `groups` has a row's number and its group's."""
    ids = docs.select(F.col(docs.columns[-1]).alias("row"), "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    return _keep(docs, ids.join(groups.toDF("row", "group"), "row").groupBy("group").agg(first).select("first.row"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the others."""
    # Further columns get names that the classifier's own can't clash with.
    names = [c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)]
    judged = quality.classify_quality(docs.toDF(*names), table(spark, folder, "labels"), kept=names)
    number = "row"
    while number in map(str.lower, docs.columns):
        number += "_"
    return judged.where("predicted = 1").select(*names, F.monotonically_increasing_id()).toDF(*docs.columns, number)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal documents, keep the one with the smallest id."""
    return _keep_firsts(docs, exact_dedup.find_copies(_by_row(docs)).select("doc_id", "keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, keep the one with the smallest id."""
    return _keep_firsts(docs, simhash.near_duplicates(_by_row(docs)).select("doc_id", "component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    found = decontaminate.find_benchmark_text(_by_row(docs), table(spark, folder, "benchmark"))
    return _keep(docs, found.where("NOT contaminated").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, checked by decoding them."""
    encoded = prefix_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
