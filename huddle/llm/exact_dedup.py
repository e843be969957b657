"""Exact deduplication with streaming state that never expires.

Arriving rows are logged as digests. A streaming aggregation folds the log into keyed state on disk
(RocksDB, checkpointed in the shared folder): per digest the smallest document id, where its text lies and
how many rows have it. The state folder can be used again for later arrivals. Equal digests are only hits:
their full texts are compared before they count as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.storage import shared_folder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise every partition of the state reserves 4 MB of disk, however few keys it has.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
LONGEST_DIGEST = 192


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest(text: Column, chars: int) -> Column:
    """SHA-256 in hex, or its first `chars`; beyond 64, SHA-512 follows."""
    if chars <= 64:
        return F.substring(F.sha2(text, 256), 1, chars)
    return F.substring(F.concat(F.sha2(text, 256), F.sha2(text, 512)), 1, chars)


def log_arrivals(docs: DataFrame, folder: str, chars: int) -> None:
    """Append one row per document to the log: row number, ids, digests and the file that holds the text."""
    text = F.col("text")
    rows = docs.select("doc_id", normalised(text).alias("text"), F.input_file_name().alias("file"))
    rows.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"), digest(text, chars).alias("digest"),
        F.struct("file", F.monotonically_increasing_id().alias("row")).alias("locator"),
    ).write.mode("append").parquet(f"{folder}/arrivals")


def fold_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the keyed state up to date with the log and return it: digest, stays (id and locator), group_size."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        arrivals = spark.readStream.schema(spark.read.parquet(f"{folder}/arrivals").schema).parquet(f"{folder}/arrivals")
        # Null ids sort last, so a row without one stays only if no copy has an id.
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator"))
        state = arrivals.groupBy("digest").agg(first.alias("stays"), F.count("*").alias("group_size"))
        state.writeStream.outputMode("update").format("noop").trigger(availableNow=True).option(
            "checkpointLocation", f"{folder}/state"
        ).start().awaitTermination()
        stored = spark.read.format("statestore").load(f"{folder}/state")
        value = [f"value.`{name}`" for name in stored.schema["value"].dataType.names]
        return stored.select("key.digest", F.col(value[0]).alias("stays"), F.col(value[1]).alias("group_size"))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def differing_hits(docs: DataFrame, groups: DataFrame, chars: int) -> DataFrame:
    """Digests under which different full texts were found. Only texts of groups of two or more are compared."""
    hits = groups.where("group_size > 1").select(F.col("doc_id").alias("hit_id")).distinct()
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).join(hits, F.expr("doc_id <=> hit_id"), "left_semi")
    return texts.groupBy(digest(F.col("text"), chars).alias("digest"), "text").agg(F.lit(1)).groupBy("digest").count().where("count > 1")


def find_copies(docs: DataFrame, folder: str | None = None, digest_chars: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, locator (of the text that stays).

    Texts are equal if they are once white-space runs are single spaces; null counts as empty. The row with
    the smallest doc_id of a group stays; of repeated rows with that id, one does. An empty table gives an
    empty result. `folder`: the state to continue, by default a new one. If a digest has two texts, all is
    done again with longer digests.
    """
    spark = docs.sparkSession
    while True:
        at = folder or shared_folder(spark)
        log_arrivals(docs, at, digest_chars)
        groups = spark.read.parquet(f"{at}/arrivals").join(fold_arrivals(spark, at), "digest").select(
            "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
            (F.col("locator") == F.col("stays.locator")).alias("kept"), "text_sha256", F.col("stays.locator").alias("locator"),
        )
        if differing_hits(docs, groups, digest_chars).isEmpty():
            return groups
        if folder or digest_chars >= LONGEST_DIGEST:
            raise ValueError(f"different texts share a digest of {digest_chars} characters; start a new state with longer ones")
        digest_chars = min(2 * digest_chars, LONGEST_DIGEST)
