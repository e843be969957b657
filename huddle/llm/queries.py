"""Jobs over a folder of tables: each runs one operator, with production settings, over its whole table.

Every job takes (spark, folder) and returns a DataFrame; the folder holds `<name>.parquet` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import decontaminate, exact_dedup, piece_bpe, prefix_bpe, quality, simhash, substrings, token_grammar, toxicity, url_templates
from huddle.llm.storage import shared_folder, tokenizer_file

# Whole domains and sections that an editor has judged; the longest fitting rule wins.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids and describe each from the files: where its ids start, how many, their crc32."""
    path = shared_folder(spark)
    token_grammar.write_token_shards(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_grammar.read_token_shards(spark, path)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.classify_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items these are."""
    found = decontaminate.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 words or more that occur elsewhere, and a digest of the rest."""
    kept = substrings.remove_repeated(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.classify_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, which of its equal copies stays and how many there are."""
    return exact_dedup.find_copies(table(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_templates.filter_urls(table(spark, folder, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary, decode it again, and return digests of both."""
    encoded = prefix_bpe.encode_texts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return prefix_bpe.encoding_digests(encoded)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the sentencepiece vocabulary, decode it again, and return digests of both."""
    encoded = piece_bpe.encode_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) ids_sha256", "sha2(decoded, 256) decoded_sha256")
