"""Benchmark decontamination: word n-grams of the benchmark are looked up in every window of every document.

The benchmark's n-grams are joined as whole strings, so a match is exact. Nothing leaves the executors but
the matching windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and letters; all other characters belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are. The plain function does for texts of ASCII only."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """Lower-cased words in order; a null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS + "+"), "")


def gram_at(of: str, size: int) -> str:
    """SQL for the gram of `size` words at position `at`, as a struct with both.

    Words are taken one by one, since slicing copies the whole array for every window.
    """
    return f"struct(at, {size} AS size, concat_ws(' ', {', '.join(f'{of}[at + {i}]' for i in range(-1, size - 1))}) AS gram)"


def positions(of: str, size: int) -> str:
    return f"if(size({of}) >= {size}, sequence(1, size({of}) - {size} + 1), array())"


def benchmark_grams(benchmark: DataFrame, n: int) -> DataFrame:
    """gram, size, items: the distinct n-grams; an item of fewer words is one gram, an item of none has none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where("size(w) > 0")
    every = {size: f"transform({positions('w', size)}, at -> {gram_at('w', size)})" for size in range(1, n + 1)}
    choice = " ".join(f"WHEN {size} THEN {every[size]}" for size in range(1, n))
    grams = items.select("item_id", F.explode(F.expr(f"CASE size(w) {choice} ELSE {every[n]} END" if choice else every[n])).alias("x"))
    return grams.groupBy("x.gram", "x.size").agg(F.collect_set("item_id").alias("items"))


FILTER_BITS = 20


def first_words_filter(grams: DataFrame, of: int) -> str:
    """SQL that tells whether a gram may begin with the `of` words at position `at` of the array v.

    A bitmap of 2^20 bits, one per hash of the first words, as 16,384 longs: as large for any benchmark.
    """
    first = F.slice(F.split("gram", " "), 1, of)
    slot = F.xxhash64(*[F.get(first, F.lit(i)) for i in range(of)]).bitwiseAND((1 << FILTER_BITS) - 1)
    rows = grams.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
    bits = [0] * (1 << FILTER_BITS - 6)
    for row in rows.collect():
        bits[row["at"]] = row["bits"]
    hashed = f"xxhash64({', '.join(f'v[at + {i}]' for i in range(-1, of - 1))})"
    table = f"cast(split('{','.join(map(str, bits))}', ',') AS array<bigint>)"
    return f"getbit({table}[int(shiftright({hashed}, 6) & {len(bits) - 1})], int({hashed} & 63)) = 1"


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, n: int = 10, most_broadcast: int = 1_000_000) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (sorted ids of the items found), contaminated, hit_words.

    hit_words holds the positions (from 1) of all words inside a window that also occurs in the benchmark.
    Repeated rows get a row each; an item without an id marks words but is not listed. Without documents the
    result is empty, and without benchmark items nothing is hit. The grams are broadcast if there are at most
    `most_broadcast`, otherwise joined by a shuffle.
    """
    # The empty gram meets one empty window of each document, which keeps documents without hits in the result.
    spark = docs.sparkSession
    grams = benchmark_grams(benchmark, n).unionByName(spark.range(1).selectExpr("'' gram", "0 size", "array() :: array<string> items"))
    sizes = [r.size for r in grams.select("size").distinct().collect() if r.size]  # at most n
    scanned = docs.select("doc_id", words(F.col("text")).alias("w"), F.monotonically_increasing_id().alias("row"))
    # Only places where a gram can begin, by its first two words, get their window as text.
    places = []
    for first in (1, 2):
        if fitting := [size for size in sizes if min(size, 2) == first]:
            near = f"filter({positions('v', first)}, at -> {first_words_filter(grams.where(F.col('size').isin(fitting)), first)})"
            found = [f"transform(filter(near, at -> at + {size - 1} <= size(v)), at -> {gram_at('v', size)})" for size in fitting]
            places.append(f"flatten(transform(array({near}), near -> concat({', '.join(found)})))")
    every = f"concat({', '.join(["array(struct(0 AS at, 0 AS size, '' AS gram))", *places])})"
    # As a lambda's variable the words are split once, not for every window; an outer explode adds no filter
    # that would compute the windows a second time.
    found = (
        scanned.select("row", "doc_id", F.explode_outer(F.expr(f"transform(array(w), v -> struct(size(v) AS n_words, {every} AS windows))")).alias("scan"))
        .select("row", "doc_id", F.col("scan.n_words").cast("long").alias("n_words"), F.col("scan.windows").alias("windows"))
        .select("row", "doc_id", "n_words", F.explode_outer("windows").alias("x"))
        .select("row", "doc_id", "n_words", "x.at", "x.size", "x.gram")
        .join(F.broadcast(grams) if grams.count() <= most_broadcast else grams, ["gram", "size"])
        .groupBy("row", "doc_id", "n_words")
        .agg(F.collect_list(F.struct("at", "size")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    )
    hit_words = "array_sort(array_distinct(flatten(transform(filter(hits, h -> h.size > 0), h -> sequence(h.at, h.at + h.size - 1)))))"
    return found.withColumn("hit_words", F.expr(hit_words)).select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), "items",
        (F.size("hit_words") > 0).alias("contaminated"), "hit_words",
    )


def cut_spans(text: Column, hit_words: Column) -> Column:
    """The text without the words at `hit_words`; each takes along what follows it up to the next word."""
    word = BETWEEN_WORDS.replace("[", "[^")
    head = F.regexp_extract(text, f"^{BETWEEN_WORDS}*", 0)
    parts = F.regexp_extract_all(text, F.lit(f"{word}+{BETWEEN_WORDS}*"), F.lit(0))
    return F.concat(head, F.array_join(F.filter(parts, lambda _, i: ~F.array_contains(hit_words, i + 1)), ""))
