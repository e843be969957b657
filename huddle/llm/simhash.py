"""Near-duplicates by 64-bit SimHash fingerprints that differ in at most two bits.

Two differing bits leave one 32-bit half with at most one. Each half is indexed under 32 variants, each with
one bit as a wildcard; fingerprints whose halves differ by at most one bit share a variant. An equality join
on the variants gives the candidates, and the bit distance decides. Where very many fingerprints share a
variant, they are not paired: each meets the others at the fingerprints one bit away from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.components import connected_components
from huddle.llm.storage import stored

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """A bit is 1 if it is set in over half the hashes of the word shingles; without words, the result is 0."""
    words = (text or "").encode().lower().split()  # both touch ASCII only
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, crowded: int = 32) -> DataFrame:
    """Links (a, b) that connect all distinct values of column `fingerprint` within two bits of each other.

    Variants shared by up to `crowded` fingerprints are paired and checked. Members of larger groups are
    linked through equal neighbours: fingerprints at most one bit from the same value are at most two apart,
    and any two that are so close have such a value in common. Neither way misses or adds a link.

    The joins are merge joins, as Spark takes exploded rows to be no more than those they came from, and would
    broadcast them through the driver.
    """
    # Key: number of the half and of its wildcard bit, then the half without that bit.
    variants = F.expr("""
        flatten(transform(array(fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32)), (half, n) ->
            transform(sequence(0, 31), bit -> shiftleft(32L * n + bit, 32) | (half & ~shiftleft(1L, bit)))))
    """)
    index = prints.select("fingerprint", F.explode(variants).alias("variant"))
    shared = index.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1")
    found = stored(index.join(shared.hint("merge"), "variant"))
    few = found.where(F.col("n") <= crowded).select("variant", F.col("fingerprint").alias("a"))
    pairs = few.join(few.withColumnRenamed("a", "b").hint("merge"), "variant").where("a < b AND bit_count(a ^ b) <= 2").select("a", "b")
    near = F.expr("concat(array(fingerprint), transform(sequence(0, 63), bit -> fingerprint ^ shiftleft(1L, bit)))")
    many = found.where(F.col("n") > crowded).select("fingerprint").distinct().select("fingerprint", F.explode(near).alias("value"))
    centres = many.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.unionByName(many.join(centres.hint("merge"), "value").select(F.col("fingerprint").alias("a"), "b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that
    links lead to, its own included.

    Texts without words, null ones too, share fingerprint 0 and are linked like any others. Repeated rows
    keep a row each; an id that is null never names a component unless it has no other.
    """
    prints = stored(fingerprints(docs, shingle))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(firsts.select("fingerprint")))
    linked = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
