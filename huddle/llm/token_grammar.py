"""Token ids in grammar-compressed shards with random access.

Each shard replaces frequent pairs of neighbouring symbols by new ones, round by round, until no pair is
frequent. It stores the rules (two symbols each), how many ids every symbol stands for, and the remaining
sequence, so any range of ids can be decoded without the ids before it.

A dataset is a Parquet table with one row per shard:

- part, shard, start: order of the shards, and how many ids of the part come before; doc_ids, symbol_ends, token_ends: per document of the shard its id and
  where it ends, in symbols and in ids
- rules, lengths, symbols: little-endian unsigned 32-bit integers; symbol `base + i` is rule i
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress as chosen
from itertools import filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_SCHEMA = (
    "part int, shard int, base long, n_tokens long, doc_ids array<long>, symbol_ends array<long>, "
    "token_ends array<long>, rules binary, lengths binary, symbols binary, start long"
)

# Blank characters beyond ASCII, as numbers made of their UTF-8 bytes, and the first bytes of these.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in range(128, 0x3001) if chr(c).isspace()]
WIDE_SPACE_LEADS = sorted({chr(c).encode()[0] for c in range(128, 0x3001) if chr(c).isspace()})


def compress(ids: np.ndarray, ends: np.ndarray, base: int, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs that occur at least `least` times. `ends`: where the documents end; no pair crosses an end.

    Each round takes the pairs within about a quarter of the most frequent one, until none is left that occurs
    often enough. Counting by hashed slots first leaves only pairs in full slots to be sorted. Returns the rules
    (n, 2), the remaining symbols and the documents' ends in symbols.
    """
    symbols, ends = ids.astype(np.uint32), ends.astype(np.int64)
    rules, highest = np.empty((0, 2), np.uint32), 1 << 40
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slots = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        slots[ends[(ends > 0) & (ends < len(symbols))] - 1] = 1 << 20  # across an end
        load = np.bincount(slots, minlength=(1 << 20) + 1)
        load[-1] = 0
        threshold = max(least, min(int(load.max()), highest) // 4)
        near = np.flatnonzero((load >= threshold)[slots])
        values, kind, counts = np.unique(pairs[near], return_inverse=True, return_counts=True)
        frequent = counts >= threshold
        hit, kind = near[frequent[kind]], (np.cumsum(frequent) - 1)[kind[frequent[kind]]]
        highest = threshold
        if len(hit):
            # Of overlapping pairs, such as those of a a a, every other one is replaced.
            order = np.arange(len(hit))
            first = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(hit) != 1)), order, 0))
            taken = (order - first) % 2 == 0
            hit, kind = hit[taken], kind[taken]
            symbols[hit] = base + len(rules) + kind
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols = symbols[keep]
            ends = ends - np.searchsorted(hit, ends)
            new = values[frequent]
            rules = np.concatenate((rules, np.stack((new >> np.uint64(32), new & np.uint64(2**32 - 1)), 1).astype(np.uint32)))
        elif threshold == least:
            break
    return rules, symbols, ends


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """Ids per rule. A rule refers only to ids and to rules of earlier rounds."""
    lengths = np.zeros(len(rules), np.int64)
    open_rules = np.arange(len(rules))
    while len(open_rules):
        parts = rules[open_rules].astype(np.int64) - base
        known = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)])
        done = (known > 0).all(1)
        lengths[open_rules[done]] = known[done].sum(1)
        open_rules = open_rules[~done]
    return lengths


class ShardReader:
    """Random access to the ids of one shard."""

    def __init__(self, base: int, rules: bytes, lengths: bytes, symbols: bytes):
        self.base = base
        self.rules = np.frombuffer(rules, "<u4").reshape(-1, 2)
        self.lengths = np.frombuffer(lengths, "<u4").astype(np.int64)
        self.symbols = np.frombuffer(symbols, "<u4")
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.table = self._undo(np.arange(base, base + len(self.rules), dtype=np.uint32))
        self.ends = np.cumsum(self._count(self.symbols))

    def _count(self, symbols: np.ndarray) -> np.ndarray:
        rule = symbols.astype(np.int64) - self.base
        return np.where(rule < 0, 1, self.lengths[np.maximum(rule, 0)]) if len(self.lengths) else np.ones(len(symbols), np.int64)

    def _undo(self, symbols: np.ndarray) -> np.ndarray:
        """Apply the rules until only ids are left."""
        while (rule := symbols >= self.base).any():
            at = np.cumsum(1 + rule) - (1 + rule)
            out = np.empty(len(symbols) + int(rule.sum()), np.uint32)
            out[at] = np.where(rule, self.rules[np.where(rule, symbols - self.base, 0), 0], symbols)
            out[at[rule] + 1] = self.rules[symbols[rule] - self.base, 1]
            symbols = out
        return symbols

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that `symbols` stand for, copied from the expansions of the rules."""
        if not len(self.rules):
            return symbols.copy()
        counts = self._count(symbols)
        first = np.cumsum(counts) - counts
        rule = symbols >= self.base
        source = np.repeat(np.where(rule, self.starts[np.where(rule, symbols - self.base, 0)], 0) - first, counts)
        source += np.arange(len(source))
        out = self.table[np.where(source < len(self.table), source, 0)] if (~rule).any() else self.table[source]
        out[first[~rule]] = symbols[~rule]
        return out

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids start to stop of the shard; only the symbols that cover them are expanded."""
        a = int(np.searchsorted(self.ends, start, "right"))
        b = int(np.searchsorted(self.ends, stop, "left")) + 1
        skip = start - (int(self.ends[a - 1]) if a else 0)
        return self.expand(self.symbols[a:b])[skip : skip + stop - start]


def word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where to cut texts, joined as UTF-8 in `data` and ending at `ends`, so that no token reaches over a cut.

    A byte-level tokenizer takes a run of letters with a space before it, and all but the last of several spaces.
    So a cut is safe before a space that something visible follows, after a letter that none follows, and between a
    single line break and a letter.
    """
    padded = np.append(data, np.zeros(3, np.uint8))
    ascii_letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    letter = ascii_letter.copy()  # or the end of a Latin-1 one: C3 80 to C3 BF but for the signs × and ÷
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    visible = padded[1:-2] > 32
    wide = np.flatnonzero((data == 32) & np.isin(padded[1:-2], WIDE_SPACE_LEADS))
    after = padded[wide + 1].astype(np.int64) << 16 | padded[wide + 2].astype(np.int64) << 8 | padded[wide + 3]
    visible[wide] = ~(np.isin(after, WIDE_SPACES) | np.isin(after >> 8, WIDE_SPACES))
    visible[ends[ends > 0] - 1] = False
    start = np.zeros(len(data) + 1, bool)
    start[:-1] = (data == 32) & visible
    start[1:-1] |= letter[:-1] & (data[1:] < 128) & ~ascii_letter[1:]
    start[2:-1] |= ascii_letter[2:] & (data[1:-1] == 10) & (data[:-2] > 32) & (data[:-2] < 127)
    start[0] = True
    start[ends] = True
    return np.flatnonzero(start[:-1])


class WordEncoder:
    """Encodes texts with a byte-level tokenizer; words met before are not encoded again.

    New words are encoded together, one a line, and told apart by the bytes that tokens stand for.
    """

    def __init__(self, path: str, most_known: int = 700_000, longest_known: int = 100):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # one character per byte
        self.known: dict[bytes, bytes] = {}
        self.most_known, self.longest_known = most_known, longest_known

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> None:
        texts = [word.decode() for word in new]
        alone = [text[1:] != text[1:].strip() or text[:1].isspace() and text[:1] != " " or text == " " for text in texts]
        apart = list(chosen(texts, alone))
        self.known.update(zip(chosen(new, alone), self._ids(apart)))
        lines = [word for word, by_itself in zip(new, alone) if not by_itself]
        if lines:
            packed = self._ids([b"\n".join(lines).decode()])[0]
            stops = np.cumsum([len(word) + 1 for word in lines])
            starts = stops - [len(word) + 1 for word in lines]
            reached = np.cumsum(self.n_bytes[np.frombuffer(packed, "<u4")])
            first = 4 * np.searchsorted(reached, starts, "right")
            last = 4 * np.searchsorted(reached, stops - 1) + 4
            for word, a, b in zip(lines, first.tolist(), last.tolist()):
                self.known[word] = packed[a:b]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (strings without nulls) in one array, and where each text ends in it."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        ends = (offsets[1:] - offsets[0]).astype(np.int64)
        if not len(ends) or not ends[-1]:
            return np.empty(0, np.uint32), ends
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        starts = word_starts(data, ends)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        distinct, known = words.dictionary.to_pylist(), self.known
        new = list(filterfalse(known.__contains__, distinct))
        if new:
            self._learn(new)
        packed = list(map(self.known.__getitem__, distinct))
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        table, first, kind = np.frombuffer(b"".join(packed), "<u4"), np.cumsum(counts) - counts, words.indices.to_numpy()
        reached = np.cumsum(counts[kind])
        source = np.repeat(first[kind] - reached + counts[kind], counts[kind])
        source += np.arange(len(source))
        for word in new:
            if len(word) > self.longest_known:
                del known[word]
        if len(known) > self.most_known:
            # Words met first are the frequent ones.
            self.known = dict(islice(known.items(), self.most_known // 2))
        return table[source], np.append(0, reached)[np.searchsorted(starts, ends)]


def text_blocks(texts: pa.Array, size: int = 8 << 20) -> Iterator[pa.Array]:
    """Cut a column of texts into blocks of about `size` bytes; nulls become empty texts."""
    texts = pc.fill_null(texts, "")
    reached = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(reached, (reached[at - 1] if at else 0) + size, "right")))
        yield texts.slice(at, stop - at)
        at = stop


@lru_cache(1)
def worker_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker: the words it knows serve all its tasks."""
    return WordEncoder(path)


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, shard_tokens: int = 1_000_000) -> None:
    """Encode every whole text and write the ids to `path`, documents in ascending doc_id order.

    A null text counts as empty; each document ends with `end_id`. Rows with the same or no doc_id all stay
    (nulls first). A document never spans two shards, so one above `shard_tokens` ids has a shard of its own.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(SparkFiles.get(name))
        base = max(len(encoder.n_bytes), end_id + 1)
        end, part, shard = np.array([end_id], "<u4"), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        size = before = 0

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) + 1 for x in texts])
            ids = np.concatenate([x for text in texts for x in (text, end)])
            rules, symbols, symbol_ends = compress(ids, ends, base)
            row = [part, shard, base, int(ends[-1]), doc_ids, symbol_ends, ends, rules.astype("<u4").tobytes(),
                   expansion_lengths(rules, base).astype("<u4").tobytes(), symbols.astype("<u4").tobytes(), before]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, *[pa.binary()] * 3, pa.int64()]
            names = ["part", "shard", "base", "n_tokens", "doc_ids", "symbol_ends", "token_ends", "rules", "lengths", "symbols", "start"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            ids_of_rows = iter(batch.column(0).to_pylist())
            for block in text_blocks(batch.column(1)):
                ids, ends = encoder.encode(block)
                for text, doc_id in zip(np.split(ids, ends[:-1]), ids_of_rows):
                    if texts and size + len(text) + 1 > shard_tokens:
                        yield packed()
                        shard, doc_ids, texts, before, size = shard + 1, [], [], before + size, 0
                    doc_ids.append(doc_id)
                    texts.append(text)
                    size += len(text) + 1
        if texts:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode a dataset: doc_id, start (ids of all documents before it), n_tokens and ids_crc32 per document."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One number per written partition, however many documents there are.
    sizes = sorted((r.part, r.n) for r in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before, total = {}, 0
    for part, n in sizes:
        before[part], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader = ShardReader(row["base"], row["rules"], row["lengths"], row["symbols"])
                ids = reader.expand(reader.symbols).astype("<u4")
                first = before[row["part"]] + row["start"]
                ends = row["token_ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([first + s for s in starts], pa.int64()),
                    pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                    pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.select("part", "base", "doc_ids", "token_ends", "rules", "lengths", "symbols", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
