"""Trie of conversation prefixes: how often each beginning occurs, and what computing it once would save.

Conversations are sorted by their turns and cut into shards. A shard keeps its part of the trie as balanced
parentheses, where a subtree lies between an opening parenthesis and the one that closes it, so that counts over
subtrees are differences of running totals. Only the outermost branches of a shard, its spines, can go on in the
next one; these are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.storage import stored

WIDTH = 16  # bytes of a turn's digest
BLOCK = 64  # parentheses

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SHARD_SCHEMA = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends string, first_end long, shard struct<first: binary, first_id: long, last: binary, last_id: long, words: array<int>>"
)


class Parentheses:
    """Balanced parentheses with the least excess of every block, and of ever larger groups of blocks."""

    def __init__(self, opening: np.ndarray):
        self.excess = np.cumsum(np.where(opening, 1, -1))
        self.size = size = 1 << ((len(opening) - 1) // BLOCK).bit_length()
        padded = np.full(size * BLOCK, np.iinfo(np.int64).max)
        padded[: len(opening)] = self.excess
        self.blocks = padded.reshape(-1, BLOCK)
        # A tree in an array: node i is above nodes 2i and 2i + 1, and the blocks are the last `size` nodes.
        self.least = np.concatenate([np.zeros(size, np.int64), self.blocks.min(axis=1)])
        while size > 1:
            self.least[size // 2 : size] = self.least[size : 2 * size].reshape(-1, 2).min(axis=1)
            size //= 2

    def _in_block(self, block: np.ndarray, after: np.ndarray, target: np.ndarray) -> np.ndarray:
        """First place behind `after` with an excess of `target` or less in each block, or -1."""
        hit = (self.blocks[block] <= target[:, None]) & (np.arange(BLOCK) > after[:, None])
        return np.where(hit.any(axis=1), block * BLOCK + hit.argmax(axis=1), -1)

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at `opens` are closed."""
        return np.concatenate([self._find_close(part) for part in np.array_split(opens, len(opens) // 8192 + 1)])

    def _find_close(self, opens: np.ndarray) -> np.ndarray:
        target = self.excess[opens] - 1
        out = self._in_block(opens // BLOCK, opens % BLOCK, target)
        far = np.flatnonzero(out < 0)
        node, target = opens[far] // BLOCK + self.size, target[far]
        climbing = np.arange(len(far))
        while len(climbing):  # to the next group of blocks on the right, or up from a right one, until one goes low enough
            here = node[climbing]
            is_right = here % 2 == 1
            node[climbing] = here = np.where(is_right, here // 2, here + 1)
            climbing = climbing[is_right | (self.least[here] > target[climbing])]
        while len(above := np.flatnonzero(node < self.size)):  # down to the first such block of the group
            left = node[above] * 2
            node[above] = left + (self.least[left] > target[above])
        out[far] = self._in_block(node - self.size, np.full(len(far), -1), target)
        return out


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    most = min(len(a), len(b)) // WIDTH
    if a[: most * WIDTH] == b[: most * WIDTH]:
        return most
    return next(i for i in range(most) if a[i * WIDTH : (i + 1) * WIDTH] != b[i * WIDTH : (i + 1) * WIDTH])


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each prefix of a path, the empty one first."""
    digest, keys = sha256(), []
    for i in range(len(path) // WIDTH + 1):
        digest.update(path[(i - 1) * WIDTH : i * WIDTH] if i else b"")
        keys.append(digest.digest())
    return keys


def shard_nodes(paths: list[bytes], words: list[np.ndarray], ids: np.ndarray) -> pa.RecordBatch:
    """The trie nodes of conversations sorted by path and id, and one row that describes the shard.

    Nodes on the first and the last path have a key and may go on in other shards. `ends` is the digest of the
    ids that end at a node; for nodes with a key it is the list of these ids.
    """
    parens, at, new_words, depths, parents = bytearray(), [], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.full(1, -1)]
    stack, before, end_node = [0], b"", np.empty(len(paths), np.int64)
    parens += b"\1"
    at.append(np.zeros(1, np.int64))
    n_nodes = 1
    for i, path in enumerate(paths):
        shared, depth = shared_turns(before, path), len(path) // WIDTH
        closing, opening = len(before) // WIDTH - shared, depth - shared
        if opening:
            parens += b"\0" * closing + b"\1" * opening
            at.append(np.full(closing + opening, i))
            nodes = np.arange(n_nodes, n_nodes + opening)
            parents.append(np.concatenate([[stack[shared]], nodes[:-1]]))
            new_words.append(words[i][shared:])
            depths.append(np.arange(shared + 1, depth + 1))
            stack[shared + 1 :] = nodes.tolist()
            n_nodes += opening
        before, end_node[i] = path, stack[-1]
    parens += b"\0" * len(stack)
    at.append(np.full(len(stack), len(paths)))
    opening, seen = np.frombuffer(parens, np.uint8), np.concatenate(at)
    opens = np.flatnonzero(opening)
    closes = Parentheses(opening).find_close(opens)
    begin, end = seen[opens], seen[closes]
    n_convs = end - begin
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([begin, end]).ravel())[::2]
    last = np.cumsum(opening, dtype=np.int64)[closes]  # nodes opened before a subtree closes
    leaf_pairs = np.cumsum(np.append(0, opening[:-1] > opening[1:]))
    totals = np.append(0, np.cumsum((n_convs - 1) * np.concatenate(new_words)))
    parent = np.concatenate(parents)
    node_ends = np.searchsorted(end_node, np.arange(n_nodes + 1))
    keys: list[bytes | None] = [None] * n_nodes
    for path, nodes in ((paths[0], range(len(paths[0]) // WIDTH + 1)), (paths[-1], stack)):
        for node, key in zip(nodes, prefix_keys(path)):
            keys[node] = key
    lists = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(node_ends, node_ends[1:])]
    parent_keys = [keys[p] if p >= 0 else None for p in parent.tolist()]
    shard = {"first": paths[0], "first_id": int(ids[0]), "last": paths[-1], "last_id": int(ids[-1]), "words": words[-1].tolist()}
    columns = [
        keys, parent_keys, smallest, np.concatenate(depths),
        [None if p < 0 or key else s for p, key, s in zip(parent.tolist(), parent_keys, smallest[parent].tolist())],
        n_convs, np.bincount(parent[1:], minlength=n_nodes), leaf_pairs[closes] - leaf_pairs[opens], totals[last] - totals[: n_nodes],
        [text if key else sha256(text.encode()).hexdigest() for key, text in zip(keys, lists)],
        [int(ids[a]) if b > a else None for a, b in zip(node_ends, node_ends[1:])],
        [None] * n_nodes,
    ]
    schema = pa.schema([
        ("key", pa.binary()), ("parent_key", pa.binary()), *((name, pa.int64()) for name in ["conv_id", "depth", "parent_conv_id", *COUNTS]),
        ("ends", pa.string()), ("first_end", pa.int64()),
        ("shard", pa.struct([("first", pa.binary()), ("first_id", pa.int64()), ("last", pa.binary()), ("last_id", pa.int64()), ("words", pa.list_(pa.int32()))])),
    ])
    nodes = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    return pa.concat_batches([nodes, pa.RecordBatch.from_pylist([{"shard": shard}], schema)])


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    paths, words, ids, turns = [], [], [], 0
    for batch in batches:
        for conv_id, path, n_words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words"))):
            paths.append(path)
            words.append(np.array(n_words, np.int64))
            ids.append(conv_id)
            turns += 1 + len(n_words)
            if turns >= shard_turns:
                yield shard_nodes(paths, words, np.array(ids))
                paths, words, ids, turns = [], [], [], 0
    if paths:
        yield shard_nodes(paths, words, np.array(ids))


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What both neighbouring shards count of the nodes on their common path, per node, with opposite sign."""
    for batch in batches:
        for row in batch.to_pylist():
            n = shared_turns(row["last"], row["next"])
            is_end = len(row["last"]) == n * WIDTH  # a leaf of this shard alone
            below = np.cumsum([0, *row["words"][:n]][::-1])[::-1]
            yield pa.RecordBatch.from_arrays([
                pa.array(prefix_keys(row["last"][: n * WIDTH]), pa.binary()), pa.array([-1] * n + [0], pa.int64()),
                pa.array([-is_end] * (n + 1), pa.int64()), pa.array(below, pa.int64()),
            ], ["key", "n_children", "n_leaves", "saved_tokens"])


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts, joined by commas; rows of a key follow each other."""
    key, digest = None, sha256()
    for batch in batches:
        for next_key, text in zip(*(batch.column(c).to_pylist() for c in ("key", "ends"))):
            if next_key != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = next_key, sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame, shard_turns: int = 1 << 18) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) to whole conversations.

    `conversations` has conv_id and turns, an array of (role, text). Returns conv_id (the smallest that begins
    so), depth (turns), parent_conv_id (conv_id of the node one turn shorter; null at depth 0), n_convs,
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (over the subtree, words of each node's
    last text times n_convs - 1: what need not be computed again), and ends_sha256, the SHA-256 digest of the ids
    of conversations that end here, in ascending order and joined by commas.

    Null turns, roles and texts count as empty, and rows without an id are left out. Repeated ids count as
    conversations of their own. No conversations give no nodes. Other columns don't matter. A conversation has
    to fit into memory without its texts; equal ones may be any share of all, since shards cut such groups too.
    """
    def digest(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.left(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), F.lit(2 * WIDTH))

    def n_words(turn):
        return F.regexp_count(F.coalesce(turn["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))

    paths = stored(conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.unhex(F.array_join(F.transform("turns", digest), "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform("turns", n_words), F.array().cast("array<int>")).alias("words"),
    ))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stored(ordered.mapInArrow(lambda batches: _shards(batches, shard_turns), SHARD_SCHEMA))

    # One row per shard, so this order is small: a shard holds the turns of some 100 MB of texts.
    neighbours = parts.where("shard IS NOT NULL").select("shard.*").withColumn(
        "next", F.lead("first").over(Window.orderBy("first", "first_id", "last", "last_id"))
    )
    twice = neighbours.where("next IS NOT NULL").select("last", "next", "words").mapInArrow(
        _counted_twice, "key binary, n_children long, n_leaves long, saved_tokens long"
    )
    nodes = parts.where("shard IS NULL")
    spines = nodes.where("key IS NOT NULL")
    merged = spines.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in COUNTS)
    )
    ends = spines.where("first_end IS NOT NULL").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
    merged = merged.join(ends.select("key", "ends").mapInArrow(_joined_digests, "key binary, ends_sha256 string"), "key", "left")
    merged = stored(merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))

    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    whole = nodes.where("key IS NULL").withColumnRenamed("ends", "ends_sha256").unionByName(merged, allowMissingColumns=True)
    return whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), *COUNTS, "ends_sha256"
    )
