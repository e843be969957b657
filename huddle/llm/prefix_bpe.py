"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a byte string is the one token sequence in which every adjacent pair survives merging
on its own. So each prefix has exactly one valid last token: a token that ends there, and that is stable
beside the last token of the prefix before it. Storing that token for every prefix makes appends exact
(earlier entries never change) and lets an edit re-encode only the pieces it touches.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# The public split pattern of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def splitter(pattern: str = SPLIT_PATTERN) -> regex.Pattern:
    """The compiled pattern. Its `\\s` is the Unicode property White_Space; Python's own class is wider."""
    return regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


UNKNOWN = 1 << 40  # above every rank
SHARED = 6  # bytes of a piece's beginning whose last tokens are kept for other pieces


class PrefixEncoder:
    """Encodes byte strings by the last valid token of every prefix."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        # Every ending of a token, with the token's rank if the ending is itself one: once bytes are not
        # in here, no longer token can end at the same place.
        self.endings = {token[i:]: -1 for token in ranks for i in range(len(token))} | ranks
        self.pieces = splitter(pattern)
        self.stable = lru_cache(300_000)(self._stable)
        self.beginning = lru_cache(100_000)(self.last_tokens)
        self.packed = lru_cache(600_000)(lambda piece: pack("<%dI" % len(ids := self.piece(piece.encode())), *ids))

    def _stable(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again. left -1: `right` alone."""
        parts = [bytes([b]) for b in (self.token[left] if left >= 0 else b"") + self.token[right]]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, UNKNOWN) for a, b in zip(parts, parts[1:])]
            if (rank := min(found)) == UNKNOWN:
                break
            at = found.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([self.token[left]] if left >= 0 else []) + [self.token[right]]

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """For each prefix of `data`, its last token. `known` holds the entries of a prefix encoded before."""
        last = list(known or [])
        endings, stable = self.endings, self.stable
        for end in range(len(last) + 1, len(data) + 1):
            found, start = [], end - 1
            while start >= 0 and (token := endings.get(data[start:end])) is not None:
                if token >= 0:
                    found.append((last[start - 1] if start else -1, token))
                start -= 1
            while found and not stable(*found[-1]):  # the longest is valid most often
                found.pop()
            if not found:
                raise ValueError(f"no valid token ends at byte {end - 1}: the vocabulary lacks single bytes")
            last.append(found[-1][1])
        return last

    def piece(self, data: bytes) -> list[int]:
        """Ids of one piece of the split pattern. A piece that is itself a token stays whole."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        known = self.beginning(data[:SHARED]) if len(data) > SHARED else None
        last, ids, end = self.last_tokens(data, known), [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.token[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.pieces.findall(text) for i in self.piece(piece.encode())]

    def encode_packed(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; pieces met before are not encoded again."""
        return b"".join(map(self.packed, self.pieces.findall(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@lru_cache(1)
def worker_encoder(ranks_file: str, pattern: str) -> PrefixEncoder:
    """One encoder per Python worker: the pieces it knows serve all tasks that the worker runs."""
    return PrefixEncoder(read_ranks(ranks_file), pattern)


class EditableText:
    """A text kept with its encoding: appends and edits re-encode only the pieces around them."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.encoded: list[list[int]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return [i for ids in self.encoded for i in ids]

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, new: str) -> int:
        """Put `new` in place of characters start to stop; return how many pieces were encoded again.

        A match depends on its own characters and up to two after it, so splitting restarts at the piece
        that ends at `start` - 1 or later, and stops where a new piece begins at an old boundary behind the edit.
        """
        ends = self.starts[1:] + [len(self.text)]
        first = min(bisect_left(ends, start - 1), max(0, len(self.starts) - 1))
        at = self.starts[first] if self.starts else 0
        shift = len(new) - (stop - start)
        old = {s + shift: i for i, s in enumerate(self.starts) if s >= stop and i > first}
        self.text = self.text[:start] + new + self.text[stop:]
        starts, encoded, rest = [], [], len(self.starts)
        for match in self.encoder.pieces.finditer(self.text, at):
            if match.start() in old:
                rest = old[match.start()]
                break
            starts.append(match.start())
            encoded.append(self.encoder.piece(match[0].encode()))
        self.starts[first:] = starts + [s + shift for s in self.starts[rest:]]
        self.encoded[first:] = encoded + self.encoded[rest:]
        return len(starts)


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode the whole `text` of every document and decode the ids again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded (bytes). A null
    text counts as empty: no ids. Rows are independent, so repeated ids and other columns don't matter.
    The ranks file is shipped to the executors.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = ranks_file.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(SparkFiles.get(name), pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode_packed(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([encoder.decode(np.frombuffer(x, "<u4").tolist()) for x in ids], pa.binary()),
                ], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 digests of ids and decoded bytes."""
    return encoded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) ids_sha256", "sha2(decoded, 256) decoded_sha256")
