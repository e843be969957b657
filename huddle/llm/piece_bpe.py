"""Merge-type (BPE) encoding of sentencepiece models by backtracking.

A sequence of pieces is the model's encoding exactly if merging any two neighbours from their characters gives
the same two pieces again. So the encoder need not merge whole texts: one Aho-Corasick pass finds the longest
piece at every position, and the encoder takes the longest ones, tries shorter ones where neighbours don't go
together, and steps back where none does. A position that failed once is marked in a bit field and not tried again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE = "▁"  # stands for a space in pieces
_PIECE = ModelProto.SentencePiece


def pack_ids(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


class PieceEncoder:
    """Encodes texts as the sentencepiece library does with a BPE model that falls back to bytes."""

    def __init__(self, model_file: str, most_known: int = 600_000, longest_known: int = 40):
        self.library = SentencePieceProcessor(model_file=model_file)
        model = ModelProto.FromString(self.library.serialized_model_proto())
        kinds = {piece.type for piece in model.pieces}
        if model.trainer_spec.model_type != TrainerSpec.BPE or not model.trainer_spec.byte_fallback or _PIECE.USER_DEFINED in kinds:
            raise ValueError("needs a BPE model with byte fallback and without user-defined pieces")
        normal = [(i, piece) for i, piece in enumerate(model.pieces) if piece.type == _PIECE.NORMAL]
        self.cost = {piece.piece: -piece.score for _, piece in normal}
        self.ids = {piece.piece: i for i, piece in normal}
        self.packed = {piece: pack_ids([i]) for piece, i in self.ids.items()}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # The next shorter piece with the same beginning; a single character always stands for itself.
        self.shorter = {p: next(p[:n] for n in range(len(p) - 1, 0, -1) if n == 1 or p[:n] in self.ids) for p in self.ids if len(p) > 1}
        # No merge joins two characters that never stand side by side in a piece: texts can be cut there. The
        # most useful such place is before a space.
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        apart = all(pair[0] == SPACE or pair[1] != SPACE for pair in self.neighbours)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self.compatible = lru_cache(300_000)(self._compatible)
        self.known: dict[str, bytes] = {}
        self.most_known, self.longest_known = most_known, longest_known

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives these two again. `left` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            cost, at = min((self.cost.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if cost == inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [part for part in (left, right) if part]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a normalised text; characters that the model lacks stand alone."""
        longest = list(text)
        for end, piece in self.matches.iter(text):  # by rising end: the longest piece of each start comes last
            longest[end + 1 - len(piece)] = piece
        longest.append("")
        size, compatible, shorter = len(text), self.compatible, self.shorter
        failed = bytearray(size // 8 + 1)
        out, at, piece = [""], 0, longest[0]
        while at < size:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and compatible(out[-1], piece):
                out.append(piece)
                at, piece = end, longest[end]
            elif piece in shorter:
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= len(piece)
        return out[1:]

    def _word(self, word: str) -> bytes:
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours]
        if cuts:
            parts = (word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)]))
            packed = b"".join([self.known.get(part) or self._word(part) for part in parts])
        else:
            packed = b"".join(map(self._packed_piece, self.pieces(word)))
        if len(word) <= self.longest_known:
            if len(self.known) >= self.most_known:
                self.known.clear()
            self.known[word] = packed
        return packed

    def _packed_piece(self, piece: str) -> bytes:
        if piece in self.packed:
            return self.packed[piece]
        return pack_ids([self.byte_ids[b] for b in piece.encode()])

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text between begin and end id."""
        known, word_ids = self.known.get, self._word
        words = [known(word) or word_ids(word) for word in self.words.findall(self.library.normalize(text))]
        return b"".join([pack_ids([self.library.bos_id()]), *words, pack_ids([self.library.eos_id()])])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(1)
def worker_encoder(model_file: str) -> PieceEncoder:
    """One encoder per Python worker: the words it knows serve all tasks that the worker runs."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode the whole `text` of every document with begin and end ids, and decode the ids again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded (text). A null text
    counts as empty: begin and end id alone. An empty table gives an empty result. Rows are independent, so
    repeated rows, null ids and other columns don't matter. Texts of any length are encoded whole, in time
    that grows with their length. The model file is shipped to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(map(encoder.decode, ids), pa.string()),
                ], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
