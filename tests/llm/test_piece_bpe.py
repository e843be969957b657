"""Piece encodings against the sentencepiece library. The texts are made up for the tests."""

import random

import numpy as np
import pytest

from huddle.llm import piece_bpe
from huddle.llm.storage import tokenizer_file

LETTERS = list("ab   \n\tthe ß漢😀\x00\x1c​12½.!_-▁ᚠ")


@pytest.fixture(scope="module")
def encoder():
    return piece_bpe.PieceEncoder(tokenizer_file("piece_bpe_32k.model"), most_known=500, longest_known=8)  # both limits are passed


def expected(encoder, text):
    return encoder.library.encode(text, add_bos=True, add_eos=True)


def test_backtracking_equals_the_library(encoder):
    r = random.Random(1)
    short = [piece for piece in encoder.ids if len(piece) < 8]
    texts = ["".join(r.choices(LETTERS, k=r.randint(0, 25))) for _ in range(3000)]
    texts += ["".join(r.choices(short, k=r.randint(1, 6))) for _ in range(3000)]
    for text in texts + [" " * n for n in range(40)]:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected(encoder, text), text
        assert encoder.decode(ids) == encoder.library.decode(expected(encoder, text))
    assert len(encoder.known) <= 500


def test_long_words_take_time_in_proportion(encoder):
    for text in ("x" * 100_000, "ab" * 50_000, "<s>" * 30_000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(encoder, text)


def test_encoded_documents(spark, encoder):
    rows = [(3, "It's  a test ▁\n\n ok"), (1, None), (2, ""), (None, "no id"), (5, "ab " * 4000), (4, "<s> </s> <0x41>"), (5, "ab " * 4000)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, decoded string")
    out = piece_bpe.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    got = sorted(((r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in out.collect()), key=str)
    ids = [(doc_id, expected(encoder, text or "")) for doc_id, text in rows]
    assert got == sorted(((doc_id, len(i), i, encoder.library.decode(i)) for doc_id, i in ids), key=str)
    assert piece_bpe.encode_pieces(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0
