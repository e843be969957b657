"""Encodings against the tokenizer libraries, and exact round trips. The texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from huddle.llm import prefix_bpe, token_grammar
from huddle.llm.storage import tokenizer_file

LETTERS = list("ab  \n\t'sтéß漢😀 \x1c\x85​12½.!_-")
ODD_ROWS = [(3, "It's  a test, isn't it?\n\n ok"), (1, None), (2, ""), (None, "no id"), (5, "ab " * 4000), (4, "<|endoftext|> x"), (9, "ab " * 4000)]


def odd_text(r, most=30):
    return "".join(r.choices(LETTERS, k=r.randint(0, most)))


@pytest.fixture(scope="module")
def encoder():
    return prefix_bpe.PrefixEncoder(prefix_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_prefix_encoding_equals_the_library(encoder, library):
    r = random.Random(1)
    for text in [odd_text(r) for _ in range(3000)] + ["a" * 2000, " " * 300]:
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text) and encoder.decode(ids).decode() == text


def test_encoding_by_words_equals_encoding_whole_texts():
    r = random.Random(3)
    path = tokenizer_file("byte_bpe_50k.json")
    by_words = token_grammar.WordEncoder(path, most_known=200, longest_known=6)  # both limits are passed often
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    for _ in range(100):
        texts = [odd_text(r) for _ in range(30)] + ["", " ", "   a  b ", "<|endoftext|> <|endoftext|>", "\n \n x"]
        expected = [np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
        ids, ends = by_words.encode(pa.array(texts))
        assert [x.tobytes() for x in np.split(ids, ends[:-1])] == expected
    assert len(by_words.encode(pa.array([], "string"))[0]) == 0 and len(by_words.known) <= 200


def test_edits_equal_encoding_anew(encoder):
    r = random.Random(2)
    for _ in range(500):
        text = odd_text(r)
        kept = prefix_bpe.EditableText(encoder, text)
        for _ in range(4):
            start = r.randint(0, len(text))
            stop, new = r.randint(start, min(len(text), start + 4)), odd_text(r, 5)
            text = text[:start] + new + text[stop:]
            kept.replace(start, stop, new)
            assert kept.text == text and kept.ids == encoder.encode(text)


def test_encoded_documents(spark, library):
    docs = spark.createDataFrame([(*row, "x") for row in ODD_ROWS], "doc_id long, text string, ids string")
    got = {r.doc_id: (r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in prefix_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()}
    for doc_id, text in ODD_ROWS:
        ids = library.encode_ordinary(text or "")
        assert got[doc_id] == (len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode())


@pytest.mark.parametrize("n, kinds", [(0, 3), (1, 3), (2000, 3), (5000, 50), (3000, 1)])
def test_grammar_gives_every_range_back(n, kinds):
    r = np.random.default_rng(n)
    ids, ends = r.integers(0, kinds, n).astype(np.uint32), np.append(np.sort(r.integers(0, n + 1, 20)), n)
    rules, symbols, symbol_ends = token_grammar.compress(ids, ends, 100)
    packed = [x.astype("<u4").tobytes() for x in (rules, token_grammar.expansion_lengths(rules, 100), symbols)]
    reader = token_grammar.ShardReader(100, *packed)
    assert (reader.expand(reader.symbols) == ids).all()
    for a, b, c, d in zip([0, *symbol_ends[:-1]], symbol_ends, [0, *ends[:-1]], ends):
        assert (reader.expand(reader.symbols[a:b]) == ids[c:d]).all()
    for start in r.integers(0, n, 100) if n else ():
        assert (reader.read(start, min(n, start + 50)) == ids[start : start + 50]).all()


def test_token_shards(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string")
    path = os.path.join(tmp_path, "shards")
    token_grammar.write_token_shards(docs, path, tokenizer_file("byte_bpe_50k.json"), shard_tokens=3000)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_grammar.read_token_shards(spark, path).collect()}
    start = 0
    for doc_id, text in sorted(ODD_ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_frequent_pair_is_left():
    ids = (np.random.default_rng(1).zipf(1.3, 100_000) % 5000).astype(np.uint32)
    _, symbols, ends = token_grammar.compress(ids, np.array([30_000, 100_000]), 5000)
    pairs = np.delete(np.stack((symbols[:-1], symbols[1:]), 1), ends[0] - 1, 0)  # none crosses the end of a document
    assert np.unique(pairs, axis=0, return_counts=True)[1].max() < 12
