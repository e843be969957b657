"""Deduplication and decontamination against brute force on small rows made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from huddle.llm import decontaminate, exact_dedup, simhash, substrings

SCHEMA = "doc_id long, text string"
ODD_ROWS = [(5, "a  b"), (2, "a\tb"), (9, "a b"), (7, None), (8, ""), (None, "a b"), (3, "A b"), (4, "a b "), (6, "x" * 50_000)]


@pytest.mark.parametrize("chars", [64, 1])
def test_exact_copies(spark, chars):
    docs = spark.createDataFrame(ODD_ROWS, SCHEMA)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs, digest_chars=chars).collect()}
    groups = {}
    for doc_id, text in ODD_ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    for ids in groups.values():
        first = min(i for i in ids if i is not None)
        assert all(got[i] == (first, len(ids), i == first) for i in ids)


def test_later_arrivals_meet_the_kept_state(spark, tmp_path):
    folder = f"{tmp_path}/state"
    exact_dedup.find_copies(spark.createDataFrame([(2, "same")], SCHEMA), folder).count()
    exact_dedup.log_arrivals(spark.createDataFrame([(1, "same"), (3, "new")], SCHEMA), folder, 64)
    state = exact_dedup.fold_arrivals(spark, folder).select("stays.doc_id", "group_size").collect()
    assert sorted(map(tuple, state)) == [(1, 2), (3, 1)]


def test_repeated_row_keeps_one(spark):
    rows = exact_dedup.find_copies(spark.createDataFrame([(1, "x"), (1, "x")], SCHEMA)).collect()
    assert sorted(r.kept for r in rows) == [False, True]


@pytest.mark.parametrize("crowded", [2, 1000])
def test_near_links_reach_all_within_two_bits(spark, crowded):
    r = random.Random(3)
    base, values = [r.getrandbits(63) for _ in range(4)], set()
    for _ in range(300):
        value = r.choice(base)
        for _ in range(r.randint(0, 4)):
            value ^= 1 << r.randint(0, 62)
        values.add(value)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), crowded)
    got = {row.node: row.root for row in simhash.connected_components(links).collect()}
    assert all(got.get(v, v) == find(v) for v in values)


def test_variants_of_fingerprints_are_not_broadcast(spark, monkeypatch):
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(simhash, "stored", stored)
    links = simhash.near_links(spark.range(100).withColumnRenamed("id", "fingerprint"))
    assert not any("Broadcast" in plan for plan in [*plans, links._jdf.queryExecution().executedPlan().toString()])


def test_near_duplicates_of_odd_rows(spark):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(ODD_ROWS, SCHEMA)).collect()}
    assert got[7] == got[8] == ("0" * 16, 7)
    assert {got[i][1] for i in (2, 3, 4, 5, 9, None)} == {2}
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("k, letters, most", [(5, "abc", 20), (20, "aaaaaaaaab", 60)])
def test_repeated_windows(spark, k, letters, most):
    r = random.Random(k)
    rows = [(i % 90 if i % 7 else None, " ".join(r.choices(letters, k=r.randint(0, most)))) for i in range(120)] + [(500, None)]
    windows, expected = Counter(), Counter()
    split = [(i, (t or "").split()) for i, t in rows]
    for _, w in split:
        windows.update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    for doc_id, w in split:
        hit = {j for i in range(len(w) - k + 1) if windows[tuple(w[i : i + k])] > 1 for j in range(i, i + k)}
        expected[doc_id, len(w), len(hit), " ".join(x for j, x in enumerate(w) if j not in hit)] += 1
    assert Counter(map(tuple, substrings.remove_repeated(spark.createDataFrame(rows, SCHEMA), k).collect())) == expected


def test_benchmark_passages(spark):
    docs = spark.createDataFrame([(1, "x A b, c D e y"), (2, None), (3, "Só ok"), (4, "a b c"), (None, "b c d")], SCHEMA)
    items = spark.createDataFrame([(7, "a b c d e"), (8, "só"), (9, "..."), (10, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontaminate.find_benchmark_text(docs, items, n=3).collect()}
    assert got == {1: (7, 5, ["7"], True), 2: (0, 0, [], False), 3: (2, 1, ["8"], True), 4: (3, 3, ["7"], True), None: (3, 3, ["7"], True)}
    assert decontaminate.find_benchmark_text(docs, items.limit(0)).where("contaminated").count() == 0
    assert spark.range(1).select(decontaminate.cut_spans(F.lit("..Ab c, Ünd d!"), F.array(F.lit(2), F.lit(4)))).first()[0] == "..Ab Ünd "
