"""Classifiers, URL templates and chat formatting on rows made up for the tests."""

import random
from collections import Counter

import pytest

from huddle.llm import chat, quality, toxicity, url_templates

DOCS = "doc_id long, text string"


def edits(a, b):
    """Distances between `a` and every beginning of `b`; a swap of neighbours is one edit."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, rows[-1][j] + 1, rows[-1][j - 1] + (x != y)))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                row[-1] = min(row[-1], rows[-2][j - 2] + 1)
        rows.append(row)
    return rows[-1]


def test_automaton_equals_distances():
    r, terms = random.Random(1), ["ababa", "abab", "abc", "bbaac", "aabbc*", "cab*", "cacbbacc", "bcacbabba*"]
    automaton = toxicity.TermAutomaton(terms)
    for _ in range(5000):
        word, found = "".join(r.choices("abc", k=r.randint(0, 11))), []
        for term in terms:
            letters = term.rstrip("*")
            best = min(edits(letters, word)) if term[-1] == "*" else edits(letters, word)[-1]
            found += [best] * (best <= (len(letters) >= 5) + (len(letters) >= 8))
        assert automaton.edits_of(word) == min(found, default=-1)
    automaton = toxicity.TermAutomaton(["idiot", "stupid", "disgusting"])
    assert [automaton.edits_of(w) for w in ("idoit", "stpuid", "disgustnig", "digsutsing", "idto")] == [1, 1, 1, 2, -1]


def labelled(spark, bad):
    """200 texts, every fourth of which is spoilt by `bad`, and their labels."""
    r = random.Random(4)
    rows, labels = [], []
    for i in range(200):
        words = ["".join(r.choices("aeinrst", k=r.randint(2, 7))) for _ in range(60)]
        rows.append((i, " ".join(bad(r, words) if i % 4 == 0 else words)))
        labels.append((i, int(i % 4 != 0), int(i % 4 == 0)))
    rows += [(1000, None), (1001, ""), (None, "a")]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda r, words: [w.upper() + "!!" for w in words])
    got = {r.doc_id: r for r in quality.classify_quality(docs, labels, threshold=0.5).collect()}
    held_out = [r for r in got.values() if r.held_out and r.doc_id is not None and r.doc_id < 200]
    assert len(held_out) > 20 and sum(r.predicted == (r.doc_id % 4 != 0) for r in held_out) >= 0.95 * len(held_out)
    assert got[1000].score == got[1001].score and len(got) == 203
    assert {r.score for r in quality.classify_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda r, words: [*words[:30], "dumbhead" if r.random() < 0.8 else "dumbhaed"[:7], *words[30:]])
    rows = toxicity.classify_toxicity(docs, labels).collect()
    held_out = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 200]
    assert len(held_out) > 20 and sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) >= 0.9 * len(held_out)
    assert not any(r.predicted for r in toxicity.classify_toxicity(docs, labels.limit(0)).collect())
    automaton = toxicity.TermAutomaton(["dumbhead"])
    assert toxicity.evidence('You dumbhead! They said "dumbhead" once.', automaton, {}) == (1, 0, 1)


def test_toxicity_of_misspelt_terms_only(spark):
    # Made-up texts: labelled ones spell their insults right, and "oron" is an ordinary word one edit from one of them.
    r, rows, labels = random.Random(6), [], []
    for i in range(400):
        words = ["".join(r.choices("aeinrst", k=r.randint(2, 7))) for _ in range(40)] + ["oron"] * (i % 2)
        rows.append((i, " ".join(words + r.choices(["moron", "worthless"], k=3) * (i % 4 == 0))))
        labels.append((i, int(i % 4 == 0)))
    texts = ["a moran tea morn in", "morron " * 20, "worthles rain moron", "oron tea oron in oron", "rain in tea"]
    docs = spark.createDataFrame(rows + list(enumerate(texts, 1000)), DOCS)
    got = {r.doc_id: r for r in toxicity.classify_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert [got[1000 + i].predicted for i in range(5)] == [1, 1, 1, 0, 0]
    assert got[1001].score > got[1000].score and got[1003].misspelt == 0


def test_urls(spark):
    rules = [("allow", "com", "/fr/"), ("block", "com", "/de/"), ("block", "a.com", "/fr/1")]
    urls = ["http://a.com/fr/1?x", "HTTP://A.Com/fr/2#y", "http://b.com/de/9", "http://xcom/de/9", "http://a.com?q=://z", "none", None]
    urls += [f"http://spam.com/de/{i}" for i in range(40)] + ["http://spam.com/en/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_templates.filter_urls(pages, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(3)] == [
        ("a.com", "/fr/1", "a.com/fr/1", "block"), ("a.com", "/fr/2", "com/fr/", "allow"), ("b.com", "/de/9", "com/de/", "block"),
    ]
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(3, 7)] == [("xcom", "/de/9", None), ("a.com", "", None), ("", "", None), ("", "", None)]
    assert got[47].rule is None and got[47].verdict == "block"  # its host's labelled pages are all blocked
    assert url_templates.filter_urls(pages.limit(0), rules).count() == 0


def test_chat_round_trip_and_fold(spark):
    parts = ["\\", "<|im_start|>", "<|im_end|>\n", "</s>", "[INST]", "[", "/INST]", "<", "\n", "é😀", "s>"]
    r = random.Random(5)
    rows = [(i, t, r.choice(["user", "assistant", "a\nb\\"]), "".join(r.choices(parts, k=r.randint(0, 9)))) for i in range(100) for t in range(3)]
    rendered = chat.render(spark.createDataFrame(rows, "conv_id long, message long, role string, text string"))
    for row in rendered.select("conv_id", chat.parse(chat.formatted_text()).alias("turns"), chat.loss_text().alias("loss")).collect():
        turns = [(role, text) for i, _, role, text in rows if i == row.conv_id]
        assert [tuple(t) for t in row.turns] == turns and row.loss == "".join(text for role, text in turns if role == "assistant")
    events = spark.createDataFrame(
        [(1, 0, 0, "message", "user", "Hi"), (1, 1, 1, "delta", "assistant", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 1, 3, "regenerate", None, None),
         (1, 1, 5, "delta", None, "day"), (1, 1, 4, "delta", None, "Good "), (1, 0, 6, "edit", None, "Hi!")],
        "conv_id long, message long, seq long, kind string, role string, text string",
    )
    assert sorted(map(tuple, chat.fold_events(events).collect())) == [(1, 0, "user", "Hi!"), (1, 1, "assistant", "Good day")]


def plain_templates(paths, least_share, least_pages):
    """The template of each path (a tuple of segments), one branch of the tree after another."""
    found = {(): ()} if () in paths else {}
    inner = [p for p in paths if p]
    counts = Counter(p[0] for p in inner)
    stays = {s for s, n in counts.items() if n >= least_pages and n >= least_share * len(inner)}
    for name in stays | ({"*"} if counts.keys() - stays else set()):
        branch = [p for p in inner if (p[0] if p[0] in stays else "*") == name]
        below = plain_templates([p[1:] for p in branch], least_share, least_pages)
        found |= {p: (name, *below[p[1:]]) for p in branch}
    return found


def test_templates_equal_a_plain_tree(spark):
    r = random.Random(5)
    paths = {tuple(r.choice("aaabbcdefgh") for _ in range(r.randint(0, 9))) for _ in range(600)}
    rows = [("h", "/" + "/".join(p), 1) for p in paths]
    got = url_templates.generalise(spark.createDataFrame(rows, "host string, path string, n long"), 0.2, 4)
    expected = {"/" + "/".join(p): "".join("/" + s for s in t) for p, t in plain_templates(list(paths), 0.2, 4).items()}
    assert {row.path: row.template for row in got.collect()} == expected


@pytest.mark.parametrize("above", ["/a", "/a/b/c/d/e/f"])
def test_deep_branches_keep_their_own_verdict(spark, above):
    urls = [f"http://x.com{above}/{kind}/{i}" for kind in ("bad", "good") for i in range(60)] + ["http://x.com" + "/long" * 300]
    rules = [("block", "x.com", f"{above}/bad/1"), ("allow", "x.com", f"{above}/good/1")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_templates.filter_urls(pages, rules).where("page_id < 120").collect():
        assert row.verdict == ("block" if row.page_id < 60 else "allow")


def test_only_similar_siblings_are_merged(spark):
    alike = [("a", "/shop/en/*", 40, 40), ("a", "/shop/fr/*", 30, 30), ("a", "/shop/de/*", 0, 0)]
    apart = [("b", "/shop/en/*", 40, 40), ("b", "/shop/it/*", 40, 0)]
    merged = url_templates.merge_siblings(spark.createDataFrame(alike + apart, "host string, template string, n long, n_blocked long"))
    got = {(row.host, row.template): row.branch for row in merged.collect()}
    assert got == {(h, t): "/shop/~/*" if h == "a" else t for h, t, _, _ in alike + apart}
