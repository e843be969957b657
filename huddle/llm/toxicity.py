"""Toxicity by misspelt lexicon terms and their context.

The lexicon, whole words and stems, is learned from labelled texts and held as a trie. Levenshtein automata
of all terms run over the trie at once: a state is a set of trie nodes with the edits spent to reach them.
States are made when first met, so most words fail after a few letters. A term counts as quoted if quotation
marks or a reporting verb stand near it; quoted terms weigh less than abuse unless labels say otherwise.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.labelled import fold, labelled_sample

# Words, with signs between letters as part of them, and quotation marks.
TOKENS = re.compile(r"""[^\W_]+(?:[@$!*0-9][^\W_]+)*|["“”„«»‘’]""")
QUOTES = frozenset("\"“”„«»‘’")
REPORTING = frozenset("said says called calls quote quoted wrote word term insult dit sagte sagt dijo palabra wort mot".split())
WINDOW = 5  # tokens on either side


def allowed_edits(term: str) -> int:
    """None for terms under five letters, two from eight letters on, else one."""
    letters = len(term.rstrip("*"))
    return (letters >= 5) + (letters >= 8)


class TermAutomaton:
    """Finds words within a term's edits of it, by default those that its length allows.

    An edit is a letter left out, added or replaced, or two neighbours swapped. A term that ends in `*` is a
    stem: any ending may follow.
    """

    def __init__(self, terms: Iterable[str] | dict[str, int]):
        self.children: list[dict[str, int]] = [{}]
        self.words: dict[int, int] = {}  # node where a term ends to its edits
        self.stems: dict[int, int] = {}
        self.edits: list[int] = [0]  # that terms below a node allow
        for term, allowed in (terms if isinstance(terms, dict) else {t: allowed_edits(t) for t in terms}).items():
            node = 0
            self.edits[0] = max(self.edits[0], allowed)
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.edits.append(0)
                node = self.children[node][letter]
                self.edits[node] = max(self.edits[node], allowed)
            ends = self.stems if term.endswith("*") else self.words
            ends[node] = max(ends.get(node, 0), allowed)
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[int] = []
        self.start = self._state([(0, "", 0)])

    def _state(self, reached: list[tuple[int, str, int]]) -> int:
        """The number of a state: -1 if no term can match any more.

        Each place is a node, the letter that must come next to complete a swap (or none), and the edits spent.
        A node of -1 is a stem that has matched.
        """
        least: dict[tuple[int, str], int] = {}
        while reached:
            node, due, spent = reached.pop()
            if spent >= least.get((node, due), spent + 1) or node >= 0 and spent > self.edits[node]:
                continue
            least[node, due] = spent
            if node >= 0 and not due:
                if spent <= self.stems.get(node, -1):
                    reached.append((-1, "", spent))
                reached += [(child, "", spent + 1) for child in self.children[node].values()]  # a letter left out
        if not least:
            return -1
        key = frozenset((node, due, spent) for (node, due), spent in least.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            self.accepts.append(min((spent for node, due, spent in key if not due and (node < 0 or spent <= self.words.get(node, -1))), default=-1))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        places = []
        for node, due, spent in self.sets[state]:
            if node < 0:
                places.append((node, due, spent))
            elif due:
                if letter == due:
                    places.append((node, "", spent))
            else:
                places.append((node, "", spent + 1))  # a letter too many
                for other, child in self.children[node].items():
                    places.append((child, "", spent + (other != letter)))
                    if letter in self.children[child]:
                        places.append((self.children[child][letter], other, spent + 1))
        self.moves[state][letter] = found = self._state(places)
        return found

    def edits_of(self, word: str) -> int:
        """The fewest edits between the word and a term it matches, -1 if it matches none."""
        state = self.start
        for letter in word:
            found = self.moves[state].get(letter)
            state = self._move(state, letter) if found is None else found
            if state < 0:
                return -1
        return self.accepts[state]


def learn_terms(texts: list[str], labels: list[int], least: float = 0.01, odds: float = 30.0) -> list[str]:
    """Words and stems of four letters or more that stand in a share of at least `least` of the different
    toxic texts (and in five) and whose odds of a toxic text are `odds` times the average. A stem is as long as it can be without losing texts, and
    replaces the longer ones it covers."""
    texts, labels = zip(*sorted(dict(zip(texts, labels)).items())) if texts else ((), ())
    words = [set(re.findall(r"[^\W\d_]{4,}", text.lower())) for text in texts]
    toxic, clean = Counter(), Counter()
    for found, label in zip(words, labels):
        if label:
            toxic.update({p for w in found for p in (w + "$", *(w[:n] for n in range(4, len(w) + 1)))})
    wanted = {w for w, n in toxic.items() if n >= max(5, least * sum(labels))}
    for found, label in zip(words, labels):
        if not label:
            clean.update({p for w in found for p in (w + "$", *(w[:n] for n in range(4, len(w) + 1))) if p in wanted})
    n1 = max(1, sum(labels))
    n0 = max(1, len(labels) - n1)
    pure = {w for w in wanted if (toxic[w] / n1) / ((clean[w] + 0.5) / n0) >= odds}
    terms = []
    for stem in sorted(w for w in pure if w[-1] != "$" and not any(w[:n] in pure for n in range(4, len(w)))):
        while longer := [w for w in pure if len(w) == len(stem) + 1 and w.startswith(stem) and toxic[w] >= 0.95 * toxic[stem]]:
            stem = longer[0]
            if stem[-1] == "$":
                break
        terms.append(stem[:-1] if stem[-1] == "$" else stem + "*")
    # Whole words that are pure though their beginnings aren't.
    return terms + sorted(w[:-1] for w in pure if w[-1] == "$" and not any(w[:n] in pure for n in range(4, len(w))))


def term_hits(text: str, automaton: TermAutomaton, known: dict[str, int]) -> list[tuple[str, int, bool]]:
    """Words of a text that match a term, the edits between them, and whether they are quoted. `known` holds the edits of words met before."""
    tokens = TOKENS.findall(text.lower())
    hits = []
    for at, token in enumerate(tokens):
        edits = known.get(token)
        if edits is None:
            edits = known[token] = automaton.edits_of(token)
        if edits >= 0:
            before, after = tokens[max(0, at - WINDOW) : at], tokens[at + 1 : at + 1 + WINDOW]
            quoted = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after) or not REPORTING.isdisjoint(before)
            hits.append((token, edits, quoted))
    return hits


def evidence(text: str, automaton: TermAutomaton, known: dict[str, int]) -> tuple[int, int, int]:
    """How many terms a text holds: exact, misspelt, quoted."""
    counts = [0, 0, 0]
    for _, edits, quoted in term_hits(text, automaton, known):
        counts[2 if quoted else min(edits, 1)] += 1
    return tuple(counts)


def learn_spelling(
    terms: list[str], texts: list[str], labels: list[int], rare: float = 0.001, odds: float = 30.0
) -> tuple[dict[str, int], dict[str, int]]:
    """The edits allowed for each term, and ordinary words near a term with the number of clean texts they stand in.

    Ordinary are words of clean texts, unless the odds of a toxic text are `odds` times the average. A word met
    in one clean text only tells of others not met yet, so a term allows no edits that give it such neighbours in
    more than a share of `rare` of the clean texts.
    """
    automaton, known, toxic, clean = TermAutomaton(terms), {}, Counter(), Counter()
    different = dict(zip(texts, labels))
    for text, label in different.items():
        (toxic if label else clean).update({word for word, edits, quoted in term_hits(text, automaton, known) if edits and not quoted})
    n1 = max(1, sum(different.values()))
    n0 = max(1, len(different) - n1)
    ordinary = {w: n for w, n in clean.items() if (toxic[w] / n1) / ((n + 0.5) / n0) < odds}
    allowed = {}
    for term in terms:
        alone = TermAutomaton([term])
        near = Counter(alone.edits_of(w) for w, n in ordinary.items() if n == 1)
        allowed[term] = max(e for e in range(allowed_edits(term) + 1) if sum(near[i] for i in range(1, e + 1)) <= rare * n0)
    return allowed, ordinary


# Log odds before any label is seen: constant, exact, misspelt, quoted.
PRIOR = np.array([-3.0, 4.0, 2.0, 0.5])


def fit_weights(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on log counts, held near PRIOR where labels say little.

    Labelled texts may hold few misspelt terms or none, so half the weight of each toxic text goes to a copy
    with all its exact terms misspelt. Misspelt terms never speak against toxicity.
    """
    copies = counts[labels == 1] @ np.array([[0, 1, 0], [0, 1, 0], [0, 0, 1]])
    share = np.concatenate((np.where(labels == 1, 0.5, 1.0), np.full(len(copies), 0.5)))
    x = np.log1p(np.concatenate((counts, copies)))
    x, labels = np.column_stack((np.ones(len(x)), x)), np.concatenate((labels, np.ones(len(copies))))
    for free in ([0, 1, 2, 3], [0, 1, 3]):
        weights = np.where(np.isin(range(4), free), PRIOR, 0.0)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (share * (labels - p)) - (weights - PRIOR)
            bend = (x * (share * p * (1 - p))[:, None]).T @ x + np.eye(4)
            weights[free] += np.linalg.solve(bend[np.ix_(free, free)], slope[free])
        if weights[2] >= 0:
            break
    return weights


class Model(NamedTuple):
    terms: dict[str, int]  # to the edits they allow
    ordinary: frozenset[str]  # words that are near a term but no misspelling of it
    weights: np.ndarray


def learn_model(texts: list[str], labels: list[int]) -> Model:
    terms, ordinary = learn_spelling(learn_terms(texts, labels), texts, labels)
    automaton = TermAutomaton(terms)
    # In a clean text, only words that other clean texts have too are known to be ordinary, as with new texts.
    known = [{w: -1 for w, n in ordinary.items() if n > 1}, dict.fromkeys(ordinary, -1)]
    counts = np.array([evidence(text, automaton, known[label]) for text, label in zip(texts, labels)]).reshape(-1, 3)
    return Model(terms, frozenset(ordinary), fit_weights(counts, np.array(labels)))


def trained_model(sample: DataFrame) -> Model:
    """The model of all of `sample` (text, label), learned in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
        if texts:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(tuple(learn_model(texts, labels)))]})

    row = sample.select("text", "label").repartition(1).mapInArrow(run, "model binary").first()
    return Model(*pickle.loads(bytes(row["model"]))) if row else Model({}, frozenset(), PRIOR)  # no task runs for an empty sample


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (probability of a toxic text) and the counts behind it: exact, misspelt and quoted terms."""
    terms, ordinary, weights = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = TermAutomaton(terms), dict.fromkeys(ordinary, -1)
        for batch in batches:
            counts = []
            for text in batch.column(1):
                counts.append(evidence(text.as_py() or "", automaton, known))
                if len(known) > 500_000:
                    known = dict.fromkeys(ordinary, -1)
            scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, weights[0] + sum(w * math.log1p(n) for w, n in zip(weights[1:], c)))))) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), *(pa.array([c[i] for c in counts], pa.int32()) for i in range(3))],
                ["doc_id", "score", "exact", "misspelt", "quoted"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, exact int, misspelt int, quoted int")


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, target: str = "toxic", folds: int = 5, held_out: int = 0, threshold: float = 0.5, sample_rows: int = 5_000
) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from `threshold` on) and the term counts.

    Terms and weights are learned from up to `sample_rows` labelled documents outside fold `held_out`; only
    texts are read. Without any labels there are no terms, and every text scores low. Null texts count as empty and have a score too. Repeated rows get equal scores; a null id
    is never held out.
    """
    model = trained_model(labelled_sample(docs, labels, target, folds, held_out, sample_rows))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "exact", "misspelt", "quoted",
    )
