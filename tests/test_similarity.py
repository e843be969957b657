import random

from pyspark.sql import functions as F

from huddle.functions.lcs import lcs_length, lcs_lengths
from huddle.operators import similarity
from huddle.operators.similarity import dealt, segment_candidates, similar_pairs


def dp_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_matches_dynamic_programming():
    rng = random.Random(7)
    a = ["".join(rng.choice("ab c") for _ in range(rng.choice([0, 1, 5, 30, 64, 65, 90]))) for _ in range(3000)]
    b = ["".join(rng.choice("abc é") for _ in range(rng.choice([0, 2, 17, 64, 70]))) for _ in range(3000)]
    got = lcs_lengths(a, b)
    assert all(int(g) == dp_lcs(x, y) for g, x, y in zip(got, a, b))
    assert all(lcs_length(x, y) == dp_lcs(x, y) for x, y in zip(a[:500], b[:500]))


def _names(rng, n):
    syll = ["ma", "ro", "ta", "lee", "son", "ka", "ri", "do", "ne", "vi"]
    out = []
    for _ in range(n):
        first = "".join(rng.choice(syll) for _ in range(rng.randint(1, 3)))
        last = "".join(rng.choice(syll) for _ in range(rng.randint(1, 3)))
        name = f"{first} {last}"
        if rng.random() < 0.3 and len(name) > 3:
            i = rng.randrange(len(name))
            name = name[:i] + rng.choice("aeiou") + name[i + 1:]
        out.append(name)
    return out


def test_blocked_join_equals_brute_force(spark):
    rng = random.Random(11)
    left = sorted(set(_names(rng, 250)))
    right = sorted(set(_names(rng, 250)))
    for t in (90, 80, 60):
        expected = {
            (a, b) for a in left for b in right if 200 * dp_lcs(a, b) >= t * (len(a) + len(b))
        }
        got = similar_pairs(
            spark.createDataFrame([(x,) for x in left], "a string"),
            spark.createDataFrame([(x,) for x in right], "b string"),
            t,
        )
        pairs = {(r.a, r.b) for r in got.collect()}
        assert pairs == expected, t


def test_score_values(spark):
    got = similar_pairs(
        spark.createDataFrame([("jon lee",), ("mark stome",), ("bonks eli",)], "a string"),
        spark.createDataFrame([("john lee",), ("mark stone",), ("banks eli",)], "b string"),
        90,
    ).collect()
    scores = {(r.a, r.b): round(r.score, 2) for r in got}
    assert scores[("jon lee", "john lee")] == 93.33
    assert scores[("mark stome", "mark stone")] == 90.0
    assert ("bonks eli", "banks eli") not in scores


def test_low_thresholds_and_odd_strings_equal_brute_force(spark):
    rng = random.Random(5)
    odd = ["a", "aa", "aaa", "ab", "ba", "zz top", "o o o", "abcabc", "cba", "x"]
    left = sorted(set(_names(rng, 60) + odd))
    right = sorted(set(_names(rng, 60) + odd[::-1]))
    for t in (66, 50, 34, 10):
        expected = {
            (a, b) for a in left for b in right if 200 * dp_lcs(a, b) >= t * (len(a) + len(b))
        }
        got = similar_pairs(
            spark.createDataFrame([(x,) for x in left], "a string"),
            spark.createDataFrame([(x,) for x in right], "b string"),
            t,
        )
        assert {(r.a, r.b) for r in got.collect()} == expected, t


def test_common_segments_need_another_match(spark):
    rng = random.Random(5)
    left = sorted({f"{x} johnson" for x in _names(rng, 60)} | set(_names(rng, 30)))
    right = sorted({f"{x} johnson" for x in _names(rng, 60)} | {f"johnson {x}" for x in _names(rng, 30)})
    probe = spark.createDataFrame([(x,) for x in left], "a string")
    index = spark.createDataFrame([(x,) for x in right], "b string")
    expected = {(a, b) for a in left for b in right if 200 * dp_lcs(a, b) >= 90 * (len(a) + len(b))}
    for most in (0, 5):
        assert {(r.a, r.b) for r in similar_pairs(probe, index, 90, most).collect()} == expected, most


def test_names_with_a_common_part_are_not_all_paired(spark, monkeypatch):
    """A thousand names that share a surname: a plain segment join pairs all of them with each other."""
    candidates = {}

    def counted(probes, index, t, most):
        pairs = segment_candidates(probes, index, t, most).distinct()
        candidates[most] = pairs.count()
        return pairs

    monkeypatch.setattr(similarity, "segment_candidates", counted)
    rng = random.Random(9)
    names = ["".join(rng.choices("abcdefghijklmnoprstuvwyz", k=9)) + " johnson" for _ in range(1000)]
    df = spark.createDataFrame([(x,) for x in names], "a string")
    for most in (50, 10**6):
        assert similar_pairs(df, df.withColumnRenamed("a", "b"), 90, most).count() >= 1000
    assert candidates[50] < candidates[10**6] / 10


def test_segments_are_dealt_out_and_not_broadcast(spark):
    names = spark.createDataFrame([(x,) for x in _names(random.Random(3), 200)], "a string").distinct()
    length = F.length("a").cast("int")
    index = names.select(F.col("a").alias("b"), length.alias("lb"), similarity.max_indels(length, 90).alias("k"))
    probes = names.select("a", length.alias("la"), length.alias("lb"), similarity.max_indels(length, 90).alias("k"))
    pairs = segment_candidates(probes, index, 90, 1000)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.select(F.spark_partition_id()).distinct().count() > 4


def test_further_matches_start_from_stored_rows(spark):
    """Else the plan of each further match holds all steps before it several times."""
    names = spark.createDataFrame([(x,) for x in _names(random.Random(3), 200)], "a string").distinct()
    length = F.length("a").cast("int")
    index = names.select(F.col("a").alias("b"), length.alias("lb"), similarity.max_indels(length, 90).alias("k"))
    probes = names.select("a", length.alias("la"), length.alias("lb"), similarity.max_indels(length, 90).alias("k"))
    plan = segment_candidates(probes, index, 90, 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") < 15


def test_few_dissimilar_names_are_scored(spark, monkeypatch):
    """Names of the same few syllables share short segments, though hardly any are alike as a whole."""
    scored = []

    def counted(df, *columns):
        if not columns:
            scored.append(df.count())
        return dealt(df, *columns)

    monkeypatch.setattr(similarity, "dealt", counted)
    names = spark.createDataFrame([(x,) for x in sorted(set(_names(random.Random(4), 1500)))], "a string")
    found = similar_pairs(names, names.withColumnRenamed("a", "b"), 90).count()
    assert len(scored) == 1 and found <= scored[0] < 4 * found
