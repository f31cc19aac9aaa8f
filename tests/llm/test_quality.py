"""Quality rules against plain counts in Python."""

import math
import random
from collections import Counter

from keyflow.llm import quality as q
from tests.llm.texts import ODD, WORD, prose


def counts(text):
    words, text = WORD.findall(text or ""), text or ""
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed


def sample():
    rng = random.Random(6)
    good = [prose(rng, rng.randrange(40, 300), 60, "good") for _ in range(40)]
    bad = [prose(rng, rng.randrange(40, 300), 60, "bad") for _ in range(40)]
    some = prose(rng, 60, 50)
    odd = [*ODD, f"{some}\n{some}\n\n {some}", "a b c\na b c\n \n \n" * 20, "a\x0bb\x0c#*$%&|<> 𝒳 y " * 9, some + " a b c d a b c"]
    return list(enumerate([*good, *bad, *odd]))


def test_counts_and_verdicts(spark):
    rows = sample()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, rows[0][1], "x")], "doc_id long, text string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)] + [(None,), (0,)], "doc_id long")
    found = {r.doc_id: r for r in q.quality(docs, trusted).collect()}
    assert len(found) == len(rows) + 1
    threshold = min(found[i].score for i in range(0, 40, 2) if not found[i].base_failed)
    for i, text in rows:
        assert tuple(found[i])[1:7] == counts(text), (i, text)
        assert found[i].kept == (not found[i].base_failed and found[i].score >= threshold)
    assert min(found[i].score for i in range(40)) > max(found[i].score for i in range(40, 80))
    assert found[None].kept == found[0].kept
    assert q.quality(docs.limit(0), trusted.limit(0)).count() == 0


def test_score_is_the_mean_log_ratio_in_the_other_half(spark):
    rows = [(i, f"a b{i} a") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in q.quality(docs, spark.createDataFrame([(i,) for i in range(0, 12, 3)], "doc_id long")).collect()}
    half = {r.doc_id: r.half for r in docs.select("doc_id", q.text_half(docs.text).alias("half")).collect()}
    assert set(half.values()) == {0, 1}

    def keys(i):
        return ["a", f"b{i}", "a", f"a b{i}", f"b{i} a"]

    for i, _ in rows:
        every = Counter(k for j, _ in rows if half[j] != half[i] for k in keys(j))
        good = Counter(k for j, _ in rows if half[j] != half[i] and j % 3 == 0 for k in keys(j))
        weights = [math.log((good[k] + 1) / (good.total() + q.BUCKETS)) - math.log((every[k] + 1) / (every.total() + q.BUCKETS)) for k in keys(i)]
        assert abs(found[i] - sum(weights) / 5) < 1e-4


def test_trusted_texts_score_like_others_of_their_kind(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, prose(rng, 200, 5000)) for i in range(300)], "doc_id long, text string")
    found = q.quality(docs, spark.createDataFrame([(i,) for i in range(100)], "doc_id long")).collect()
    assert sum(r.kept for r in found if r.doc_id < 100) >= 95
    assert sum(r.kept for r in found if r.doc_id >= 100) >= 180
