"""Word languages: sums against all label sequences, and held-out accuracy."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keyflow.llm import language as lang
from keyflow.llm import wordhash
from tests.llm.texts import ODD


def test_sums_equal_enumeration():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    begins, ends = np.array([0, 4, 5]), np.array([4, 5, 9])
    ahead, behind, _ = lang.chain_sums(scores, moves, begins, ends)
    found = ahead * behind / (ahead * behind).sum(axis=1, keepdims=True)
    for a, b in zip(begins, ends):
        want = np.zeros((b - a, 3))
        for path in itertools.product(range(3), repeat=int(b - a)):
            p = np.exp(sum(scores[a + i, k] for i, k in enumerate(path)) + sum(moves[x, y] for x, y in zip(path, path[1:])))
            want[np.arange(b - a), path] += p
        assert np.allclose(found[a:b], want / want.sum(axis=1, keepdims=True))


def test_held_out_accuracy(spark, mid_root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    found = lang.languages(docs).join(docs.select("doc_id", "lang", "n_chars"), "doc_id").where("held_out and lang_pred <> 'und' and n_chars > 50")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97


def test_words_of_mixed_text(spark, mid_root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    lines = lang.sample_lines(docs, "text", "lang")
    model = lang.fit(lines)
    by = {k: next(text for text, language in lines[::-1] if language == k and 15 < len(text.split()) < 50) for k in ("en", "de")}
    found = wordhash.words(pa.array([by["en"] + " " + by["de"]]))
    ahead, behind, _ = lang.chain_sums(lang.emissions(found, model.weights), model.moves, np.array([0]), np.array([len(found.hashes)]))
    guess = [model.languages[k] for k in (ahead * behind).argmax(axis=1)]
    truth = ["en"] * len(by["en"].split()) + ["de"] * len(by["de"].split())
    assert np.mean([a == b for a, b in zip(guess, truth, strict=True)]) > 0.9


def test_every_language_is_in_the_sample(spark):
    common = [(f"a line of the common language {i}", "aa") for i in range(20000)]
    rare = [(f"one of few lines in another language {i}", "bb") for i in range(9)]
    docs = spark.createDataFrame([*common * 2, *[common[0]] * 5000, *rare], "text string, lang string")
    lines = lang.sample_lines(docs, "text", "lang")
    assert len(set(lines)) == len(lines) == lang.LANGUAGE_LINES + len(rare) and set(rare) < set(lines)


def test_short_lines_teach_a_language_without_longer_ones(spark):
    """Made-up short lines of two languages."""
    words = {"aa": ["bo", "boko", "kobo", "obbo"], "bb": ["shi", "shish", "hish", "ishi"]}
    rows = [(i, " ".join(words[k][(i + j) % 4] for j in range(1 + i % 3)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang_pred == k for r, (*_, k) in zip(lang.languages(docs).orderBy("doc_id").collect(), rows, strict=True))


def test_odd_texts(spark):
    texts = [*ODD, "1234 !? --", "١٢٣", "你好", "x" * 50000]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, 0.0) for i, t in enumerate(texts)] + [(None, "text", "en", 1.0)], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in lang.languages(docs).collect()}
    assert len(found) == len(texts) + 1 and found[None].held_out is False
    for i, text in enumerate(texts):
        letters = any(c.isalpha() for c in text or "")
        assert (found[i].lang_pred == "und") != letters and (letters or found[i].score == 0) and 0 <= found[i].score <= 1
    assert lang.languages(docs.limit(0)).count() == 0
