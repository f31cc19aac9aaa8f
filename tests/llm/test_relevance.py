"""Loss differences against two plain bigram models in Python."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from keyflow.llm import relevance as r
from keyflow.llm.quality import text_half
from tests.llm.texts import ODD, WORD, prose


def brute_force(rows, target, half):
    """Losses of every text with the counts of the other half, scaled to the whole target."""
    words = {i: WORD.findall((t or "").lower()) for i, t in rows}
    kinds, size, out = len({w for text in words.values() for w in text}), sum(len(words[i]) for i in target), {}
    for other in (0, 1):
        models = []
        for ids in (target, words):
            alone, pairs = Counter(), Counter()
            for i in ids:
                if half[i] == other:
                    alone.update(words[i])
                    pairs.update(zip(words[i], words[i][1:]))
            total = sum(alone.values())
            models.append((alone, pairs, size if total else 0, size / max(total, 1)))
        for i, text in words.items():
            if half[i] == other:
                continue
            losses = []
            for alone, pairs, total, factor in models:
                loss = 0
                for k, word in enumerate(text):
                    share = (alone[word] * factor + 1) / (total + kinds + 1)
                    before = alone[text[k - 1]] * factor if k else 0
                    pair = pairs[text[k - 1], word] * factor if before else 0
                    loss -= math.log((pair + r.SMOOTHING * share) / (before + r.SMOOTHING))
                losses.append(loss / len(text) if text else None)
            out[i] = (len(text), *losses)
    return out


def compare(spark, rows, target):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, target int").repartition(4)
    found = {x.doc_id: x for x in r.relevance(docs, spark.createDataFrame([(i,) for i in target], "doc_id long")).collect()}
    half = dict(docs.select("doc_id", text_half(F.coalesce("text", F.lit("")))).collect())
    for i, (n, good, general) in brute_force(rows, target, half).items():
        assert found[i].n_words == n
        if n:
            assert math.isclose(found[i].target_loss, good, rel_tol=1e-9) and math.isclose(found[i].general_loss, general, rel_tol=1e-9)
            assert math.isclose(found[i].difference, good - general, abs_tol=1e-9)
        else:
            assert found[i].target_loss is None and found[i].difference is None


def test_losses_equal_plain_models(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randrange(1, 80), 40 + 40 * (i % 2))) for i in range(60)] + [(100 + i, t) for i, t in enumerate(ODD)]
    compare(spark, rows, range(0, 60, 2))


def test_rare_words_count_in_a_large_corpus(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 60, 10**6, "rare") + " " + prose(rng, 20, 50)) for i in range(40)]
    rows += [(40 + i, rows[i][1]) for i in range(10)] + [(1000 + i, prose(rng, 10000, 50)) for i in range(250)]
    assert sum(len(text) for _, text in rows) > 2 * (1 << 22)
    compare(spark, rows, range(0, 50, 2))


def test_without_documents_or_target(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    none = docs.select("doc_id").limit(0)
    assert r.relevance(docs, none).count() == 2
    assert r.relevance(docs.limit(0), none).count() == 0


def test_a_group_returns_one_row_for_each_slice():
    rng = random.Random(10)
    docs = pa.RecordBatch.from_pydict({"row": np.arange(500), "id": np.arange(500), "flag": np.arange(500) % 4, "text": [prose(rng, 100, 10**6, "rare") for _ in range(500)]})
    model = r.Model(np.zeros(0, np.uint64), np.zeros((1, 2, 2)), np.ones((2, 2)), np.ones((2, 2)), 1)
    known = [("slice", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("losses", pa.binary())]
    places = [(name, pa.binary()) for name in ("words", "befores", "word_tags", "pairs", "ends", "pair_tags")]
    sent = pa.Table.from_batches(r._dealt(model, 20, pa.schema([("group", pa.int64()), *known, *places]))(iter([docs])))
    settled = r._settled(model, pa.schema([*known, ("texts", pa.binary())]))
    groups = [settled(sent.filter(pc.equal(sent["group"], k))) for k in range(20)]
    assert sum(map(len, groups)) == 20 + 1
    # Every text has rare words, so its losses come from several groups.
    assert sum(len(x) // 4 for rows in groups for x in rows["texts"].to_pylist() if x) > 500 * 10


def test_what_is_sent_does_not_grow_with_the_groups():
    rng = random.Random(9)
    texts = [prose(rng, 100, 10**6, "rare") for _ in range(2000)]
    n = len(texts)
    batch = pa.RecordBatch.from_pydict({"row": np.arange(n), "id": np.arange(n), "flag": np.arange(n) % 4, "text": texts})
    model = r.Model(np.zeros(0, np.uint64), np.zeros((1, 2, 2)), np.ones((2, 2)), np.ones((2, 2)), 1)
    names = ("rows", "sizes", "losses", "words", "befores", "word_tags", "pairs", "ends", "pair_tags")
    schema = pa.schema([("group", pa.int64()), ("ids", pa.list_(pa.int64())), *((name, pa.binary()) for name in names)])
    few, many = (sum(x.nbytes for x in r._dealt(model, groups, schema)(iter([batch]))) for groups in (23, 2300))
    assert many < 1.2 * few
