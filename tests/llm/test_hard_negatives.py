"""Hard negatives against all inner products."""

import math
import random

import numpy as np
import pytest

from keyflow.llm import hard_negatives as h


def plain_negatives(rows, anchors):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}

    def score(a, b):
        return sum(x * y for x, y in zip(usable[a][1], usable[b][1]))

    out = set()
    for a in set(anchors) & set(usable):
        ranked = sorted((-score(a, b), b) for b in usable if b != a)
        for ps, p in [(-s, b) for s, b in ranked if usable[b][0] == usable[a][0]][:5]:
            fits = [(-s, b) for s, b in ranked if usable[b][0] != usable[a][0] and 50 * ps <= -100 * s <= 95 * ps]
            out |= {(a, p, k, n, ps, ns) for k, (ns, n) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_all_products(spark, monkeypatch, spread):
    """Made-up vectors around a few centres, with copies, odd ones, and one vector that is very common."""
    for name, value in {"LEAST_ROWS": 100, "GROUP": 64, "QUERY_SIZE": 100, "QUERIES": 16}.items():
        monkeypatch.setattr(h, name, value)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [(x + rng.gauss(0, spread)) * (1 + i % 3) for x in centres[i % 6]], rng.randrange(4)) for i in range(500)]
    rows += [(1000 + i, centres[0], i % 2) for i in range(200)]
    rows += [(2000, None, 1), (2001, [0.1] * 8, None), (2002, [float("nan")] * 8, 1), (2003, [None] + [0.1] * 7, 1), (2004, [0.0] * 8, 1), (2005, [1.0], 1), (2006, [], 2), (2007, [float("inf")] * 8, 1)]
    anchors = [*range(0, 500, 20), 1000, 1001, 2000, 2004, 2005, 2006, 9999]
    table = spark.createDataFrame([*rows, rows[0], (None, centres[0], 1)], "vec_id long, embedding array<double>, label int")
    found = h.hard_negatives(table, spark.createDataFrame([(a,) for a in [*anchors, 0, None]], "vec_id long")).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, anchors)
    assert len(found) == len(set(found)) > 100


def test_narrow_ranges_lose_no_vector():
    """Sparse vectors, where ranges leave out most of a group."""
    rng = np.random.default_rng(2)
    vector = np.floor(np.where(rng.random((3000, 30)) < 0.1, rng.normal(0, 400, (3000, 30)), 0))
    rows = {"id": np.arange(3000), "label": np.zeros(3000, int), "vector": vector}
    asked = {"anchor": np.arange(40), "label": np.zeros(40, int), "low": np.full(40, -np.inf), "high": np.full(40, np.inf), "vector": vector[:40]}
    best = h.search(rows, asked, 5, same=True)
    for q in range(40):
        score = vector @ vector[q]
        want = sorted((-s, i) for i, s in enumerate(score.tolist()) if i != q)[:5]
        assert sorted(zip((-best.score[best.query == q]).tolist(), best.id[best.query == q].tolist(), strict=True)) == want
    unit = vector / np.maximum(np.linalg.norm(vector, axis=1), 1)[:, None]
    few = h.Ranges(unit).candidates(unit, np.arange(40), np.full(40, 0.9))
    assert sum(c is not None for c in few) > 20


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert h.hard_negatives(none, none.select("vec_id")).count() == 0
