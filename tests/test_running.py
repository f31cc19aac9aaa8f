"""Blocked running aggregates and late rows against brute force."""

import random

from pyspark.sql import functions as F

from keyflow.functions.timecols import floor_div
from keyflow.operators.keyed import running_aggregates
from keyflow.operators.lateness import late_rows


def test_running_aggregates_match_brute_force_across_many_blocks(spark):
    rng = random.Random(3)
    rows = []
    for seq in range(3000):
        r = rng.random()
        key = "hot" if r < 0.5 else (rng.choice("abcdef") if r < 0.7 else f"quiet{rng.randint(0, 5000)}")
        val = rng.choice([None, 1.5, -2.0, 10.0, 0.25])
        rows.append((seq, key, val))
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    out = running_aggregates(
        df, keys=["k"], order=["seq"], block=floor_div(F.col("seq"), 97),
        count="n", sums={"s": "v"}, mins={"m": "v"},
    ).collect()
    got = {r.seq: (r.n, r.s, r.m) for r in out}
    state = {}
    for seq, key, val in rows:
        n, s, m = state.get(key, (0, None, None))
        n += 1
        if val is not None:
            s = val if s is None else s + val
            m = val if m is None else min(m, val)
        state[key] = (n, s, m)
        gn, gs, gm = got[seq]
        assert gn == n and gm == m
        assert (gs is None and s is None) or abs(gs - s) < 1e-9


def test_late_rows_exclusive_running_max(spark):
    rows = [(0, 100), (1, 50), (2, 200), (3, 185), (4, 189), (5, 300), (6, 10)]
    df = spark.createDataFrame(rows, "seq long, t long").withColumn("ts", F.timestamp_seconds("t"))
    out = late_rows(df, "ts", ["seq"], floor_div(F.col("seq"), 2), "10 seconds").collect()
    assert sorted((r.seq, r.behind) for r in out) == [(1, 50_000_000), (3, 15_000_000), (4, 11_000_000), (6, 290_000_000)]
