"""Bounded-memory estimates checked against exact answers."""

import bisect

from pyspark.sql import functions as F

from keyflow.operators import words as W
from keyflow.operators.transactions import arrival_delay_quantiles, hourly_active_accounts
from keyflow.sources.tables import text_lines, transactions


def test_heavy_hitters_guarantees(spark, mid_root):
    tokens = W.line_tokens(text_lines(spark, mid_root))
    exact = {r.word: r["count"] for r in W.word_counts(tokens).collect()}
    n = sum(exact.values())
    share, error = 0.001, 0.0002
    got = {r.word: r.est_count for r in W.heavy_hitters(tokens, share, error).collect()}
    for word, count in exact.items():
        if count >= share * n:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= (share - error) * n
        assert abs(est - exact[word]) <= error * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # A skewed made-up token stream over many partitions and a capacity far
    # below the vocabulary, so the summaries really evict.
    rows = [(f"w{i % 7}" if i % 3 == 0 else f"r{i}",) for i in range(30000)]
    tokens = spark.createDataFrame(rows, "word string").repartition(6)
    exact = {}
    for (w,) in rows:
        exact[w] = exact.get(w, 0) + 1
    n = len(rows)
    got = {r.word: r.est_count for r in W.heavy_hitters(tokens, share=0.02, error=0.01).collect()}
    assert set(got) == {f"w{i}" for i in range(7)}
    assert all(abs(got[w] - exact[w]) <= 0.01 * n for w in got)


def test_distinct_estimates_within_five_percent(spark, mid_root):
    lines = text_lines(spark, mid_root)
    exact = W.vocabulary_size(lines).first().words
    est = W.approx_vocabulary(W.line_tokens(lines)).first().words_estimate
    assert abs(est - exact) <= 0.05 * exact
    tx = transactions(spark, mid_root)
    exact_hours = {
        r.h: r.n
        for r in tx.filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy(F.date_trunc("hour", "ts").alias("h"))
        .agg(F.countDistinct("account_id").alias("n"))
        .collect()
    }
    for r in hourly_active_accounts(tx).collect():
        assert abs(r.accounts_estimate - exact_hours[r.window_start]) <= 0.05 * exact_hours[r.window_start]


def test_delay_quantile_ranks(spark, mid_root):
    tx = transactions(spark, mid_root)
    delays = sorted(
        r.d
        for r in tx.filter(F.col("ts").isNotNull())
        .dropDuplicates(["seq"])
        .select(((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1000.0).alias("d"))
        .collect()
    )
    n = len(delays)
    for r in arrival_delay_quantiles(tx).collect():
        lo = bisect.bisect_left(delays, r.delay_ms) / n
        hi = bisect.bisect_right(delays, r.delay_ms) / n
        assert lo - 0.001 <= r.q <= hi + 0.001
