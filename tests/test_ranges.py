"""Sums around rows, exact quantiles and rising words against plain Python."""

import math
import random

from keyflow.operators.fraud import alert_cases, backtest, fraud_alerts
from keyflow.operators.quantiles import exact_quantiles
from keyflow.operators.ranges import around, before
from keyflow.operators.words import trending_words
from keyflow.sources.tables import TEXT_LINES, TRANSACTIONS

from moments import at


def test_rows_around_marked_ones(spark):
    """Made-up rows on whole seconds, so that many lie exactly at a range's limit."""
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 1, 2, 3]), at(rng.randrange(400)), rng.choice([None, 1.5, 2.0] * 5 + [1e15]), rng.random() < 0.3) for i in range(500)]
    table = spark.createDataFrame(rows, "seq long, key long, t timestamp, v double, m boolean")
    found = {r.seq: tuple(r)[1:] for r in around(table, "m", "key", "t", "seq", "v", reach="30 seconds", block="10 seconds").collect()}
    assert set(found) == {r[0] for r in rows if r[4]}
    for seq, key, t, _, marked in rows:
        if marked:
            older = [r for r in rows if r[1] == key and (r[2], r[0]) < (t, seq) and (t - r[2]).total_seconds() <= 30]
            newer = [r for r in rows if r[1] == key and (r[2], r[0]) > (t, seq) and (r[2] - t).total_seconds() <= 30]
            assert found[seq][:2] == (len(older), len(newer))
            assert math.isclose(found[seq][2], sum(r[3] or 0 for r in newer), rel_tol=1e-12)


def test_spans_before_every_row(spark):
    """Made-up rows on whole seconds, so that many lie exactly at a span's limit."""
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 2, 3]), at(rng.randrange(300)), rng.choice([None, 1.5, 2.0, -3.0])) for i in range(400)] + [(900, 9, at(5), None)]
    table = spark.createDataFrame(rows, "seq long, key long, t timestamp, v double")
    spans = {"short": 10, "long": 40}
    found = {r.seq: r for r in before(table, "key", "t", "seq", "v", {name: f"{n} seconds" for name, n in spans.items()}, "10 seconds").collect()}
    assert len(found) == len(rows)
    for seq, key, t, _ in rows:
        older = sorted((r[2], r[0], r[3]) for r in rows if r[1] == key and (r[2], r[0]) < (t, seq))
        assert found[seq].since == ((t - older[-1][0]).total_seconds() * 1_000_000 if older else None)
        for name, reach in spans.items():
            near = [v for when, _, v in older if (t - when).total_seconds() <= reach]
            values = [v for v in near if v is not None]
            assert tuple(found[seq][name]) == (len(near), sum(values), len(values), max(values, default=None))
    assert before(table.limit(0), "key", "t", "seq", "v", {"short": "10 seconds"}, "10 seconds").count() == 0


def test_quantiles_always_occur(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, -5, rng.randrange(-3000, 3000), rng.randrange(10**12)])) for _ in range(2000)]
    rows += [("one", 7), ("none", None)]
    found = {r.k: r for r in exact_quantiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"p0": 1, "p50": 50, "p99": 99}, slot=1000).collect()}
    assert set(found) == {"a", "b", None, "one"}
    for k, r in found.items():
        values = sorted(v for key, v in rows if key == k and v is not None)
        for name, percent in (("p0", 1), ("p50", 50), ("p99", 99)):
            assert r[name] == next(v for i, v in enumerate(values, 1) if 100 * i >= percent * len(values))
        assert (r.n, r.greatest) == (len(values), values[-1])


def test_no_transaction_and_no_alert(spark):
    none = spark.createDataFrame([], TRANSACTIONS)
    quiet = spark.createDataFrame([(1, 1, at(0), at(0), 20.0), (2, None, at(1), at(1), 900.0)], TRANSACTIONS)
    for tx in (none, quiet):
        assert alert_cases(tx).count() == 0
        report = backtest(tx, [1.0, 5.0], [200.0], [60]).collect()
        assert [tuple(r)[3:] for r in report] == [(0, 0, 0.0)] * 2


def test_backtest_agrees_with_the_rule(spark, small_root):
    tx = spark.read.schema(TRANSACTIONS).parquet(f"{small_root}/card_transactions.parquet")
    for r in backtest(tx, [0.5, 1.0], [500.0, 800.0], [30, 60]).collect():
        alerts = fraud_alerts(tx, r.small, r.large, r.timeout_s).collect()
        assert (r.alerts, r.accounts) == (len(alerts), len({a.id for a in alerts}))


def test_a_day_is_ranked_from_few_words_per_task(spark, small_root):
    lines = spark.read.schema(TEXT_LINES).parquet(f"{small_root}/text_lines.parquet")
    plan = trending_words(lines)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_words_rise_over_the_day_before_only(spark):
    """Made-up lines on days 0, 1 and 3."""
    day = 86400
    lines = [(0, "a a b"), (0, None), (1, "a a a b c d"), (3, "a"), (3, "")]
    table = spark.createDataFrame([(i, at(d * day), text) for i, (d, text) in enumerate(lines)], TEXT_LINES)
    found = sorted((r.day.day, r["rank"], r.word, r["count"], r.previous) for r in trending_words(table, k=2).collect())
    assert found == [(2, 1, "a", 3, 2), (2, 2, "c", 1, 0), (4, 1, "", 1, 0), (4, 2, "a", 1, 0)]
