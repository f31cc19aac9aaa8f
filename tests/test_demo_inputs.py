"""The demo inputs of the four jobs, with their known results."""

import datetime as dt

from pyspark.sql import functions as F

from keyflow.operators.fraud import fraud_alerts
from keyflow.operators.words import line_tokens, running_word_counts, word_counts
from keyflow.sources.tables import TRANSACTIONS

# Amounts of the 50 demo transactions, in arrival order; accounts cycle 1..5.
DEMO_AMOUNTS = [
    188.23, 374.79, 112.15, 478.75, 208.85,
    379.64, 351.44, 320.75, 259.42, 273.44,
    267.25, 397.15, 0.219, 231.94, 384.73,
    419.62, 412.91, 0.77, 22.10, 377.54,
    375.44, 230.18, 0.80, 350.89, 127.55,
    483.91, 228.22, 871.15, 64.19, 79.43,
    56.12, 256.48, 148.16, 199.95, 252.37,
    274.73, 473.54, 119.92, 323.59, 353.16,
    211.90, 280.93, 347.89, 459.86, 82.31,
    373.26, 479.83, 454.25, 83.64, 292.44,
]

ORIGIN = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def demo_transactions(spark, cycles=3):
    """Event time advances 6 minutes per transaction, arrival 100 ms."""
    rows = []
    for seq in range(50 * cycles):
        rows.append(
            (
                seq,
                seq % 5 + 1,
                ORIGIN + dt.timedelta(minutes=6 * seq),
                ORIGIN + dt.timedelta(milliseconds=100 * seq),
                DEMO_AMOUNTS[seq % 50],
            )
        )
    return spark.createDataFrame(rows, TRANSACTIONS)


def test_demo_alerts_by_arrival(spark):
    out = fraud_alerts(demo_transactions(spark)).collect()
    assert sorted((r.id, r.seq) for r in out) == [(3, 27), (3, 77), (3, 127)]


def test_demo_alerts_by_event_time(spark):
    assert fraud_alerts(demo_transactions(spark), time_col="ts").count() == 0


def test_demo_letters(spark):
    letters = "abcdefghijklmn"
    lines = spark.createDataFrame([(i, letters[i % 14]) for i in range(30)], "seq long, value string")
    tokens = line_tokens(lines)
    totals = {r.word: r["count"] for r in word_counts(tokens).collect()}
    assert totals == {c: (3 if c in "ab" else 2) for c in letters}
    running = running_word_counts(tokens).orderBy("seq").collect()
    assert [r["count"] for r in running] == [i // 14 + 1 for i in range(30)]
