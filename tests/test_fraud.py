"""Fraud rule on tables: edge cases, a sequential model, skew and repartitioning."""

import random

import pytest

from keyflow.operators.fraud import armed_accounts, fraud_alerts
from keyflow.sources.tables import TRANSACTIONS

from moments import at, seconds_of

NAN = float("nan")

# (case, [(amount, second)], alerting seconds)
EDGE_CASES = [
    ("match", [(0.5, 0), (600, 59)], [59]),
    ("exactly the timeout", [(0.5, 0), (600, 60)], []),
    ("expired", [(0.5, 0), (600, 61)], []),
    ("broken by a medium amount", [(0.5, 0), (20, 1), (600, 2)], []),
    ("clock restarted", [(0.5, 0), (0.5, 50), (600, 100)], [100]),
    ("one alert per small amount", [(0.5, 0), (600, 1), (700, 2)], [1]),
    ("two matches", [(0.5, 0), (600, 1), (0.5, 2), (600, 3)], [1, 3]),
    ("small bound is strict", [(1.0, 0), (600, 1)], []),
    ("large bound is strict", [(0.5, 0), (500, 1)], []),
    ("negative counts as small", [(-5, 0), (600, 1)], [1]),
    ("NaN disarms", [(0.5, 0), (NAN, 1), (600, 2)], []),
    ("null disarms", [(0.5, 0), (None, 1), (600, 2)], []),
    ("NaN is never large", [(0.5, 0), (NAN, 1)], []),
]


def tx_frame(spark, rows):
    """rows: (seq, account, second, amount)."""
    data = [(s, a, at(t), at(t), None if amt is None else float(amt)) for s, a, t, amt in rows]
    return spark.createDataFrame(data, TRANSACTIONS)


@pytest.mark.parametrize("name,events,expected", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, name, events, expected):
    rows = [(i, 7, t, amt) for i, (amt, t) in enumerate(events)]
    alerts = fraud_alerts(tx_frame(spark, rows)).collect()
    assert sorted(int(seconds_of(r.ts)) for r in alerts) == expected
    assert all(r.id == 7 for r in alerts)


def test_accounts_never_match_each_other(spark):
    rows = [(0, 1, 0, 0.5), (1, 2, 1, 600.0)]
    assert fraud_alerts(tx_frame(spark, rows)).count() == 0


def test_copies_null_keys_and_times_are_dropped(spark):
    # Made-up rows for the test: a re-delivered copy, a null account and a null time.
    data = [
        (0, 1, at(0), at(0), 0.5),
        (0, 1, at(0), at(0), 0.5),
        (1, 1, at(1), at(1), 600.0),
        (2, None, at(2), at(2), 0.5),
        (3, 1, None, None, 0.5),
    ]
    out = fraud_alerts(spark.createDataFrame(data, TRANSACTIONS)).collect()
    assert [(r.id, r.seq, r.prev_amount) for r in out] == [(1, 1, 0.5)]


def sequential_model(rows, small=1.0, large=500.0, timeout=60):
    """The detector as a keyed process: state = deadline of an armed account."""
    alerts = []
    armed = {}
    for seq, acct, t, amt in sorted(rows, key=lambda r: (r[2], r[0])):
        ok = amt is not None and amt == amt
        deadline = armed.pop(acct, None)
        if deadline is not None and t < deadline and ok and amt > large:
            alerts.append(seq)
        if ok and amt < small:
            armed[acct] = t + timeout
    return sorted(alerts)


def test_against_sequential_model_with_a_hot_account(spark):
    rng = random.Random(7)
    rows = []
    t_ms = 0
    for seq in range(4000):
        t_ms += rng.choice([200, 1000, 5000, 30000, 59000, 60000, 61000, 120000])
        acct = 1 if rng.random() < 0.4 else rng.randint(2, 30)
        amt = rng.choice([0.5, -3.0, 1.0, 20.0, 500.0, 600.0, 900.0, NAN, None])
        rows.append((seq, acct, t_ms, amt))
    expected = sequential_model(rows, timeout=60000)
    rows = [(seq, acct, t_ms / 1000, amt) for seq, acct, t_ms, amt in rows]
    got = sorted(r.seq for r in fraud_alerts(tx_frame(spark, rows)).collect())
    assert got == expected
    assert len(expected) > 20


def test_repartitioning_does_not_change_alerts(spark, mid_root):
    from keyflow.sources.tables import transactions

    tx = transactions(spark, mid_root)
    a = {r.seq for r in fraud_alerts(tx).collect()}
    b = {r.seq for r in fraud_alerts(tx.repartition(37, "amount")).collect()}
    assert a == b and a


def test_armed_accounts_snapshot(spark):
    # Hour boundaries at 3600 s: a small row 30 s before the hour is armed at it,
    # one 90 s before has expired, one followed by another row before the hour is not.
    rows = [
        (0, 1, 3570, 0.5),
        (1, 2, 3510, 0.5),
        (2, 3, 3580, 0.5),
        (3, 3, 3590, 20.0),
        (4, 4, 7300, 1.0),
    ]
    out = armed_accounts(tx_frame(spark, rows)).collect()
    assert [(r.id, r.armed_seq, int(seconds_of(r.at))) for r in out] == [(1, 0, 3600)]


def test_against_sequential_model_with_mostly_quiet_accounts(spark):
    # Made-up transactions: one hot account, a few busy ones and many quiet ones,
    # so both split (hot) and whole (ordinary) accounts are exercised.
    rng = random.Random(21)
    rows = []
    t_ms = 0
    for seq in range(8000):
        t_ms += rng.choice([100, 1000, 20000, 59000, 61000])
        r = rng.random()
        acct = 1 if r < 0.3 else (rng.randint(2, 6) if r < 0.6 else rng.randint(100, 5000))
        amt = rng.choice([0.5, 20.0, 600.0, 900.0, NAN])
        rows.append((seq, acct, t_ms, amt))
    expected = sequential_model(rows, timeout=60000)
    rows = [(seq, acct, t_ms / 1000, amt) for seq, acct, t_ms, amt in rows]
    got = sorted(r.seq for r in fraud_alerts(tx_frame(spark, rows)).collect())
    assert got == expected
    assert len(expected) > 50
