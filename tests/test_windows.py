"""Window aggregates, per-row results and early firings on the demo students."""

from keyflow.operators.windows import early_firings, window_aggregate, window_aggregate_per_row
from keyflow.sources.tables import STUDENTS

from moments import at, seconds_of


def demo_students(spark, prefix="a", n=10, delay=0):
    """Row i has id i, name <prefix>-i, age i and arrives at second 2*(i-1)."""
    rows = [(i, i, f"{prefix}-{i}", i, at(2 * (i - 1) + delay)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, STUDENTS)


# window start, key, last id, age sum, first second, firings (tick second: age sum)
EXPECTED = [
    (0, 0, 2, 2, 2, {3: 2, 4: 2, 5: 2}),
    (0, 1, 3, 4, 0, {1: 1, 2: 1, 3: 1, 4: 1, 5: 4}),
    (5, 0, 4, 4, 6, {7: 4, 8: 4, 9: 4, 10: 4}),
    (5, 1, 5, 5, 8, {9: 5, 10: 5}),
    (10, 0, 8, 14, 10, {11: 6, 12: 6, 13: 6, 14: 6, 15: 14}),
    (10, 1, 7, 7, 12, {13: 7, 14: 7, 15: 7}),
    (15, 0, 10, 10, 18, {19: 10, 20: 10}),
    (15, 1, 9, 9, 16, {17: 9, 18: 9, 19: 9, 20: 9}),
]


def test_window_aggregate(spark):
    out = window_aggregate(demo_students(spark)).collect()
    got = sorted((int(seconds_of(r.window_start)), r.key, r.last_id, r.age_sum, int(seconds_of(r.first_ts))) for r in out)
    assert got == sorted(e[:5] for e in EXPECTED)


def test_early_firings(spark):
    out = early_firings(demo_students(spark)).collect()
    got = sorted((int(seconds_of(r.window_start)), r.key, int(seconds_of(r.fired_at)), r.age_sum) for r in out)
    want = sorted((w, k, tick, s) for w, k, _, _, _, fires in EXPECTED for tick, s in fires.items())
    assert got == want


def test_last_tick_and_last_row_equal_the_aggregate(spark, mid_root):
    from keyflow.sources.tables import students

    a = students(spark, mid_root, "a")
    agg = {(r.window_start, r.key): (r.last_id, r.age_sum, r.first_ts) for r in window_aggregate(a).collect()}
    ticks = {}
    for r in early_firings(a).collect():
        k = (r.window_start, r.key)
        if k not in ticks or r.fired_at > ticks[k][0]:
            ticks[k] = (r.fired_at, (r.last_id, r.age_sum, r.first_ts))
    assert {k: v[1] for k, v in ticks.items()} == agg
    last = {}
    for r in window_aggregate_per_row(a).collect():
        k = (r.window_start, r.key)
        if k not in last or r.seq > last[k][0]:
            last[k] = (r.seq, (r.last_id, r.age_sum, r.first_ts))
    assert {k: v[1] for k, v in last.items()} == agg


def test_latest_not_largest_id_and_signed_parity(spark):
    rows = [(1, 9, "x", 1, at(0)), (2, 3, "y", 2, at(1)), (3, -3, "z", None, at(2)), (4, -3, "w", None, at(3))]
    out = {r.key: r for r in window_aggregate(spark.createDataFrame(rows, STUDENTS)).collect()}
    assert out[1].last_id == 3 and out[1].age_sum == 3
    assert out[-1].last_id == -3 and out[-1].age_sum is None


def test_per_row_running_values(spark):
    out = sorted(window_aggregate_per_row(demo_students(spark)).collect(), key=lambda r: r.seq)
    # Rows 9 (second 16) and 10 (second 18) fall into window 15-20 with keys 1 and 0.
    assert [(r.seq, r.key, r.last_id, r.age_sum) for r in out[-3:]] == [(8, 0, 8, 14), (9, 1, 9, 9), (10, 0, 10, 10)]
