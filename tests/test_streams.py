"""Stream forms equal the table forms, across micro-batches and restarts."""

import itertools
import os
import random
import re
import tempfile

import pytest

from keyflow.operators.fraud import fraud_alerts
from keyflow.operators.words import line_tokens, running_word_counts
from keyflow.plans import streams
from keyflow.sources.tables import STUDENTS, TEXT_LINES, TRANSACTIONS, students, text_lines
from keyflow.streaming import jobs, replay, runner

from moments import at, seconds_of


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="keyflow-test-")


def random_transactions(spark, n=600, seed=11, shuffle_times=False):
    """Made-up transactions: one hot account, bursts of small then large amounts."""
    rng = random.Random(seed)
    rows, t = [], 0.0
    for seq in range(n):
        t += rng.choice([0.5, 2, 20, 59, 61])
        acct = 1 if rng.random() < 0.4 else rng.randint(2, 9)
        amt = rng.choice([0.5, 0.9, 20.0, 600.0, 800.0, float("nan")])
        event = t - (rng.choice([0, 0, 0, 30, 600]) if shuffle_times else 0)
        rows.append((seq, acct, at(event), at(t), amt))
    return spark.createDataFrame(rows, TRANSACTIONS)


def stream_in_legs(spark, table, land, run_leg, order, legs=3, files=4, close_times=None):
    seqs = sorted(r.seq for r in table.select("seq").collect())
    cuts = [seqs[len(seqs) * i // legs] for i in range(legs)] + [seqs[-1] + 1]
    for i in range(legs):
        part = table.filter((table.seq >= cuts[i]) & (table.seq < cuts[i + 1]))
        replay.stage(part, land, order, files, prefix=f"p{i}")
        query = run_leg()
    if close_times:
        replay.close(spark, land, TRANSACTIONS, close_times)
        query = run_leg()
    return query


def test_event_time_stream_waits_for_late_rows(spark, scratch):
    runner.use_rocksdb(spark)
    tx = random_transactions(spark, shuffle_times=True, seed=5)
    land, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"

    def leg():
        stream = jobs.fraud_alerts_by_event_time(replay.read(spark, land, TRANSACTIONS, 1), lateness="15 minutes")
        return runner.run(stream, ck, path=out)

    stream_in_legs(spark, tx, land, leg, ["arrival_ts", "seq"], close_times=["ts", "arrival_ts"])
    got = sorted(r.seq for r in spark.read.parquet(out).collect())
    want = sorted(r.seq for r in fraud_alerts(tx, time_col="ts").collect())
    assert got == want and want


def test_running_word_counts_stream(spark, small_root):
    got = streams.word_running_counts_stream(spark, small_root)
    want = running_word_counts(line_tokens(text_lines(spark, small_root)))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(map(tuple, want.select("seq", "pos", "word", "count").collect()), key=lambda r: r[:2])


def test_changelog_counts_increase_and_end_at_totals(spark, small_root):
    log = streams.word_count_changelog(spark, small_root).collect()
    by_word = {}
    for r in sorted(log, key=lambda r: r.batch_id):
        by_word.setdefault(r.word, []).append(r["count"])
    assert all(all(a < b for a, b in zip(c, c[1:])) for c in by_word.values())
    totals = {r.word: r["count"] for r in streams.word_counts_stream(spark, small_root).collect()}
    assert {w: c[-1] for w, c in by_word.items()} == totals


def test_replay_admits_every_row_once(spark, small_root):
    out = streams.rate_limited_replay(spark, small_root).collect()
    assert len(out) == spark.read.parquet(os.path.join(small_root, "card_transactions.parquet")).count()
    assert min(r.batch_id for r in out) == 0


def test_processing_time_stamps(spark, small_root):
    out = streams.stamp_processing_time(spark, small_root).collect()
    assert len(out) == spark.read.parquet(os.path.join(small_root, "card_transactions.parquet")).count()
    stamps = {}
    for r in out:
        assert r.processed_at is not None
        stamps.setdefault(r.batch_id, set()).add(r.processed_at)
    assert all(len(s) == 1 for s in stamps.values())


def test_carried_history_fraud_stream_equals_table(spark, small_root):
    from keyflow.sources.tables import transactions

    got = sorted(r.seq for r in streams.fraud_alerts_stream(spark, small_root).collect())
    want = sorted(r.seq for r in fraud_alerts(transactions(spark, small_root)).collect())
    assert got == want


def test_carried_history_across_batches(spark, scratch):
    # Made-up rows: every small/large pair straddles two micro-batches.
    data = []
    for i in range(40):
        data.append((2 * i, 1 + i % 3, at(10 * i), at(10 * i), 0.5))
        data.append((2 * i + 1, 1 + i % 3, at(10 * i + 5), at(10 * i + 5), 700.0))
    tx = spark.createDataFrame(data, TRANSACTIONS)
    land, out, carry, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/carry", f"{scratch}/ck"
    sink = jobs.fraud_alerts_sink(carry, runner.changelog_sink(out))

    def leg():
        return runner.run(jobs.arrivals_once(replay.read(spark, land, TRANSACTIONS, 1)), ck, sink=sink)

    stream_in_legs(spark, tx, land, leg, ["arrival_ts", "seq"], legs=2, files=20)
    got = sorted(r.seq for r in spark.read.parquet(out).collect())
    assert got == sorted(r.seq for r in fraud_alerts(tx).collect())


def test_word_totals_over_plain_text_files(spark, scratch):
    folder = f"{scratch}/text"
    for i, lines in enumerate([["a b", "a  b"], ["it's", "", "   "]]):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f"{folder}/{i}")
    stream = replay.read_text(spark, f"{folder}/*", files_per_batch=1)
    out = f"{scratch}/totals"
    runner.run(jobs.word_totals(stream), f"{scratch}/ck", sink=runner.changelog_sink(out), output_mode="update")
    totals = runner.latest_per_key(spark.read.parquet(out), ["word"], ["count"])
    assert sorted(map(tuple, totals.collect())) == [("", 2), ("a", 2), ("b", 2), ("it", 1), ("s", 1)]


def test_every_open_window_is_reported(spark, scratch):
    """Made-up students: the second batch touches another window than the first."""
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    rows = spark.createDataFrame([(i, 1, "a", 20, at(t)) for i, t in enumerate([0, 1, 10, 7200])], STUDENTS)

    def leg():
        stream = jobs.parity_window_aggregate(replay.read(spark, f"{scratch}/in", STUDENTS, 1))
        return runner.run(stream, ck, sink=jobs.open_windows_sink(f"{scratch}/open", out), output_mode="update")

    stream_in_legs(spark, rows, f"{scratch}/in", leg, ["seq"], legs=4, files=1)
    reports = {}
    for r in spark.read.parquet(out).collect():
        reports.setdefault(r.batch_id, []).append(r.age_sum)
    # Spark adds batches without rows when the watermark moves; they report the same windows again.
    changes = [sums for sums, _ in itertools.groupby(sorted(reports[b]) for b in sorted(reports))]
    assert changes == [[20], [40], [20, 40], [20, 20, 40], [20]]


def test_sessions_of_a_stream_with_late_rows(spark, scratch):
    """Made-up transactions: a gap of exactly the limit, a late row that joins two sessions, and copies."""
    minute = [(1, 0), (1, 30), (1, 61), (2, 0), (2, 40), (2, 20), (2, 20), (None, 5)]
    rows = [(i - (i == 6), a, at(60 * m), at(i), float("nan") if i == 1 else 10.0) for i, (a, m) in enumerate(minute)]
    tx = spark.createDataFrame([*rows, (9, 1, None, at(9), 5.0)], TRANSACTIONS)

    def leg():
        return runner.run(jobs.account_sessions(replay.read(spark, f"{scratch}/in", TRANSACTIONS, 1)), f"{scratch}/ck", path=f"{scratch}/out")

    stream_in_legs(spark, tx, f"{scratch}/in", leg, ["seq"], close_times=["ts", "arrival_ts"])
    got = sorted((r.account_id, seconds_of(r.session_start) / 60, seconds_of(r.session_end) / 60, r.transactions, r.spent) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, 0, 30, 2, 10.0), (1, 61, 61, 1, 10.0), (2, 0, 40, 3, 30.0)]


def test_a_closed_window_never_returns_to_the_reports(spark, scratch):
    """Made-up students: the third comes after its window was given up, with no other window open."""
    sink = jobs.report_log_sink(f"{scratch}/open", f"{scratch}/out", lateness="0 seconds")
    batches = [[(1, 1, "a", 20, at(0))], [(2, 1, "a", 30, at(20))], [(3, 1, "a", 40, at(2))], [(4, 2, "b", None, at(21))]]
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, STUDENTS), i)
    sink(spark.createDataFrame(batches[3], STUDENTS), 3)  # a batch that runs again
    log = sorted((r.batch_id, seconds_of(r.window_start), r.key, r.age_sum, r.rows) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert log == [(0, 0, 1, 20, 1), (1, 0, 1, 20, 1), (1, 20, 1, 30, 1), (2, 20, 1, 30, 1), (3, 20, 0, None, 1), (3, 20, 1, 30, 1)]


def test_alerts_of_many_days_are_grouped_in_one_pass(spark):
    """Made-up alerts of one account, every 10 hours for 40 days."""
    rows = [(7, i, at(36_000 * i), 600.0, 0.5) for i in range(96)]
    alerts = spark.createDataFrame(rows, "id long, seq long, ts timestamp, amount double, prev_amount double")
    spark.sparkContext.setJobGroup("grouping", "grouped alerts")
    try:
        found = sorted(map(tuple, jobs.grouped_alerts(alerts, None).select("id", "seq", "alerts", "alert_amount").collect()))
        ran = spark.sparkContext.statusTracker().getJobIdsForGroup("grouping")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == [(7, i, 3, 1800.0) for i in range(0, 96, 3)]
    assert len(ran) < 6


def test_alerts_join_the_notification_that_is_open(spark):
    alert, notification = "id long, seq long, ts timestamp, amount double", "id long, seq long, opened_at timestamp, last_at timestamp, alerts long, alert_amount double"
    alerts = spark.createDataFrame([(1, 5, at(86_399), 600.0), (1, 6, at(86_400), 700.0), (2, 7, at(86_401), 800.0)], alert)
    before = spark.createDataFrame([(1, 2, at(0), at(10), 2, 1100.0), (3, 3, at(20), at(20), 1, 900.0)], notification)
    found = jobs.grouped_alerts(alerts, before).select("id", "seq", "alerts", "alert_amount").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 3, 1700.0), (1, 6, 1, 700.0), (2, 7, 1, 800.0), (3, 3, 1, 900.0)]


def test_near_rows_meet_by_time_and_id(spark):
    """Made-up students of one id on both sides of the edges at 20 and 40 s."""
    left = spark.createDataFrame([(i, 1, "a", 20, at(t)) for i, t in enumerate([16.0, 19.9, 20.0, 41.0, 90.0])], STUDENTS)
    right = spark.createDataFrame([(10 + i, 1, "b", 20, at(t)) for i, t in enumerate([15.0, 20.9, 24.9, 36.1])], STUDENTS)
    pairs = jobs.near_pairs(left, right)
    found = {(r.left_seq, r.right_seq) for r in pairs.collect()}
    assert found == {(0, 10), (0, 11), (1, 10), (1, 11), (2, 11), (2, 12), (3, 13), (4, None)}
    assert pairs.count() == 8
    assert re.search(r"Join \[left_id#\d+, left_slot#\d+L\]", pairs._jdf.queryExecution().executedPlan().toString())


def test_pairs_across_batches_come_once(spark, scratch):
    """Made-up students: a partner in a later batch, copies, a batch that runs again, and one too late."""
    sink = jobs.window_join_sink(f"{scratch}/waiting", runner.changelog_sink(f"{scratch}/out"), lateness="60 seconds")
    side = "is_left boolean, seq long, id int, name string, age int, ts timestamp"
    batches = [
        [(True, 1, 1, "a", 20, at(0)), (True, 1, 1, "a", 20, at(0)), (False, 2, 1, "b", 30, at(4.9))],
        [(True, 1, 1, "a", 20, at(0)), (False, 3, 1, None, 30, at(1)), (False, 4, 1, "c", 30, at(5))],
        [(True, 5, 2, "d", 20, at(500)), (False, 6, 2, "e", 30, at(501))],
        [(True, 1, 1, "a", 20, at(0)), (False, 2, 1, "b", 30, at(4.9))],
    ]
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, side), i)
        sink(spark.createDataFrame(rows, side), i)
    found = [(r.batch_id, r.left_seq, r.right_seq, r.name) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(found) == [(0, 1, 2, "a#b"), (1, 1, 3, "a#null"), (2, 5, 6, "d#e")]
    waiting = spark.read.parquet(f"{scratch}/waiting/batch={3:020d}")
    assert sorted(r.seq for r in waiting.collect()) == [5, 6]


def test_join_waits_for_a_side_without_rows(spark, scratch):
    """Made-up students: the right side only starts when the left one is far ahead."""
    sink = jobs.window_join_sink(f"{scratch}/waiting", runner.changelog_sink(f"{scratch}/out"), lateness="60 seconds")
    side = "is_left boolean, seq long, id int, name string, age int, ts timestamp"
    for i, rows in enumerate([[(True, 1, 1, "a", 20, at(0)), (True, 2, 1, "a", 20, at(900))], [(False, 3, 1, "b", 30, at(1))]]):
        sink(spark.createDataFrame(rows, side), i)
    assert [(r.left_seq, r.right_seq) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(1, 3)]


def test_copies_in_later_batches_raise_no_second_alert(spark, scratch):
    """Made-up transactions: a pair that comes again, whole, in the next batch and after the lateness."""
    sink = jobs.fraud_alerts_sink(f"{scratch}/carry", runner.changelog_sink(f"{scratch}/out"), lateness="10 minutes")
    pair = [(1, 7, at(0), 0.5), (2, 7, at(5), 700.0)]
    for i, rows in enumerate([pair, [*pair, (3, 7, at(900), 0.5)], [*pair, (4, 7, at(959), 600.0)]]):
        sink(spark.createDataFrame(rows, "seq long, account_id long, arrival_ts timestamp, amount double"), i)
    assert sorted((r.batch_id, r.seq) for r in spark.read.parquet(f"{scratch}/out").collect()) == [(0, 2), (2, 4)]


def test_streams_that_carry_recent_rows_keep_no_state_store(spark, small_root, scratch):
    runs = {
        "transactions": (TRANSACTIONS, lambda s: jobs.arrivals(s), jobs.fraud_alerts_sink),
        "students": (STUDENTS, lambda s: jobs.both_sides(s, s), jobs.window_join_sink),
    }
    for name, (schema, build, sink) in runs.items():
        table = spark.read.parquet(f"{small_root}/{'card_transactions' if name == 'transactions' else 'students_a'}.parquet").select(*schema.names)
        replay.stage(table, f"{scratch}/{name}", ["seq"], 2)
        stream = build(replay.read(spark, f"{scratch}/{name}", schema, 1))
        query = runner.run(stream, f"{scratch}/ck_{name}", sink=sink(f"{scratch}/carry_{name}", runner.changelog_sink(f"{scratch}/out_{name}")))
        assert not query.lastProgress["stateOperators"]
        assert len(query.recentProgress) <= 3


def test_running_counts_go_on_across_blocks_and_batches(spark, scratch):
    """Made-up lines on both sides of the edges of blocks, some without any word, and a batch that runs again."""
    sink = jobs.running_word_counts_sink(f"{scratch}/totals", f"{scratch}/out")
    batches = [[(9_999, "a b a"), (10_000, "a |b"), (3, ""), (4, None), (55_000, "' ")], [(55_001, None)], [(55_003, "b a"), (55_002, "c a\ta")]]
    for i in (0, 1, 2, 2):
        sink(spark.createDataFrame([(seq, None, line) for seq, line in batches[i]], TEXT_LINES), i)
    found = [(r.seq, r.pos, r.word, r["count"]) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(found) == [
        (3, 0, "", 1), (9_999, 0, "a", 1), (9_999, 1, "b", 1), (9_999, 2, "a", 2), (10_000, 0, "a", 3), (10_000, 1, "", 2), (10_000, 2, "b", 2),
        (55_002, 0, "c", 1), (55_002, 1, "a", 4), (55_002, 2, "a", 5), (55_003, 0, "b", 3), (55_003, 1, "a", 6),
    ]


def test_running_counts_shuffle_no_single_words(spark, scratch, monkeypatch):
    """A made-up word that comes 20,000 times is sent as one total for each block."""
    written = []
    monkeypatch.setattr(runner, "changelog_sink", lambda path: lambda rows, batch_id: written.append((rows.count(), rows._jdf.queryExecution().executedPlan().toString())))
    lines = spark.range(1000).selectExpr("id as seq", "repeat('a ', 20) as value")
    jobs.running_word_counts_sink(f"{scratch}/totals", f"{scratch}/out")(lines, 0)
    [(rows, plan)] = written
    assert rows == 20_000
    assert not re.search(r"Exchange hashpartitioning\(word#\d+, _block", plan)
