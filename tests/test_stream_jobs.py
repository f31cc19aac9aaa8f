"""The ready-made stream jobs, compared with the statement of their table form."""

import pytest
from pyspark.sql import functions as F

from keyflow.functions.timecols import epoch_millis
from keyflow.operators.windows import window_aggregate
from keyflow.plans import streams, transactions
from keyflow.sources.tables import TRANSACTIONS, students


def test_hourly_accounts_of_the_stream_equal_the_table(spark, small_root):
    stream = {r.window_start: r.accounts_estimate for r in streams.active_accounts_hourly_stream(spark, small_root).collect()}
    table = {r.window_start: r.accounts_estimate for r in transactions.active_accounts(spark, small_root).collect()}
    assert stream == table


def test_reports_hold_every_open_window(spark, small_root):
    log = streams.student_report_log_job(spark, small_root).collect()
    reports = {}
    for r in log:
        reports.setdefault((r.window_start, r.key), {})[r.report_id] = tuple(r)[1:]
    assert {r.report_id for r in log} == set(range(max(r.report_id for r in log) + 1))
    assert all(max(found) - min(found) + 1 == len(found) for found in reports.values())
    final = sorted(found[max(found)] for found in reports.values())
    assert final == sorted(map(tuple, window_aggregate(students(spark, small_root, "a"), with_rows=True).collect()))


def test_streams_without_any_alert(spark, tmp_path):
    rows = [(i, 1, f"2024-03-04 10:00:0{i}", f"2024-03-04 10:00:0{i}", 20.0) for i in range(8)]
    table = spark.createDataFrame(rows, "seq long, account_id long, ts string, arrival_ts string, amount double")
    table.select(*(F.col(f.name).cast(f.dataType) for f in TRANSACTIONS)).write.parquet(f"{tmp_path}/card_transactions.parquet")
    assert streams.fraud_alerts_stream(spark, str(tmp_path)).count() == 0
    assert streams.fraud_detection_job(spark, str(tmp_path)).count() == 0


def test_larger_tables_land_in_more_files():
    assert streams.files_per_leg(100) == 2
    assert streams.files_per_leg(400 * streams.ROWS_PER_FILE) == 200
    assert streams.files_per_leg(3_000_000) >= 12


def test_milliseconds_of_far_times_are_exact(spark):
    micros = [253_402_300_799_999_000 - 1000 * k for k in range(2000)] + [-1, -1000, -1001]
    times = spark.createDataFrame([(m,) for m in micros], "m long").select("m", epoch_millis(F.timestamp_micros("m")).alias("ms"))
    assert all(r.ms == r.m // 1000 for r in times.collect())
