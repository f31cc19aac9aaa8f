"""Stream jobs over replays of the tables, run to completion and read back.

Each job lands its input table as an ordered replay in a run folder under the
shared checkpoint root, and runs the stream in two legs on one checkpoint:
the first half of the input lands and is processed, the query stops, the
second half lands and the query resumes from its checkpoint. The returned
DataFrame reads what the sink committed, so it is the final result of the
whole stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.render import alert_line
from keyflow.operators.windows import AGGREGATE_COLUMNS
from keyflow.session import run_folder
from keyflow.sinks import files as file_sink
from keyflow.sinks import jdbc
from keyflow.sources.tables import STUDENTS, TEXT_LINES, TRANSACTIONS, students, text_lines, transactions
from keyflow.streaming import jobs, replay, runner

# A landed file holds about so many rows. One task writes and reads it, so that the
# files of a micro-batch keep more cores busy as the table grows.
ROWS_PER_FILE = 100_000

PAIRS = "id int, name string, age int, window_start timestamp, window_end timestamp, left_seq long, right_seq long"
ALERTS = "id long, seq long, ts timestamp, amount double, prev_amount double"


def _split_point(df: DataFrame, col: str = "seq"):
    return df.agg(F.percentile_approx(col, 0.5, 10_000)).first()[0]


def files_per_leg(rows: int) -> int:
    """The number of files that half of a table of so many rows lands in: two or more."""
    return max(2, -(-rows // (2 * ROWS_PER_FILE)))


def _legs(
    spark: SparkSession,
    table: DataFrame,
    land: str,
    order: list[str],
    run_leg: Callable[[], None],
    schema: T.StructType,
    close_times: list[str] | None = None,
) -> None:
    """Land the first half of ``table`` (by seq), run; land the rest, run
    again from the checkpoint; optionally close the replay and run once more."""
    split, files = _split_point(table), files_per_leg(table.count())
    replay.stage(table.filter(F.col("seq") < F.lit(split)), land, order, files, prefix="a")
    run_leg()
    replay.stage(table.filter(F.col("seq") >= F.lit(split)), land, order, files, prefix="b")
    run_leg()
    if close_times:
        replay.close(spark, land, schema, close_times)
        run_leg()


# Transactions


def fraud_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Fraud alerts by arrival time; each account's recent last row is carried
    from batch to batch, and copies are dropped across batches."""
    run = run_folder(spark, "fraud_alerts_stream")
    land, out = f"{run}/landing", f"{run}/alerts"
    sink = jobs.fraud_alerts_sink(f"{run}/carry", runner.changelog_sink(out))

    def leg() -> None:
        stream = jobs.arrivals(replay.read(spark, land, TRANSACTIONS, replay.share_of_files(spark, land)))
        runner.run(stream, f"{run}/checkpoint", sink=sink)

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS)
    return spark.read.schema(ALERTS).parquet(out).drop("batch_id")


def fraud_alerts_event_time_stream(spark: SparkSession, root: str, lateness: str = "3 days") -> DataFrame:
    """Fraud alerts on event time: rows are decided once the lateness allowance
    has made their window final, and the end of the replay releases the rest."""
    run = run_folder(spark, "fraud_alerts_event_time_stream")
    land, out = f"{run}/landing", f"{run}/alerts"

    def leg() -> None:
        stream = replay.read(spark, land, TRANSACTIONS, replay.share_of_files(spark, land))
        runner.run(jobs.fraud_alerts_by_event_time(stream, lateness=lateness), f"{run}/checkpoint", path=out)

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS, close_times=["ts", "arrival_ts"])
    return spark.read.schema(ALERTS).parquet(out)


def fraud_detection_job(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end detector: stream in, recent per-account history carried
    between batches, one text line per alert in an output folder; returns
    the alerts with their line."""
    run = run_folder(spark, "fraud_detection_job")
    land, out, text = f"{run}/landing", f"{run}/alerts", f"{run}/alert_lines"

    def deliver(alerts: DataFrame, batch_id: int) -> None:
        rows = alerts.withColumn("line", alert_line("id")).persist()
        runner.changelog_sink(out)(rows, batch_id)
        file_sink.write_lines(rows, f"{text}/batch_id={batch_id}", replace=True)
        rows.unpersist()

    sink = jobs.fraud_alerts_sink(f"{run}/carry", deliver)

    def leg() -> None:
        stream = jobs.arrivals(replay.read(spark, land, TRANSACTIONS, replay.share_of_files(spark, land)))
        runner.run(stream, f"{run}/checkpoint", sink=sink)

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS)
    return spark.read.schema(f"{ALERTS}, line string").parquet(out).drop("batch_id")


def fraud_notification_job(spark: SparkSession, root: str) -> DataFrame:
    """Fraud alerts by arrival time, told to each account at most once in 24
    hours; the last version of every notification counts all of its alerts."""
    run = run_folder(spark, "fraud_notification_job")
    land, out = f"{run}/landing", f"{run}/notifications"
    sink = jobs.fraud_alerts_sink(f"{run}/carry", jobs.notification_sink(f"{run}/latest", out))

    def leg() -> None:
        stream = jobs.arrivals(replay.read(spark, land, TRANSACTIONS, replay.share_of_files(spark, land)))
        runner.run(stream, f"{run}/checkpoint", sink=sink)

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS)
    return runner.latest_per_key(spark.read.parquet(out), ["id", "seq"], ["opened_at", "last_at", "alerts", "alert_amount"])


def rate_limited_replay(spark: SparkSession, root: str, files_per_batch: int = 1) -> DataFrame:
    """The transaction table replayed with at most ``files_per_batch`` files
    per micro-batch; every row once with the batch that admitted it."""
    run = run_folder(spark, "rate_limited_transaction_replay")
    land, out = f"{run}/landing", f"{run}/rows"

    def leg() -> None:
        stream = replay.data_rows(replay.read(spark, land, TRANSACTIONS, files_per_batch))
        runner.run(stream, f"{run}/checkpoint", sink=runner.changelog_sink(out))

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS)
    return spark.read.parquet(out).select("batch_id", "seq", "account_id", "ts", "arrival_ts", "amount")


def stamp_processing_time(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction stamped with the processing time of its micro-batch."""
    run = run_folder(spark, "stamp_processing_time")
    land, out = f"{run}/landing", f"{run}/rows"

    def leg() -> None:
        stream = jobs.stamp_batches(replay.read(spark, land, TRANSACTIONS, replay.share_of_files(spark, land)))
        runner.run(stream, f"{run}/checkpoint", sink=runner.changelog_sink(out))

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS)
    return spark.read.parquet(out).select("batch_id", "processed_at", "seq", "account_id", "ts", "arrival_ts", "amount")


def transaction_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validated transactions appended to a clean table, invalid ones to a
    quarantine table, copies removed across micro-batches."""
    run = run_folder(spark, "transaction_stream_ingest")
    land, clean, bad = f"{run}/landing", f"{run}/clean", f"{run}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = runner.settled(batch)
        runner.changelog_sink(clean)(rows.filter(F.col("reason").isNull()).drop("reason"), batch_id)
        runner.changelog_sink(bad)(rows.filter(F.col("reason").isNotNull()), batch_id)
        rows.unpersist()

    def leg() -> None:
        stream = jobs.valid_transactions(replay.read(spark, land, TRANSACTIONS, replay.share_of_files(spark, land)))
        runner.run(stream, f"{run}/checkpoint", sink=sink)

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS)
    return spark.read.schema(TRANSACTIONS).parquet(clean).drop("batch_id")


def active_accounts_hourly_stream(spark: SparkSession, root: str, lateness: str = "3 days") -> DataFrame:
    """Estimated distinct accounts per event-time hour, windows released
    after the lateness; the last update of each window is the result."""
    run = run_folder(spark, "active_accounts_hourly_stream")
    land, out = f"{run}/landing", f"{run}/updates"

    def leg() -> None:
        stream = jobs.hourly_active_accounts(replay.read(spark, land, TRANSACTIONS, replay.share_of_files(spark, land)), lateness)
        runner.run(stream, f"{run}/checkpoint", sink=runner.changelog_sink(out), output_mode="update")

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS)
    return runner.latest_per_key(spark.read.parquet(out), ["window_start"], ["window_end", "accounts_estimate"])


def account_session_job(spark: SparkSession, root: str, gap: str = "30 minutes", lateness: str = "3 days") -> DataFrame:
    """Each account's sessions of activity, written once the lateness has made
    them final; the end of the replay releases the open ones."""
    run = run_folder(spark, "account_session_job")
    land, out = f"{run}/landing", f"{run}/sessions"
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")

    def leg() -> None:
        stream = replay.read(spark, land, TRANSACTIONS, replay.share_of_files(spark, land))
        runner.run(jobs.account_sessions(stream, gap, lateness), f"{run}/checkpoint", path=out)

    _legs(spark, transactions(spark, root), land, ["arrival_ts", "seq"], leg, TRANSACTIONS, close_times=["ts", "arrival_ts"])
    return spark.read.schema("account_id long, session_start timestamp, session_end timestamp, transactions long, spent double").parquet(out)


# Text lines


def _lines_stream_job(spark: SparkSession, root: str, job: str, build, output_mode: str, sink_kind: str):
    run = run_folder(spark, job)
    land, out = f"{run}/landing", f"{run}/out"

    def leg() -> None:
        stream = build(replay.read(spark, land, TEXT_LINES, replay.share_of_files(spark, land)))
        if sink_kind == "changelog":
            runner.run(stream, f"{run}/checkpoint", sink=runner.changelog_sink(out), output_mode=output_mode)
        else:
            runner.run(stream, f"{run}/checkpoint", path=out, output_mode=output_mode)

    _legs(spark, text_lines(spark, root), land, ["seq"], leg, TEXT_LINES)
    return spark.read.parquet(out)


def word_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch, the new total of every word that occurred in it."""
    return _lines_stream_job(spark, root, "word_count_changelog", jobs.word_totals, "update", "changelog").select(
        "batch_id", "word", "count"
    )


def word_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Word totals kept across micro-batches; the last update per word."""
    log = _lines_stream_job(spark, root, "word_counts_stream", jobs.word_totals, "update", "changelog")
    return runner.latest_per_key(log, ["word"], ["count"])


def word_running_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence with its word's running count; word totals are
    carried from batch to batch in a snapshot table."""
    run = run_folder(spark, "word_running_counts_stream")
    land, out = f"{run}/landing", f"{run}/counts"
    sink = jobs.running_word_counts_sink(f"{run}/totals", out)

    def leg() -> None:
        stream = replay.read(spark, land, TEXT_LINES, replay.share_of_files(spark, land))
        runner.run(stream, f"{run}/checkpoint", sink=sink)

    _legs(spark, text_lines(spark, root), land, ["seq"], leg, TEXT_LINES)
    return spark.read.parquet(out).select("seq", "pos", "word", "count")


def word_counts_windowed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly word counts by arrival time, windows closed 10 minutes behind."""
    log = _lines_stream_job(spark, root, "word_counts_windowed_stream", jobs.windowed_word_totals, "update", "changelog")
    return runner.latest_per_key(log, ["window_start", "word"], ["window_end", "count"]).select(
        "window_start", "window_end", "word", "count"
    )


def text_line_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines appended unchanged to a line table, a capped number of files per batch."""
    return _lines_stream_job(
        spark, root, "text_line_stream_ingest", lambda s: replay.data_rows(s), "append", "files"
    ).select("seq", "arrival_ts", "value")


# Students


def _student_legs(spark: SparkSession, root: str, run: str, leg_for: Callable[[DataFrame, DataFrame], None], close: bool = False) -> None:
    """Land both student tables (by seq, one counter across both) and run."""
    land_a, land_b = f"{run}/landing_a", f"{run}/landing_b"
    a, b = students(spark, root, "a"), students(spark, root, "b")
    split = _split_point(a.select("seq").unionByName(b.select("seq")))

    def leg() -> None:
        leg_for(
            replay.read(spark, land_a, STUDENTS, replay.share_of_files(spark, land_a)),
            replay.read(spark, land_b, STUDENTS, replay.share_of_files(spark, land_b)),
        )

    for part, cond in (("a", F.col("seq") < F.lit(split)), ("b", F.col("seq") >= F.lit(split))):
        replay.stage(a.filter(cond), land_a, ["seq"], files_per_leg(a.count()), prefix=part)
        replay.stage(b.filter(cond), land_b, ["seq"], files_per_leg(b.count()), prefix=part)
        leg()
    if close:
        replay.close(spark, land_a, STUDENTS, ["ts"])
        replay.close(spark, land_b, STUDENTS, ["ts"])
        leg()


def _left_only(spark: SparkSession, root: str, run: str, run_stream: Callable[[DataFrame], object]) -> None:
    """Land the left student table and run ``run_stream`` on it as a stream."""
    land = f"{run}/landing"

    def leg() -> None:
        run_stream(replay.read(spark, land, STUDENTS, replay.share_of_files(spark, land)))

    _legs(spark, students(spark, root, "a"), land, ["seq"], leg, STUDENTS)


_AGG_VALUES = ["window_end", "last_id", "age_sum", "first_ts"]


def student_window_aggregate_stream(spark: SparkSession, root: str) -> DataFrame:
    """Parity window aggregate updated as rows arrive; last update per group."""
    run = run_folder(spark, "student_window_aggregate_stream")
    out = f"{run}/out"
    _left_only(
        spark, root, run, lambda rows: runner.run(jobs.parity_window_aggregate(rows), f"{run}/checkpoint", sink=runner.changelog_sink(out), output_mode="update")
    )
    return runner.latest_per_key(spark.read.parquet(out), ["window_start", "key"], _AGG_VALUES).select(AGGREGATE_COLUMNS)


def student_early_firings_stream(spark: SparkSession, root: str) -> DataFrame:
    """All open windows reported every second of processing time; the last
    report per window and key is the result."""
    run = run_folder(spark, "student_window_early_firings_stream")
    out = f"{run}/out"
    sink = jobs.open_windows_sink(f"{run}/open", out)
    _left_only(spark, root, run, lambda rows: runner.run_every(jobs.parity_window_aggregate(rows), f"{run}/checkpoint", sink, "1 second", "update"))
    return runner.latest_per_key(spark.read.parquet(out), ["window_start", "key"], _AGG_VALUES).select(AGGREGATE_COLUMNS)


def student_report_log_job(spark: SparkSession, root: str, lateness: str = "1 hour") -> DataFrame:
    """Every second a numbered report of all open windows of the left stream,
    changed or not; returns the log of all reports."""
    run = run_folder(spark, "student_report_log_job")
    out = f"{run}/reports"
    sink = jobs.report_log_sink(f"{run}/open", out, lateness=lateness)
    _left_only(spark, root, run, lambda rows: runner.run_every(jobs.deduped_students(rows, lateness), f"{run}/checkpoint", sink, "1 second", "append"))
    return spark.read.parquet(out).select(
        F.col("batch_id").cast("long").alias("report_id"), "window_start", "window_end", "key", "last_id", "age_sum", "first_ts", "rows"
    )


def student_window_aggregate_per_row_stream(spark: SparkSession, root: str, lateness: str = "1 hour") -> DataFrame:
    """The running window aggregate after every row; what open windows hold is
    carried from batch to batch."""
    run = run_folder(spark, "student_window_aggregate_per_row_stream")
    out = f"{run}/out"
    sink = jobs.parity_window_per_row_sink(f"{run}/totals", out, lateness=lateness)
    _left_only(spark, root, run, lambda rows: runner.run(jobs.deduped_students(rows, lateness), f"{run}/checkpoint", sink=sink))
    return spark.read.parquet(out).select("seq", "window_start", "key", "last_id", "age_sum", "first_ts")


def student_window_join_stream(spark: SparkSession, root: str) -> DataFrame:
    """The 5-second window join over both streams; each pair once."""
    run = run_folder(spark, "student_window_join_stream")
    out = f"{run}/pairs"
    sink = jobs.window_join_sink(f"{run}/waiting", runner.changelog_sink(out))

    def leg(a: DataFrame, b: DataFrame) -> None:
        runner.run(jobs.both_sides(a, b), f"{run}/checkpoint", sink=sink)

    _student_legs(spark, root, run, leg)
    return spark.read.schema(PAIRS).parquet(out).drop("batch_id")


def student_window_join_per_arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each join pair once, stamped with the arrival that completed it."""
    return student_window_join_stream(spark, root).select(
        "id", "name", "age", "window_start", "left_seq", "right_seq", F.greatest("left_seq", "right_seq").alias("fired_seq")
    )


def student_nearest_match_job(spark: SparkSession, root: str, lateness: str = "1 hour") -> DataFrame:
    """Each left student with the right one of its id nearest in time, less than
    5 seconds away; the stream writes all near pairs, the nearest is chosen from them."""
    run = run_folder(spark, "student_nearest_match_job")

    def leg(a: DataFrame, b: DataFrame) -> None:
        runner.run(jobs.near_pairs(a, b, lateness=lateness), f"{run}/checkpoint", path=f"{run}/pairs")

    _student_legs(spark, root, run, leg, close=True)
    return jobs.nearest_matches(spark.read.parquet(f"{run}/pairs"))


def student_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Both student streams cleaned into one table per side, copies once."""
    run = run_folder(spark, "student_stream_ingest")

    def leg(a: DataFrame, b: DataFrame) -> None:
        for side, stream in (("a", a), ("b", b)):
            clean = jobs.deduped_students(stream, None).select(F.lit(side).alias("side"), "seq", "id", "name", "age", "ts")
            runner.run(clean, f"{run}/checkpoint_{side}", path=f"{run}/clean_{side}")

    _student_legs(spark, root, run, leg)
    return spark.read.parquet(f"{run}/clean_a").unionByName(spark.read.parquet(f"{run}/clean_b"))


# JDBC delivery. Without a URL the jobs use an embedded in-memory Derby
# database inside the Spark JVM, which needs no server.

_PAIR_DDL = "id INT, name CLOB, age INT"
_PAIR_KEY = ["left_seq", "right_seq"]
_KEYED_PAIR_DDL = f"{_PAIR_DDL}, left_seq BIGINT NOT NULL, right_seq BIGINT NOT NULL"


def _derby_url(job: str) -> str:
    import uuid

    return f"jdbc:derby:memory:{job}_{uuid.uuid4().hex[:8]};create=true"


def student_join_jdbc_job(spark: SparkSession, root: str, url: str | None = None, table: str = "student") -> DataFrame:
    """Stream join of both student streams, every pair appended over JDBC
    once, also when a micro-batch runs again; returns the table read back."""
    url = url or _derby_url("student_join")
    run = run_folder(spark, "student_join_jdbc_job")
    stage, delivered = f"{table}_stage", f"{table}_batches"
    jdbc.create_or_truncate(spark, url, table, _PAIR_DDL)
    jdbc.create_or_truncate(spark, url, delivered, "batch_id BIGINT NOT NULL PRIMARY KEY")
    jdbc.create_staging(spark, url, stage, _KEYED_PAIR_DDL)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "name", "age", *_PAIR_KEY)
        jdbc.append_batch(rows, url, table, _PAIR_KEY, stage, delivered, batch_id)

    def leg(a: DataFrame, b: DataFrame) -> None:
        runner.run(jobs.both_sides(a, b), f"{run}/checkpoint", sink=jobs.window_join_sink(f"{run}/waiting", sink))

    _student_legs(spark, root, run, leg)
    return jdbc.read(spark, url, table, split_by="id").select(F.col("id").cast("int"), "name", F.col("age").cast("int"))


def student_join_jdbc_idempotent(spark: SparkSession, root: str, url: str | None = None, table: str = "student_pairs") -> DataFrame:
    """Stream join delivered over JDBC keyed by (left_seq, right_seq): each
    micro-batch is merged, so a replayed batch leaves no pair twice."""
    url = url or _derby_url("student_pairs")
    run = run_folder(spark, "student_join_jdbc_idempotent")
    jdbc.create_or_truncate(spark, url, table, f"{_KEYED_PAIR_DDL}, PRIMARY KEY (left_seq, right_seq)")
    jdbc.create_staging(spark, url, f"{table}_stage", _KEYED_PAIR_DDL)

    def sink(batch: DataFrame, batch_id: int) -> None:
        jdbc.merge_by_key(batch.select("id", "name", "age", *_PAIR_KEY), url, table, _PAIR_KEY, f"{table}_stage")

    def leg(a: DataFrame, b: DataFrame) -> None:
        runner.run(jobs.both_sides(a, b), f"{run}/checkpoint", sink=jobs.window_join_sink(f"{run}/waiting", sink))

    _student_legs(spark, root, run, leg)
    return jdbc.read(spark, url, table, split_by="left_seq").select(
        F.col("id").cast("int"), "name", F.col("age").cast("int"), F.col("left_seq").cast("long"), F.col("right_seq").cast("long")
    )
