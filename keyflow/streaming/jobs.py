"""Stream forms of the operators: streaming DataFrame in, streaming DataFrame out.

Totals, windows, interval joins and the fraud rule on event time use Spark's own
stateful operators with watermarks, which release state once a window or a key
can no longer change. Where each row needs what came before it in the stream,
a ``foreachBatch`` sink runs the table operator on the micro-batch and carries a
small table of the latest values to the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.timecols import bucket_start, floor_div, micros, shift, to_micros
from keyflow.functions.tokens import tokenize
from keyflow.operators.fraud import LARGE, SMALL, TIMEOUT, fraud_alerts, is_large, is_small
from keyflow.operators.joins import combined_name, window_pairs
from keyflow.operators.transactions import first_failure
from keyflow.operators.windows import parity_key, window_aggregate, window_aggregate_per_row
from keyflow.operators.words import block_word_counts, lines_in_blocks, running_counts_by_block
from keyflow.streaming import runner, snapshots
from keyflow.streaming.replay import data_rows


def fraud_alerts_by_event_time(
    tx: DataFrame, small: float = SMALL, large: float = LARGE, timeout: str = TIMEOUT, lateness: str = "3 days"
) -> DataFrame:
    """The fraud rule on event time over an unordered stream.

    Windows of twice the timeout start once per timeout. A row in the second
    half of a window has every row that could arm its alert in the same window, so
    each row is decided there, once the watermark says that the window is
    complete. The rows of a window form a set, in which copies count once; a
    busy account is split by time.
    """
    step = to_micros(timeout)
    # A filter in front would be moved below the watermark and keep an
    # end-of-input marker from advancing it, so unusable rows are left out here.
    usable = F.when(F.col("seq").isNotNull() & F.col("account_id").isNotNull(), F.struct("ts", "seq", "amount"))
    span = F.window("ts", f"{2 * step} microseconds", f"{step} microseconds")
    spans = tx.withWatermark("ts", lateness).groupBy("account_id", span.alias("span")).agg(F.sort_array(F.collect_set(usable)).alias("rows"))
    pairs = F.transform("rows", lambda row, i: F.struct(row.alias("row"), F.get("rows", i - 1).alias("prev")))
    pairs = spans.select("account_id", F.col("span.start").alias("start"), F.explode(pairs).alias("pair"))
    row, prev = F.col("pair.row"), F.col("pair.prev")
    return pairs.where(
        is_large(row["amount"], large)
        & is_small(prev["amount"], small)
        & (micros(row["ts"]) - micros(prev["ts"]) < step)
        & (micros(row["ts"]) - micros("start") >= step)
    ).select(F.col("account_id").alias("id"), row["seq"].alias("seq"), row["ts"].alias("ts"), row["amount"].alias("amount"), prev["amount"].alias("prev_amount"))


def word_totals(lines: DataFrame) -> DataFrame:
    """Running total per word, reported in update mode; state never expires."""
    words = data_rows(lines).select(F.explode(tokenize("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_word_totals(lines: DataFrame, window: str = "1 hour", lateness: str = "10 minutes") -> DataFrame:
    """Word counts per tumbling window of arrival time; windows close after
    ``lateness`` behind the newest arrival."""
    words = (
        lines.withWatermark("arrival_ts", lateness)
        .filter(F.col("seq").isNotNull())
        .select(F.window("arrival_ts", window).alias("w"), F.explode(tokenize("value")).alias("word"))
    )
    return words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def hourly_active_accounts(tx: DataFrame, lateness: str = "3 days", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per hour of event time, windows released
    after ``lateness``."""
    rows = (
        tx.withWatermark("ts", lateness)
        .filter(F.col("seq").isNotNull() & F.col("account_id").isNotNull() & F.col("ts").isNotNull())
    )
    return rows.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_estimate")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "accounts_estimate")


def deduped_students(rows: DataFrame, lateness: str | None) -> DataFrame:
    """Usable student rows with copies removed across micro-batches; the
    watermark on ``ts`` bounds how long a seq is remembered. Without a
    ``lateness`` no row is too late, and every seq is remembered."""
    usable = rows.filter(F.col("seq").isNull() | (F.col("id").isNotNull() & F.col("ts").isNotNull()))
    if lateness is None:
        return usable.filter(F.col("seq").isNotNull()).dropDuplicates(["seq"])
    return (
        usable
        .withWatermark("ts", lateness)
        .filter(F.col("seq").isNotNull())
        .dropDuplicates(["seq", "ts"])
    )


def parity_window_aggregate(rows: DataFrame, window: str = "5 seconds", lateness: str = "1 hour", modulus: int = 2) -> DataFrame:
    """Per tumbling window and id parity: latest id, age total, first time;
    open windows are updated as rows arrive (update mode)."""
    keyed = deduped_students(rows, lateness).select(
        F.window("ts", window).alias("w"), parity_key("id", modulus).alias("key"), "seq", "id", "age", "ts"
    )
    return keyed.groupBy("w", "key").agg(
        F.max_by("id", "seq").alias("last_id"),
        F.sum(F.col("age").cast("long")).alias("age_sum"),
        F.min("ts").alias("first_ts"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "last_id", "age_sum", "first_ts")


def both_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Usable rows of two student streams as one; ``is_left`` tells the side."""

    def side(rows: DataFrame, is_left: bool) -> DataFrame:
        usable = F.col("id").isNotNull() & F.col("ts").isNotNull()
        return data_rows(rows).filter(usable).select(F.lit(is_left).alias("is_left"), "seq", "id", "name", "age", "ts")

    return side(left, True).unionByName(side(right, False))


def window_join_sink(carry: str, on_pairs: Callable[[DataFrame, int], None], window: str = "5 seconds", lateness: str = "1 hour"):
    """``foreachBatch`` sink joining ``both_sides`` on id and tumbling window.

    Each pair goes to ``on_pairs(pairs, batch_id)`` once, in the micro-batch that
    brings the later of its rows. Rows wait for partners in the snapshot table
    ``carry`` until both sides are past their window by the ``lateness``.
    """
    size = to_micros(window)
    left, right = (F.max(F.when(F.col("is_left") == F.lit(is_left), micros("ts"))) for is_left in (True, False))
    behind = F.when(left.isNotNull() & right.isNotNull(), F.least(left, right))
    recent = snapshots.Recent(carry, "ts", size + to_micros(lateness), behind)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = recent.with_batch(batch, batch_id).persist()
        sides = rows.withColumn("window_start", bucket_start("ts", size))
        new = F.col("l.is_new") | F.col("r.is_new")
        on_pairs(window_pairs(sides.filter("is_left"), sides.filter("not is_left"), size, new), batch_id)
        recent.keep(rows, batch_id)
        rows.unpersist()

    return sink


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Transactions once per seq with their validation ``reason`` (null when
    valid). Rows may arrive at any time, so every seq is remembered, on the
    executors' disks."""
    return tx.filter(F.col("seq").isNotNull()).dropDuplicates(["seq"]).withColumn("reason", first_failure())


def stamp_batches(rows: DataFrame) -> DataFrame:
    """Every row stamped with the processing time of its micro-batch."""
    return data_rows(rows).withColumn("processed_at", F.current_timestamp())


def running_word_counts_sink(totals: str, out: str):
    """``foreachBatch`` sink of per-occurrence running word counts.

    The lines of each micro-batch are counted in blocks, so that many tasks share
    a frequent word and only the blocks' totals are shuffled by word. What the
    batch's words had before comes from the tables in ``totals``; the batch then
    stores what it counted itself. Output rows go to the batch's partition of
    ``out``, so a replayed batch rewrites the same rows.
    """
    kept = snapshots.Totals(totals, "word", "count")

    def sink(batch: DataFrame, batch_id: int) -> None:
        blocks = lines_in_blocks(data_rows(batch)).persist()
        counts = block_word_counts(blocks).persist()
        runner.changelog_sink(out)(running_counts_by_block(blocks, counts, kept.before(counts, batch_id)), batch_id)
        kept.add(counts, batch_id)
        counts.unpersist()
        blocks.unpersist()

    return sink


def arrivals(tx: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Usable transactions of a stream (account and time present)."""
    usable = F.col("account_id").isNotNull() & F.col(time_col).isNotNull()
    return data_rows(tx).filter(usable).select("seq", "account_id", time_col, "amount")


def arrivals_once(tx: DataFrame, time_col: str = "arrival_ts", lateness: str = "1 hour") -> DataFrame:
    """Usable transactions of a stream, each re-delivered copy dropped across
    micro-batches; the watermark on the arrival time bounds how long a seq is
    remembered."""
    return arrivals(tx, time_col).withWatermark(time_col, lateness).dropDuplicates(["seq", time_col])


def fraud_alerts_sink(
    carry: str,
    on_alerts,
    small: float = 1.0,
    large: float = 500.0,
    timeout: str = "60 seconds",
    time_col: str = "arrival_ts",
    lateness: str = "1 hour",
):
    """``foreachBatch`` sink applying the fraud rule by arrival time.

    Rows of a micro-batch arrive after every row of earlier batches, so the
    only history the rule needs is each account's last row from the final
    ``timeout`` before the batch. Re-delivered copies come within the
    ``lateness``. The rows of the longer of the two are carried in snapshots
    (``carry``), a share of the stream that doesn't grow with its length. The
    skew-safe table operator runs over them and the batch's own, and the
    alerts of rows that are new go to ``on_alerts(alerts, batch_id)``.
    """
    span = max(to_micros(timeout), to_micros(lateness))
    recent = snapshots.Recent(carry, time_col, span, F.max(micros(time_col)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = recent.with_batch(batch, batch_id).persist()
        alerts = fraud_alerts(rows, small, large, timeout, time_col=time_col, dedupe=False, carry=["is_new"])
        on_alerts(alerts.filter("is_new").drop("is_new"), batch_id)
        recent.keep(rows, batch_id)
        rows.unpersist()

    return sink


def _open(windows: DataFrame, window: str, lateness: str) -> DataFrame:
    """The windows that a row within the lateness can still change."""
    newest = windows.agg(F.max(micros("window_end"))).scalar()
    return windows.filter(micros("window_end") > newest - F.lit(to_micros(window) + to_micros(lateness)))


def parity_window_per_row_sink(totals: str, out: str, window: str = "5 seconds", lateness: str = "1 hour", modulus: int = 2):
    """``foreachBatch`` sink of the window aggregate after every row.

    The table operator computes it within the micro-batch, in blocks, so that
    one parity's rows are shared by many tasks. What a window had before the
    batch comes from the snapshot table ``totals``, with one row for each open window
    and key. Rows go to the batch's partition of ``out``.
    """

    def plus(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) + F.col(b), a, b)

    kept = snapshots.Snapshots(totals)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = runner.settled(batch)
        local = window_aggregate_per_row(rows, window, modulus)
        now = window_aggregate(rows, window, modulus).select("window_start", "window_end", "key", "age_sum", "first_ts")
        prior = kept.before(batch.sparkSession, batch_id)
        if prior is not None:
            earlier = prior.select("window_start", "key", F.col("age_sum").alias("_sum"), F.col("first_ts").alias("_first"))
            local = local.join(earlier, ["window_start", "key"], "left").select(
                "seq", "window_start", "key", "last_id", plus("age_sum", "_sum").alias("age_sum"), F.least("first_ts", "_first").alias("first_ts")
            )
            now = now.unionByName(prior).groupBy("window_start", "window_end", "key").agg(F.sum("age_sum").alias("age_sum"), F.min("first_ts").alias("first_ts"))
        runner.changelog_sink(out)(local, batch_id)
        kept.commit(_open(now, window, lateness), batch_id)
        rows.unpersist()

    return sink


def open_windows_sink(carry: str, out: str, window: str = "5 seconds", lateness: str = "1 hour"):
    """``foreachBatch`` sink that reports all open windows in every micro-batch.

    The stream hands over the windows that changed; the others are carried from
    the last report in the snapshot table ``carry``.
    """
    kept = snapshots.Snapshots(carry)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = runner.settled(batch)
        prior = kept.before(batch.sparkSession, batch_id)
        report = changed if prior is None else changed.unionByName(prior.join(changed, ["window_start", "key"], "left_anti"))
        runner.changelog_sink(out)(report, batch_id)
        kept.commit(_open(report, window, lateness), batch_id)
        changed.unpersist()

    return sink


def report_log_sink(carry: str, out: str, window: str = "5 seconds", lateness: str = "1 hour", modulus: int = 2):
    """``foreachBatch`` sink that logs a report of all open windows per micro-batch.

    Takes students once each. A window is open until a time later than its end
    plus the ``lateness`` was seen; that newest time is carried with the open windows,
    so that one that left the reports never returns, not even after a restart.
    Reports are numbered like the micro-batches, from 0 and without gaps, and a
    batch that runs again replaces its own report.
    """
    size, allowed = to_micros(window), to_micros(lateness)
    kept = snapshots.Snapshots(carry)
    group = ["window_start", "key"]

    def is_open(newest: Column) -> Column:
        return micros("window_start") + F.lit(size + allowed) >= F.coalesce(newest, F.lit(0))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            bucket_start("ts", size).alias("window_start"),
            parity_key("id", modulus).alias("key"),
            F.struct("seq", "id").alias("last"),
            F.col("age").cast("long").alias("age_sum"),
            F.col("ts").alias("first_ts"),
            F.lit(1).cast("long").alias("rows"),
            micros("ts").alias("newest"),
        )
        prior = kept.before(batch.sparkSession, batch_id)
        if prior is not None:
            seen = prior.agg(F.max("newest")).scalar()
            rows = rows.filter(is_open(seen)).unionByName(prior)
        sums = rows.groupBy(*group).agg(
            F.max("last").alias("last"), F.sum("age_sum").alias("age_sum"), F.min("first_ts").alias("first_ts"), F.sum("rows").alias("rows"), F.max("newest").alias("newest")
        ).persist()
        report = sums.filter("window_start is not null").select(
            "window_start", shift("window_start", size).alias("window_end"), "key", F.col("last.id").alias("last_id"), "age_sum", "first_ts", "rows"
        )
        runner.changelog_sink(out)(report, batch_id)
        # A row without a window keeps the newest time when no window is open.
        newest = sums.agg(F.max("newest")).scalar()
        clock = sums.agg(F.max("newest").alias("newest"))
        kept.commit(sums.filter(is_open(newest)).unionByName(clock, allowMissingColumns=True), batch_id)
        sums.unpersist()

    return sink


def account_sessions(tx: DataFrame, gap: str = "30 minutes", lateness: str = "3 days") -> DataFrame:
    """Sessions of activity per account, on event time, once nothing can change them.

    A row at most ``gap`` after the account's row before it belongs to the same
    session. Rows may come in any order within the ``lateness``: a late one extends
    a session or joins two. Copies count once. Spark keeps open sessions in its
    state and merges those of one account within each task before the shuffle.
    """
    # End-of-input markers have no seq; they must reach the watermark.
    usable = F.col("account_id").isNotNull() | F.col("seq").isNull()
    rows = tx.withWatermark("ts", lateness).filter(usable & F.col("ts").isNotNull()).dropDuplicates(["seq", "ts"])
    amount = F.col("amount")
    spent = F.when(amount.isNotNull() & ~F.isnan(amount) & (amount > 0), amount).otherwise(0.0)
    # A session window ends before its gap is over; one microsecond more includes that moment.
    session = F.session_window("ts", f"{to_micros(gap) + 1} microseconds")
    return rows.groupBy("account_id", session.alias("session")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("transactions"), F.sum(spent).alias("spent")
    ).select("account_id", "session_start", "session_end", "transactions", "spent")


# Rows that may pair meet in slots so many times as long as they may be apart.
SLOT = 4


def near_pairs(left: DataFrame, right: DataFrame, within: str = "5 seconds", lateness: str = "1 hour") -> DataFrame:
    """Every left student with each right one of its id less than ``within`` away.

    A left row without any comes alone, once no right one can arrive any more.
    State is released as time passes. Rows meet by id and slot of time, so a busy
    id's rows aren't compared with all others that are waiting; a right row near
    the edge of a slot goes to the neighbour as well."""
    reach_us = to_micros(within)
    slot_us = SLOT * reach_us

    def slot(shift_us: int) -> Column:
        return floor_div(micros("ts") + F.lit(shift_us), slot_us)

    def side(rows: DataFrame, name: str, slots: Column) -> DataFrame:
        # End-of-input markers have no seq; they must reach the watermark.
        usable = (F.col("id").isNotNull() | F.col("seq").isNull()) & F.col("ts").isNotNull()
        once = rows.withWatermark("ts", lateness).filter(usable).dropDuplicates(["seq", "ts"])
        return once.select(*(F.col(c).alias(f"{name}_{c}") for c in ("seq", "id", "name", "age", "ts")), slots.alias(f"{name}_slot"))

    reach = F.expr(f"INTERVAL '{reach_us / 1e6:.6f}' SECOND")
    near = (F.col("right_ts") > F.col("left_ts") - reach) & (F.col("right_ts") < F.col("left_ts") + reach)
    same = (F.col("left_id") == F.col("right_id")) & (F.col("left_slot") == F.col("right_slot"))
    both = side(right, "right", F.explode(F.array_distinct(F.array(slot(-reach_us), slot(reach_us)))))
    return side(left, "left", slot(0)).join(both, same & near, "left_outer").drop("left_slot", "right_slot")


def nearest_matches(pairs: DataFrame) -> DataFrame:
    """Of each left row's pairs the one nearest in time; then the earlier, then the smaller seq."""
    gap = micros("right_ts") - micros("left_ts")
    match = F.when(F.col("right_seq").isNotNull(), F.struct(F.abs(gap).alias("far"), "right_ts", "right_seq", "right_name", gap.alias("gap")))
    best = pairs.filter(F.col("left_seq").isNotNull()).groupBy("left_seq", "left_id", "left_name", "left_age").agg(F.min(match).alias("m"))
    name = F.when(F.col("m").isNotNull(), combined_name(F.col("left_name"), F.col("m.right_name")))
    return best.select("left_seq", F.col("left_id").alias("id"), name.alias("name"), F.col("left_age").alias("age"), "m.right_seq", F.col("m.gap").alias("gap_us"))


_NOTIFICATION = "id long, seq long, opened_at long, last_at long, alerts long, alert_amount double"


def _merged_within(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds each row to its account's latest notification, or opens the next one
    if that was opened ``length`` microseconds before. Rows come in order of the
    account; only one notification is held."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, latest = [], None
        for rows in batches:
            names, done = list(rows.columns), []
            for row in rows.itertuples(index=False, name=None):
                account, _, opened_at, last_at, alerts, amount = row
                if latest and latest[0] == account and opened_at - latest[2] < length:
                    latest[3:] = max(latest[3], last_at), latest[4] + alerts, latest[5] + amount
                else:
                    done += [latest] if latest else []
                    latest = list(row)
            yield pd.DataFrame(done, columns=names)
        if latest:
            yield pd.DataFrame([latest], columns=names)

    return merge


def grouped_alerts(alerts: DataFrame, open_ones: DataFrame | None, span: str = "24 hours") -> DataFrame:
    """Notifications that each cover an account's alerts of ``span`` from the one that opened it.

    ``open_ones`` are the accounts' latest notifications so far; alerts within their span join
    them. An account's first alert beyond opens the next one. Alerts are sorted by
    account and read once, so neither their number nor the days they span adds
    rounds or memory.
    """
    single = alerts.select(
        "id", "seq", F.col("ts").alias("opened_at"), F.col("ts").alias("last_at"), F.lit(1).cast("long").alias("alerts"), F.col("amount").alias("alert_amount"), F.lit(1).alias("place")
    )
    rows = single if open_ones is None else single.unionByName(open_ones.withColumn("place", F.lit(0)))
    ordered = rows.repartition("id").sortWithinPartitions("id", "place", "opened_at", "seq")
    timed = ordered.select("id", "seq", micros("opened_at").alias("opened_at"), micros("last_at").alias("last_at"), "alerts", "alert_amount")
    merged = timed.mapInPandas(_merged_within(to_micros(span)), _NOTIFICATION)
    return merged.select("id", "seq", F.timestamp_micros("opened_at").alias("opened_at"), F.timestamp_micros("last_at").alias("last_at"), "alerts", "alert_amount")


def notification_sink(carry: str, out: str, span: str = "24 hours"):
    """A receiver of each micro-batch's alerts that notifies every account at most once per ``span``.

    A notification is written in the batch that opens it, and again, with more
    alerts, in those that add to it. The latest ones are carried on until their
    span is over; a batch that runs again writes the same."""
    kept = snapshots.Snapshots(carry)

    def deliver(alerts: DataFrame, batch_id: int) -> None:
        found = grouped_alerts(alerts, kept.before(alerts.sparkSession, batch_id), span).persist()
        runner.changelog_sink(out)(found, batch_id)
        newest = found.agg(F.max(micros("last_at"))).scalar()
        kept.commit(found.filter(micros("opened_at") + F.lit(to_micros(span)) > newest), batch_id)
        found.unpersist()

    return deliver
