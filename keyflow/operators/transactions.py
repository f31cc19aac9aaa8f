"""Validation, copy removal and per-account summaries of transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import bucket, bucket_start, epoch_millis, micros, shift, to_micros
from keyflow.operators.keyed import running_aggregates
from keyflow.operators.ranges import before

# Validation reasons, in the order they are checked.
REASONS = ["null_account", "null_time", "null_amount", "nan_amount"]


def first_failure(account: str = "account_id", ts: str = "ts", amount: str = "amount") -> Column:
    """The first failing check of a transaction, or null when it is valid."""
    a = F.col(amount)
    return (
        F.when(F.col(account).isNull(), F.lit("null_account"))
        .when(F.col(ts).isNull(), F.lit("null_time"))
        .when(a.isNull(), F.lit("null_amount"))
        .when(F.isnan(a), F.lit("nan_amount"))
    )


def with_reason(tx: DataFrame) -> DataFrame:
    """Transactions once per ``seq`` with column ``reason`` (null when valid).

    Copies share every column, so one shuffle on ``seq`` removes them and
    splits valid from invalid rows in the same pass.
    """
    return tx.dropDuplicates(["seq"]).withColumn("reason", first_failure())


def valid(tx: DataFrame) -> DataFrame:
    return with_reason(tx).filter(F.col("reason").isNull()).drop("reason")


def quarantine(tx: DataFrame) -> DataFrame:
    return with_reason(tx).filter(F.col("reason").isNotNull())


def window_totals(tx: DataFrame, window: str = "1 minute") -> DataFrame:
    """Per account and tumbling window of event time: rows, valid amounts,
    their sum (null when none) and maximum. Copies once."""
    size = to_micros(window)
    rows = tx.filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull()).select(
        "seq", "account_id", "ts", "amount"
    )
    # Copies agree on every column: a distinct collapses them map-side
    # before its shuffle, and the totals then combine partially as well.
    deduped = rows.distinct().withColumn("window_start", bucket_start("ts", size))
    a = F.col("amount")
    ok = a.isNotNull() & ~F.isnan(a)
    return deduped.groupBy("account_id", "window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).cast("long").alias("valid"),
        F.sum(F.when(ok, a)).alias("amount_sum"),
        F.max(F.when(ok, a)).alias("amount_max"),
    ).select("account_id", "window_start", shift("window_start", size).alias("window_end"), "rows", "valid", "amount_sum", "amount_max")


def running_totals(tx: DataFrame, block: str = "1 minute") -> DataFrame:
    """Per account in (ts, seq) order: running count and running sum of amounts.

    Accounts are cut into event-time blocks, so a hot account is summed by
    many tasks; each block adds its account's earlier blocks' totals.
    """
    rows = tx.filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull()).select(
        "seq", "account_id", "ts", "amount"
    )
    out = running_aggregates(
        rows,
        keys=["account_id"],
        order=["ts", "seq"],
        block=bucket("ts", to_micros(block)),
        count="running_count",
        sums={"running_amount": "amount"},
        dedupe_on="seq",
    )
    return out.select("account_id", "seq", "ts", "running_count", "running_amount")


def delivery_report(tx: DataFrame, lateness: str = "60 seconds") -> DataFrame:
    """Per UTC hour of arrival with rows: how the stream delivered.

    ``delivered`` rows, ``copies`` among them, ``invalid`` and ``late`` transactions (more
    than ``lateness`` after they happened), the longest delay ``max_delay_us``, and
    ``silent_hours``: whole hours without rows since the previous listed one, null
    for the first. Copies agree on every column, so they are counted by grouping
    on all of them; one shuffle serves the plain and the distinct counts.
    """
    hour = to_micros("1 hour")
    once = tx.select("seq", "account_id", "ts", "arrival_ts", "amount").groupBy("seq", "account_id", "ts", "arrival_ts", "amount").agg(F.count(F.lit(1)).alias("times"))
    delay = micros("arrival_ts") - micros("ts")
    hours = once.groupBy(bucket("arrival_ts", hour).alias("_hour")).agg(
        F.sum("times").alias("delivered"),
        F.sum(F.col("times") - 1).alias("copies"),
        F.count_if(first_failure().isNotNull()).cast("long").alias("invalid"),
        F.count_if(delay > to_micros(lateness)).cast("long").alias("late"),
        F.max(delay).alias("max_delay_us"),
    )
    # One row per hour is left: few enough to put in order in one task.
    before = F.lag("_hour").over(Window.orderBy("_hour"))
    return hours.select(
        F.timestamp_micros(F.col("_hour") * hour).alias("hour"),
        "delivered",
        "copies",
        "invalid",
        "late",
        "max_delay_us",
        (F.col("_hour") - before - 1).alias("silent_hours"),
    )


def epoch_millis_roundtrip(tx: DataFrame) -> DataFrame:
    """Times as whole epoch milliseconds (floored) and back to a timestamp."""
    ms = epoch_millis("ts")
    return tx.select("seq", "account_id", ms.alias("ts_ms"), F.timestamp_millis(ms).alias("ts_back"), "amount")


def arrival_delay_quantiles(tx: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000) -> DataFrame:
    """Quantiles of arrival delay (arrival minus event time, in milliseconds).

    ``percentile_approx`` keeps a bounded summary per task whose rank error is
    at most 1/accuracy, merged across tasks; copies are removed first because
    they would bias the ranks.
    """
    delays = (
        tx.filter(F.col("ts").isNotNull())
        .select("seq", "ts", "arrival_ts")
        .dropDuplicates(["seq"])
        .select(((micros("arrival_ts") - micros("ts")) / F.lit(1000.0)).alias("delay_ms"))
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = delays.agg(F.percentile_approx("delay_ms", qs, accuracy).alias("values"))
    return summary.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("delay_ms"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.delay_ms").alias("delay_ms"))


def hourly_active_accounts(tx: DataFrame, window: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per tumbling event-time
    window; a copy cannot change a distinct count, so none are removed."""
    size = to_micros(window)
    rows = tx.filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
    return (
        rows.groupBy(bucket_start("ts", size).alias("window_start"))
        .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_estimate"))
        .select("window_start", shift("window_start", size).alias("window_end"), "accounts_estimate")
    )


def positional_rows(tx: DataFrame) -> DataFrame:
    """The detector's batch input format: account, time, amount, in that order."""
    return tx.select("account_id", "ts", "amount")


def small_ones(tx: DataFrame, small: float = 1.0) -> DataFrame:
    a = F.col("amount")
    return tx.filter(a.isNotNull() & ~F.isnan(a) & (a < F.lit(small)))


def large_ones(tx: DataFrame, large: float = 500.0) -> DataFrame:
    a = F.col("amount")
    return tx.filter(a.isNotNull() & ~F.isnan(a) & (a > F.lit(large)))


def account_features(tx: DataFrame) -> DataFrame:
    """Every transaction with its account's pace and spending before it arrived.

    Copies count once, and rows without an account are left out. Only positive
    amounts are spending. Short spans are put together from minutes, long ones
    from quarters of an hour."""
    rows = tx.filter("account_id IS NOT NULL").select("account_id", "seq", "amount", "arrival_ts").distinct()
    spent = rows.withColumn("spent", F.when((F.col("amount") > 0) & ~F.isnan("amount"), F.col("amount")))
    short = before(spent, "account_id", "arrival_ts", "seq", "spent", {"minute": "1 minute", "hour": "1 hour"}, "1 minute")
    long = before(spent, "account_id", "arrival_ts", "seq", "spent", {"day": "1 day", "week": "7 days"}, "15 minutes")
    return rows.join(short, "seq").join(long.drop("since"), "seq").select(
        "account_id",
        "seq",
        "amount",
        F.col("since").alias("since_previous_us"),
        F.col("minute.n").alias("rows_1m"),
        F.col("hour.n").alias("rows_1h"),
        F.col("day.n").alias("rows_1d"),
        F.col("day.total").alias("spent_1d"),
        F.when(F.col("week.filled") > 0, F.col("week.total") / F.col("week.filled")).alias("mean_7d"),
        F.col("week.most").alias("max_7d"),
    )
