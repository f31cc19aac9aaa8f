"""Batch jobs over the card transaction table: validation, summaries, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.timecols import bucket, to_micros
from keyflow.operators import transactions as T
from keyflow.operators.lateness import late_rows
from keyflow.sources.tables import transactions


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Invalid transactions once each, with the first failing check."""
    return T.quarantine(transactions(spark, root))


def minute_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per account and one-minute event-time window: rows, valid amounts, sum, max."""
    return T.window_totals(transactions(spark, root), "1 minute")


def account_running(spark: SparkSession, root: str) -> DataFrame:
    """Per account, running count and sum after each transaction in event-time order."""
    return T.running_totals(transactions(spark, root))


def epoch_millis(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its time as epoch milliseconds and back."""
    return T.epoch_millis_roundtrip(transactions(spark, root))


def delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th, 99th and 99.9th percentile of arrival delay in ms."""
    return T.arrival_delay_quantiles(transactions(spark, root))


def active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per hour of event time."""
    return T.hourly_active_accounts(transactions(spark, root))


def row_scan(spark: SparkSession, root: str) -> DataFrame:
    """Positional rows (account, time, amount) of every transaction, as read."""
    return T.positional_rows(transactions(spark, root))


def small_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that arm the detector: amount below 1.00."""
    return T.small_ones(transactions(spark, root), 1.0)


def large_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that can alert: amount above 500.00."""
    return T.large_ones(transactions(spark, root), 500.0)


def late_arrivals(spark: SparkSession, root: str, lateness: str = "1 hour") -> DataFrame:
    """Transactions an event-time stream with this allowance would drop."""
    rows = transactions(spark, root).filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
    late = late_rows(
        rows.select("seq", "account_id", "ts", "arrival_ts"),
        time_col="ts",
        order=["arrival_ts", "seq"],
        block=bucket("arrival_ts", to_micros("1 minute")),
        lateness=lateness,
    )
    return late.select("seq", "account_id", "ts", "arrival_ts", "behind")


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly health of the transaction stream: volume, copies, invalid and late rows, silence."""
    return T.delivery_report(transactions(spark, root), "60 seconds")


def account_features(spark: SparkSession, root: str) -> DataFrame:
    """What every transaction's account had done before it arrived, as input for a fraud model."""
    return T.account_features(transactions(spark, root))
