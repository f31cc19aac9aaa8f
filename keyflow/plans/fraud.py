"""Fraud detection jobs over the card transaction table.

Each job reads a folder of tables (``root``) and returns a DataFrame. The
defaults are the detector's constants: small below 1.00, large above 500.00,
60 seconds timeout, arrival time as the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.timecols import micros, utc_day
from keyflow.operators.fraud import LARGE, SMALL, TIMEOUT, alert_cases, armed_accounts, backtest, fraud_alerts
from keyflow.operators.quantiles import exact_quantiles
from keyflow.sources.tables import events_as_transactions, transactions


def alerts_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the rule with arrival time as the clock, as the live job sees them."""
    return fraud_alerts(transactions(spark, root), SMALL, LARGE, TIMEOUT, time_col="arrival_ts")


def alerts_by_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the rule on the time the transaction happened: replays and
    late deliveries give the same alerts."""
    return fraud_alerts(transactions(spark, root), SMALL, LARGE, TIMEOUT, time_col="ts")


def event_log_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The rule over the shared event log read as transactions, with bounds
    wide enough to alert on it: small below 10, large above 100, one day.
    Rows sharing an event id are kept as they are."""
    tx = events_as_transactions(spark, root)
    return fraud_alerts(tx, small=10.0, large=100.0, timeout="1 day", time_col="ts", dedupe=False)


def alerts_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Per alerting account: number of alerts, first and last alert time and
    the sum of the alerting amounts."""
    return (
        alerts_by_arrival(spark, root)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("amount").alias("alert_amount"),
        )
    )


def alerts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day with alerts: the number of alerts and of distinct accounts."""
    return (
        alerts_by_arrival(spark, root)
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("id").alias("accounts"))
    )


def armed_each_hour(spark: SparkSession, root: str) -> DataFrame:
    """Accounts armed by a small amount at each whole hour, with the deadline."""
    return armed_accounts(transactions(spark, root), SMALL, TIMEOUT, time_col="arrival_ts")


def every_transaction_as_alert(spark: SparkSession, root: str) -> DataFrame:
    """The unfiltered detector: every transaction projected to an alert
    record of its account, copies once."""
    from keyflow.functions.render import alert_line

    tx = transactions(spark, root).select("seq", "account_id").filter(F.col("account_id").isNotNull())
    return tx.dropDuplicates(["seq"]).select(
        F.col("account_id").alias("id"), "seq", alert_line("account_id").alias("line")
    )


def clock_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Transactions on which the rule by arrival time and the rule by event
    time disagree: one row per seq that alerts under exactly one clock, with
    the preceding amount each clock saw (null when that clock found no
    alert). Late deliveries reorder an account's rows, which is what makes
    the two clocks differ."""
    tx = transactions(spark, root)
    by_arrival = fraud_alerts(tx, SMALL, LARGE, TIMEOUT, time_col="arrival_ts").select(
        "seq", "id", F.col("prev_amount").alias("arrival_prev_amount")
    )
    by_event = fraud_alerts(tx, SMALL, LARGE, TIMEOUT, time_col="ts").select(
        "seq", F.col("id").alias("_id"), F.col("prev_amount").alias("event_prev_amount")
    )
    both = by_arrival.join(by_event, "seq", "full_outer")
    return both.filter(F.col("id").isNull() | F.col("_id").isNull()).select(
        "seq",
        F.coalesce("id", "_id").alias("id"),
        F.col("id").isNotNull().alias("by_arrival"),
        F.col("_id").isNotNull().alias("by_event_time"),
        "arrival_prev_amount",
        "event_prev_amount",
    )


def case_files(spark: SparkSession, root: str) -> DataFrame:
    """Every alert with the account's activity in the hour before it, and what
    blocking the card for an hour would have saved."""
    return alert_cases(transactions(spark, root), SMALL, LARGE, TIMEOUT, reach="1 hour")


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What 27 settings of the rule would have raised, to choose its bounds."""
    return backtest(transactions(spark, root), smalls=[0.5, 1.0, 5.0], larges=[200.0, 500.0, 1000.0], timeouts_s=[30, 60, 300])


def alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the alert, how long after the transaction happened it was
    raised: exact quantiles in microseconds. Alerts of transactions without a
    time are left out."""
    tx = transactions(spark, root).withColumn("happened", F.col("ts"))
    waits = fraud_alerts(tx, SMALL, LARGE, TIMEOUT, carry=["happened"]).select(
        utc_day("ts").alias("day"), (micros("ts") - micros("happened")).alias("wait")
    )
    found = exact_quantiles(waits, ["day"], "wait", {"p50_us": 50, "p90_us": 90, "p99_us": 99})
    return found.select("day", F.col("n").alias("alerts"), "p50_us", "p90_us", "p99_us", F.col("greatest").alias("max_us"))
