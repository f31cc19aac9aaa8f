"""The fraud rule on tables: a small amount directly followed by a large one.

Per account, in order of (time, seq), a row raises an alert when the directly
preceding row of the account has an amount below ``small``, the row itself
has an amount above ``large``, and the two are less than ``timeout`` apart.
Because the detector's state only depends on the preceding row, this is
exactly the sequential detector: a medium amount in between breaks the
pattern, a second small amount restarts the clock, and small-large-large
alerts once. Null and NaN amounts are neither small nor large, so they break a
pattern too. A gap of exactly the timeout does not alert.

Amounts are never filtered before the ordering step: the rows that are
neither small nor large are what break a pattern.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.timecols import MICROS, bucket, micros, shift, to_micros
from keyflow.operators.keyed import next_row, previous_row, running_aggregates
from keyflow.operators.ranges import around

SMALL = 1.00
LARGE = 500.00
TIMEOUT = "60 seconds"

ALERT_COLUMNS = ["id", "seq", "ts", "amount", "prev_amount"]


def is_small(amount: Column, small: float) -> Column:
    return amount.isNotNull() & ~F.isnan(amount) & (amount < F.lit(small))


def is_large(amount: Column, large: float) -> Column:
    # NaN compares above every number in Spark, so it is excluded explicitly.
    return amount.isNotNull() & ~F.isnan(amount) & (amount > F.lit(large))


def _alerting(small: float, large: float, timeout_us: int, time_col: str) -> Column:
    """Whether a row alerts, given its predecessor ``prev`` = (time, seq, amount)."""
    prev = F.col("prev")
    return (
        is_large(F.col("amount"), large)
        & prev.isNotNull()
        & is_small(prev["amount"], small)
        & ((micros(time_col) - micros(prev[time_col])) < F.lit(timeout_us))
    )


def _with_predecessor(tx: DataFrame, timeout_us: int, time_col: str, key: str, dedupe: bool, keep: Column | None, carry: Sequence[str] = ()) -> DataFrame:
    rows = tx.select("seq", key, time_col, "amount", *carry).filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    return previous_row(
        rows,
        key=key,
        time_col=time_col,
        order=["seq"],
        carry=["amount"],
        block_us=timeout_us,
        dedupe_on="seq" if dedupe else None,
        keep=keep,
    )


def alert_pairs(
    tx: DataFrame,
    small: float,
    large: float,
    timeout: str | int | float,
    time_col: str,
    key: str,
    dedupe: bool,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The alerting rows with their predecessor as struct ``prev`` = (time, seq, amount)."""
    timeout_us = to_micros(timeout)
    with_prev = _with_predecessor(tx, timeout_us, time_col, key, dedupe, is_large(F.col("amount"), large), carry)
    return with_prev.filter(_alerting(small, large, timeout_us, time_col))


def fraud_alerts(
    tx: DataFrame,
    small: float = SMALL,
    large: float = LARGE,
    timeout: str | int | float = TIMEOUT,
    time_col: str = "arrival_ts",
    key: str = "account_id",
    dedupe: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Alerts of the fraud rule over transactions ``(seq, key, time_col, amount)``.

    Rows with a null key or time are dropped; with ``dedupe`` re-delivered
    copies (same ``seq``) count once. One row per alerting transaction:
    ``id`` (the account), ``seq``, ``ts`` (its time), ``amount``,
    ``prev_amount``, and its further columns named in ``carry``.
    """
    return alert_pairs(tx, small, large, timeout, time_col, key, dedupe, carry).select(
        F.col(key).alias("id"),
        F.col("seq"),
        F.col(time_col).alias("ts"),
        F.col("amount"),
        F.col("prev")["amount"].alias("prev_amount"),
        *carry,
    )


def backtest(
    tx: DataFrame,
    smalls: Sequence[float],
    larges: Sequence[float],
    timeouts_s: Sequence[int],
    time_col: str = "arrival_ts",
    key: str = "account_id",
) -> DataFrame:
    """What the rule would have raised under every combination of settings.

    The rule's widest setting finds each pair of rows that any setting alerts
    on. A pair alerts from some small bound up, some large bound down and some
    timeout up, so pairs are first summed by account and these three bounds;
    only the sums are multiplied with the settings they count for. One row for
    each combination, also without alerts: ``small``, ``large``, ``timeout_s``,
    ``alerts``, ``accounts``, ``alert_amount``.
    """
    smalls, larges, timeouts_s = (sorted(set(bounds)) for bounds in (smalls, larges, timeouts_s))
    pairs = alert_pairs(tx, smalls[-1], larges[0], timeouts_s[-1], time_col, key, dedupe=True)
    gap = micros(time_col) - micros(F.col("prev")[time_col])

    def bounds(values: Sequence[float], kind: str) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")

    before = F.col("prev")["amount"]
    sums = pairs.groupBy(
        F.col(key).alias("account"),
        F.array_min(F.filter(bounds(smalls, "double"), lambda b: before < b)).alias("from_small"),
        F.array_max(F.filter(bounds(larges, "double"), lambda b: F.col("amount") > b)).alias("to_large"),
        F.array_min(F.filter(bounds(timeouts_s, "int"), lambda b: gap < b.cast("long") * 1_000_000)).alias("from_timeout"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    for name, values, kind, bound in (
        ("small", smalls, "double", lambda b: b >= F.col("from_small")),
        ("large", larges, "double", lambda b: b <= F.col("to_large")),
        ("timeout_s", timeouts_s, "int", lambda b: b >= F.col("from_timeout")),
    ):
        sums = sums.withColumn(name, F.explode(F.filter(bounds(values, kind), bound)))
    setting = ["small", "large", "timeout_s"]
    per_account = sums.groupBy(*setting, "account").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = per_account.groupBy(*setting).agg(F.sum("n").alias("alerts"), F.count(F.lit(1)).alias("accounts"), F.sum("total").alias("alert_amount"))
    grid = tx.sparkSession.createDataFrame(list(itertools.product(map(float, smalls), map(float, larges), timeouts_s)), "small double, large double, timeout_s int")
    return grid.join(found, setting, "left").na.fill(0, ["alerts", "accounts", "alert_amount"])


def alert_cases(
    tx: DataFrame,
    small: float = SMALL,
    large: float = LARGE,
    timeout: str | int | float = TIMEOUT,
    time_col: str = "arrival_ts",
    key: str = "account_id",
    reach: str = "1 hour",
) -> DataFrame:
    """Every alert with what its account did around it.

    ``id``, ``seq``, ``ts``, ``amount`` of the alert; ``rows_before`` and
    ``rows_after``: the account's rows at most ``reach`` older and newer;
    ``earlier_alerts``: its alerts before this one, however old;
    ``spent_after``: the sum of the positive amounts among the later rows, 0
    without any.
    """
    timeout_us = to_micros(timeout)
    amount = F.col("amount")
    flagged = _with_predecessor(tx, timeout_us, time_col, key, True, None).select(
        "seq",
        key,
        time_col,
        "amount",
        F.when(amount.isNotNull() & ~F.isnan(amount) & (amount > 0), amount).alias("spent"),
        F.coalesce(_alerting(small, large, timeout_us, time_col), F.lit(False)).alias("alerts"),
    )
    nearby = around(flagged, "alerts", key, time_col, "seq", "spent", reach).withColumnRenamed("sum_after", "spent_after")
    alerts = fraud_alerts(tx, small, large, timeout, time_col, key).select("id", "seq", "ts", "amount")
    numbered = running_aggregates(alerts, "id", ["ts", "seq"], bucket("ts", MICROS["day"]), count="earlier_alerts", inclusive=False)
    return numbered.join(nearby, "seq").select("id", "seq", "ts", "amount", "rows_before", "earlier_alerts", "rows_after", "spent_after")


def armed_accounts(
    tx: DataFrame,
    small: float = SMALL,
    timeout: str | int | float = TIMEOUT,
    time_col: str = "arrival_ts",
    key: str = "account_id",
    every: str = "1 hour",
) -> DataFrame:
    """Detector state at every whole ``every`` boundary ``h``.

    At ``h`` an account is armed when its last row with time < h (by time,
    seq) was small and its time plus the timeout is after ``h``. Snapshots
    run from the boundary after the smallest time to the boundary at or
    before the greatest. A row r is the last before h exactly when r.time < h
    <= next.time, so every armed snapshot comes from one small row and the
    boundaries in (r.time, min(r.time + timeout, next.time)]; no snapshot
    table is ever multiplied with the accounts.
    """
    timeout_us = to_micros(timeout)
    step_us = to_micros(every)
    rows = tx.select("seq", key, time_col, "amount").filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    # The last snapshot boundary, computed once as a scalar subquery.
    latest = F.max(micros(time_col))
    last_boundary = rows.select(latest - F.pmod(latest, F.lit(step_us))).scalar()
    with_next = next_row(
        rows,
        key=key,
        time_col=time_col,
        order=["seq"],
        carry=[],
        block_us=timeout_us,
        dedupe_on="seq",
        keep=is_small(F.col("amount"), small),
    )
    t = micros(time_col)
    nxt = F.col("next")
    bounded = with_next.withColumn("_last", last_boundary).withColumn(
        "_upper",
        F.least(
            t + F.lit(timeout_us) - F.lit(1),
            F.col("_last"),
            F.when(nxt.isNotNull(), micros(nxt[time_col])),
        ),
    ).withColumn("_first", t - F.pmod(t, F.lit(step_us)) + F.lit(step_us))
    hours = F.when(
        F.col("_first") <= F.col("_upper"), F.sequence(F.col("_first"), F.col("_upper"), F.lit(step_us).cast("long"))
    ).otherwise(F.array().cast("array<bigint>"))
    return bounded.select(
        F.explode(hours).alias("_h"), F.col(key).alias("id"), F.col("seq").alias("armed_seq"), F.col(time_col)
    ).select(
        F.timestamp_micros("_h").alias("at"),
        "id",
        "armed_seq",
        shift(time_col, timeout_us).alias("deadline"),
    )
