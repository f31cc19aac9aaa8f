"""Per-key tumbling-window aggregates with the early-firing variants.

The aggregate of a group (window, key) is: ``last_id`` = id of the row with
the greatest ``seq`` (the latest arrival, not the largest id), ``age_sum`` =
64-bit sum of non-null ages (null when all are null) and ``first_ts`` = the
earliest time. The key is ``id % modulus`` with the sign of id, as the JVM's
remainder gives it (-3 % 2 = -1), not the non-negative ``pmod``.

Groups are formed with partial aggregation before the shuffle, so the few
parity keys never funnel raw rows into one task. Windows are epoch-aligned
and half-open on the time column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import bucket_start, floor_div, micros, shift, to_micros
from keyflow.operators.keyed import running_aggregates

AGGREGATE_COLUMNS = ["window_start", "window_end", "key", "last_id", "age_sum", "first_ts"]


def parity_key(id_col: str | Column, modulus: int = 2) -> Column:
    """Remainder with the sign of the dividend (truncated division)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return (c % F.lit(modulus)).cast("int")


def usable(rows: DataFrame, key_col: str = "id", time_col: str = "ts") -> DataFrame:
    return rows.filter(F.col(key_col).isNotNull() & F.col(time_col).isNotNull())


def keyed_windows(rows: DataFrame, size_us: int, modulus: int = 2, time_col: str = "ts") -> DataFrame:
    """Usable rows with their ``window_start`` and parity ``key``, copies once.

    Copies share ``seq`` and every column; they are dropped with a shuffle on
    ``seq`` alone, which stays balanced however few keys there are.
    """
    return (
        usable(rows)
        .select("seq", "id", "age", time_col)
        .dropDuplicates(["seq"])
        .withColumn("window_start", bucket_start(time_col, size_us))
        .withColumn("key", parity_key("id", modulus))
    )


def window_aggregate(
    rows: DataFrame, window: str = "5 seconds", modulus: int = 2, time_col: str = "ts", with_rows: bool = False
) -> DataFrame:
    """One row per (window, key) with rows: the aggregate of the group."""
    size = to_micros(window)
    keyed = keyed_windows(rows, size, modulus, time_col)
    aggs = [
        F.max_by("id", "seq").alias("last_id"),
        F.sum(F.col("age").cast("long")).alias("age_sum"),
        F.min(time_col).alias("first_ts"),
    ]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    out = keyed.groupBy("window_start", "key").agg(*aggs)
    cols = [
        "window_start",
        shift("window_start", size).alias("window_end"),
        "key",
        "last_id",
        "age_sum",
        F.col("first_ts"),
    ]
    return out.select(*cols, *(["rows"] if with_rows else []))


def window_aggregate_per_row(
    rows: DataFrame, window: str = "5 seconds", modulus: int = 2, time_col: str = "ts", block_rows: int = 1_000_000
) -> DataFrame:
    """The aggregate reported after every row, in arrival (``seq``) order.

    Each row carries the running ``age_sum`` and ``first_ts`` of its group up
    to and including itself; ``last_id`` is its own id. Rows of a group are
    blocked by ranges of ``block_rows`` counters, so a crowded window is
    summed by several tasks.
    """
    size = to_micros(window)
    keyed = (
        usable(rows)
        .select("seq", "id", F.col("age").cast("long").alias("age"), time_col)
        .withColumn("window_start", bucket_start(time_col, size))
        .withColumn("key", parity_key("id", modulus))
    )
    out = running_aggregates(
        keyed,
        keys=["window_start", "key"],
        order=["seq"],
        block=floor_div(F.col("seq"), block_rows),
        sums={"age_sum": "age"},
        mins={"first_ts": time_col},
        dedupe_on="seq",
    )
    return out.select("seq", "window_start", "key", F.col("id").alias("last_id"), "age_sum", "first_ts")


def early_firings(
    rows: DataFrame, window: str = "5 seconds", step: str = "1 second", modulus: int = 2, time_col: str = "ts"
) -> DataFrame:
    """Cumulative aggregate at every tick ``start + k*step`` (k = 1..size/step)
    of each window, for ticks covering at least one row (rows with time < tick).

    Rows are first aggregated into step-sized panes; running totals over the
    panes of a group give the value at the pane's closing tick, which repeats
    until the next non-empty pane. No input row is ever multiplied.
    """
    size, step_us = to_micros(window), to_micros(step)
    if size % step_us:
        raise ValueError("the step must divide the window")
    ticks = size // step_us
    keyed = keyed_windows(rows, size, modulus, time_col)
    pane = floor_div(micros(time_col) - micros("window_start"), step_us)
    panes = keyed.groupBy("window_start", "key", pane.alias("pane")).agg(
        F.max_by("id", "seq").alias("pane_last_id"),
        F.max("seq").alias("pane_last_seq"),
        F.sum(F.col("age").cast("long")).alias("age_sum"),
        F.min(time_col).alias("first_ts"),
    )
    w = Window.partitionBy("window_start", "key").orderBy("pane")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = panes.select(
        "window_start",
        "key",
        "pane",
        F.coalesce(F.lead("pane").over(w), F.lit(ticks)).alias("next_pane"),
        F.max_by("pane_last_id", "pane_last_seq").over(upto).alias("last_id"),
        F.sum("age_sum").over(upto).alias("age_sum"),
        F.min("first_ts").over(upto).alias("first_ts"),
    )
    tick = F.explode(F.sequence(F.col("pane") + 1, F.col("next_pane"))).alias("k")
    return cumulative.select("*", tick).select(
        "window_start",
        shift("window_start", size).alias("window_end"),
        "key",
        shift("window_start", F.col("k") * F.lit(step_us)).alias("fired_at"),
        "last_id",
        "age_sum",
        "first_ts",
    )
