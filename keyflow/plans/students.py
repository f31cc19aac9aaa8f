"""Batch jobs over the two student streams: window aggregates and window joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.render import aggregate_line
from keyflow.functions.timecols import floor_div
from keyflow.operators import joins as J
from keyflow.operators import windows as W
from keyflow.operators.lateness import late_rows
from keyflow.operators.registry import audit, name_history
from keyflow.sources.tables import registry, students


def parity_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per id parity and 5-second window of the left stream: latest id, age total, first time."""
    return W.window_aggregate(students(spark, root, "a"), "5 seconds")


def parity_windows_per_row(spark: SparkSession, root: str) -> DataFrame:
    """The parity window aggregate after every row of the left stream."""
    return W.window_aggregate_per_row(students(spark, root, "a"), "5 seconds")


def parity_window_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The parity window aggregate at every second of each 5-second window."""
    return W.early_firings(students(spark, root, "a"), "5 seconds", "1 second")


def parity_days(spark: SparkSession, root: str) -> DataFrame:
    """The parity aggregate per UTC day, with the number of rows."""
    return W.window_aggregate(students(spark, root, "a"), "1 day", with_rows=True)


def rendered_parity_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each parity window aggregate as its printed record line."""
    agg = parity_windows(spark, root)
    return agg.select("window_start", "key", aggregate_line("last_id", "key", "age_sum", "first_ts").alias("line"))


def joined(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of left and right students with equal id in the same 5-second window."""
    return J.window_join(students(spark, root, "a"), students(spark, root, "b"), "5 seconds")


def joined_per_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The window join re-emitted at every arrival of the pair's id and window."""
    return J.window_join_per_arrival(students(spark, root, "a"), students(spark, root, "b"), "5 seconds")


def join_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Left rows, right rows and pairs per id and 5-second window."""
    return J.window_sizes(students(spark, root, "a"), students(spark, root, "b"), "5 seconds")


def unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Rows of either stream that found no partner in their 5-second window,
    with the partners waiting in the neighbouring windows."""
    return J.unmatched_rows(students(spark, root, "a"), students(spark, root, "b"), "5 seconds")


def late_rows_both(spark: SparkSession, root: str, lateness: str = "10 seconds") -> DataFrame:
    """Rows of both streams that a stream with this allowance would drop."""

    def side(name: str) -> DataFrame:
        rows = students(spark, root, name).filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
        return rows.select(F.lit(name).alias("side"), "seq", "id", "ts")

    both = side("a").unionByName(side("b"))
    late = late_rows(both, time_col="ts", order=["seq"], block=floor_div(F.col("seq"), 1_000_000), lateness=lateness)
    return late.select("side", "seq", "id", "ts", "behind")


def registry_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ids missing from the registry or the left stream, and records that differ."""
    return audit(students(spark, root, "a"), registry(spark, root))


def names_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Every student's names with the period in which each was valid."""
    return name_history(students(spark, root, "a"))
