"""Declared schemas and batch readers for the keyed event tables.

Tables are read with a declared schema, never inferred, so a file with a
drifting type fails at the scan instead of deep inside a job. Each reader
takes the folder that holds ``<name>.parquet`` files; column pruning and
filter pushdown reach the parquet scan because every job selects and filters
declaratively on top of these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One row per delivered card transaction.
TRANSACTIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# One row per line read from a text stream.
TEXT_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# One row per student record of either stream.
STUDENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Current rows of the relational student table.
REGISTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

# Generic event log; its time column is a wall-clock timestamp without zone.
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Free text documents, one or many lines each.
DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS = {
    "card_transactions": TRANSACTIONS,
    "text_lines": TEXT_LINES,
    "students_a": STUDENTS,
    "students_b": STUDENTS,
    "student_registry": REGISTRY,
    "events": EVENTS,
    "documents": DOCUMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_transactions")


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def students(spark: SparkSession, root: str, side: str) -> DataFrame:
    """The left (``a``) or right (``b``) student stream as a table."""
    return read_table(spark, root, f"students_{side}")


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "student_registry")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def events_as_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The shared event log seen as transactions.

    ``user_id`` is the account, ``value`` the amount and ``event_id`` the
    arrival counter. The zone-less ``ts`` is read as UTC without consulting
    the session zone: its distance from the epoch becomes the instant.
    """
    ev = read_table(spark, root, "events")
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("ts")))
    return ev.select(
        F.col("event_id").alias("seq"),
        F.col("user_id").alias("account_id"),
        instant.alias("ts"),
        F.col("value").alias("amount"),
    )
