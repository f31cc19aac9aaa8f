"""Folding new results into stored tables, safely under replays and reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.words import line_tokens, word_counts
from keyflow.sinks import files as file_sink


def merge_alerts(table: str, alerts: DataFrame) -> DataFrame:
    """Merge fraud alerts into the stored alert table keyed by ``seq``:
    alerts already stored keep their row, new ones are added, so replaying
    or re-running a detection never duplicates an alert."""
    return file_sink.merge_new_keys(table, alerts.select("id", "seq", "ts", "amount", "prev_amount"), ["seq"])


def lines_batch_id(lines: DataFrame) -> str:
    """An identifier of a batch of lines, made from its contents in any order."""
    sums = [F.sum(F.xxhash64(F.lit(k), "seq", "value").cast("decimal(38,0)")) for k in range(2)]
    first, second, n = lines.agg(*sums, F.count(F.lit(1))).first()
    return f"lines:{first}:{second}:{n}"


def merge_word_counts(table: str, lines: DataFrame) -> DataFrame:
    """Add the word counts of a batch of lines to the stored totals. The
    batch is recorded with the totals in one version, so merging the same
    lines again leaves the table unchanged."""
    counts = word_counts(line_tokens(lines)).select("word", F.col("count").cast("long").alias("count"))
    return file_sink.add_counts(table, counts, "word", "count", lines_batch_id(lines))
