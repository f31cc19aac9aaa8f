"""Rows an event-time stream would drop as late.

A stream with a lateness allowance keeps a watermark: the greatest event time
seen so far minus the allowance. A row whose time is already below the
greatest event time of all rows that arrived before it, minus the allowance,
is late. On a table this is an exclusive running maximum in arrival order.
A single global ordering would put the whole table into one task, so arrival
order is cut into blocks: each block computes its local running maximum in
parallel and takes the maximum of all earlier blocks from a small per-block
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.timecols import micros, to_micros
from keyflow.operators.keyed import running_aggregates


def late_rows(
    rows: DataFrame,
    time_col: str,
    order: Sequence[str],
    block: Column,
    lateness: str | int | float,
    dedupe_on: str | None = "seq",
) -> DataFrame:
    """Rows whose ``time_col`` lies more than ``lateness`` behind the greatest
    time among the rows before them in ``order``; adds ``behind`` = that
    greatest time minus the row's time, in microseconds. ``block`` must grow
    with ``order``."""
    allowance = to_micros(lateness)
    keyed = rows.withColumn("_t", micros(time_col))
    with_max = running_aggregates(
        keyed,
        keys=[],
        order=list(order),
        block=block,
        maxes={"_seen": "_t"},
        dedupe_on=dedupe_on,
        inclusive=False,
    )
    late = with_max.filter(F.col("_seen").isNotNull() & (F.col("_t") < F.col("_seen") - F.lit(allowance)))
    return late.withColumn("behind", F.col("_seen") - F.col("_t")).drop("_t", "_seen")
