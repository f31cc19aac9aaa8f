"""Counts and sums over the time before and after single rows of a key.

A range is put together from parts that never overlap, so nothing is
subtracted and sums keep their precision: what the row's own short block of
time holds beside it, whole blocks further on, and the near part of the last
block, where a probe row marks how far the range reaches. Work is divided by
key and block, so a busy key is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyflow.functions.timecols import bucket, micros, to_micros


def around(
    rows: DataFrame,
    marked: str,
    key: str,
    time_col: str,
    seq: str,
    value: str,
    reach: str = "1 hour",
    block: str = "1 minute",
) -> DataFrame:
    """For each row whose boolean ``marked`` is true, what its key did around it.

    Rows are ordered by (``time_col``, ``seq``), which must be unique and not null.
    Returns ``seq``, ``rows_before`` and ``rows_after`` (the key's rows at most
    ``reach`` older or newer, limits included, the row itself excluded) and
    ``sum_after``: the sum of ``value`` over the later ones, 0 without any. ``reach``
    must be a multiple of ``block``, and at least twice as long.
    """
    size, steps = to_micros(block), to_micros(reach) // to_micros(block)
    if to_micros(reach) != size * steps or steps < 2:
        raise ValueError(f"{reach!r} is not a multiple of {block!r}, two or more times as long")
    plain = rows.select(
        F.col(key).alias("key"),
        bucket(time_col, size).alias("block"),
        micros(time_col).alias("at"),
        F.lit(0).alias("side"),
        F.col(seq).alias("seq"),
        F.lit(1).alias("one"),
        F.coalesce(F.col(value), F.lit(0.0)).alias("value"),
        F.coalesce(F.col(marked), F.lit(False)).alias("marked"),
    )
    # A probe sorts outside the rows of its own time: those still belong to the range.
    reached = F.explode(F.array(F.lit(-1), F.lit(1)))
    probes = (
        plain.filter("marked")
        .withColumn("side", reached)
        .withColumn("block", F.col("block") + F.col("side") * steps)
        .withColumn("at", F.col("at") + F.col("side") * F.lit(size * steps))
        .withColumn("one", F.lit(0))
        .withColumn("value", F.lit(0.0))
    )
    order = ["at", "side", "seq"]
    upto = Window.partitionBy("key", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("key", "block").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beside = (
        plain.unionByName(probes)
        .withColumn("older", F.sum("one").over(upto) - F.col("one"))
        .withColumn("sum_upto", F.sum("value").over(upto))
        .withColumn("newer", F.sum("one").over(after) - F.col("one"))
        # The row's own value sorts first among those from it on.
        .withColumn("sum_newer", F.coalesce(F.sum("value").over(after.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .filter("marked")
    )
    near = beside.select(
        "seq",
        F.when(F.col("side") <= 0, F.when(F.col("side") == 0, F.col("older")).otherwise(F.col("newer"))).otherwise(0).alias("rows_before"),
        F.when(F.col("side") >= 0, F.when(F.col("side") == 0, F.col("newer")).otherwise(F.col("older"))).otherwise(0).alias("rows_after"),
        F.when(F.col("side") == 0, F.col("sum_newer")).when(F.col("side") == 1, F.col("sum_upto")).otherwise(0.0).alias("sum_after"),
    )
    # Whole blocks between the two ends, from one row per key and block.
    line = Window.partitionBy("key").orderBy("block")
    blocks = plain.groupBy("key", "block").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.max("marked").alias("needed"))
    whole = blocks.select(
        "key",
        "block",
        "needed",
        F.sum("n").over(line.rangeBetween(1 - steps, -1)).alias("rows_before"),
        F.sum("n").over(line.rangeBetween(1, steps - 1)).alias("rows_after"),
        F.sum("total").over(line.rangeBetween(1, steps - 1)).alias("sum_after"),
    ).filter("needed")
    far = plain.filter("marked").select("key", "block", "seq").join(whole, ["key", "block"]).select("seq", "rows_before", "rows_after", "sum_after")
    return near.unionByName(far).groupBy("seq").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after", "sum_after")]
    )


def _summary(over: WindowSpec, n: Column, total: Column, filled: Column, most: Column) -> Column:
    sums = [F.coalesce(F.sum(c).over(over), F.lit(0)).alias(name) for c, name in ((n, "n"), (total, "total"), (filled, "filled"))]
    return F.struct(*sums, F.max(most).over(over).alias("most"))


def before(rows: DataFrame, key: str, time_col: str, seq: str, value: str, reaches: Mapping[str, str], block: str) -> DataFrame:
    """For every row, what its key did in several spans of time before it.

    Rows are ordered by (``time_col``, ``seq``); ``seq`` must be unique, and neither
    null. Returns ``seq``, ``since`` (microseconds since the key's row before, null
    for its first) and a struct for each name in ``reaches``: the number ``n`` of
    earlier rows at most so much older, limit included, and ``total``, ``filled``
    and ``most``: sum, number and greatest of their values that aren't null. Every
    reach must be a multiple of ``block``.
    """
    size = to_micros(block)
    steps = {name: to_micros(reach) // size for name, reach in reaches.items()}
    if any(n < 1 or to_micros(reaches[name]) != n * size for name, n in steps.items()):
        raise ValueError(f"every reach must be a multiple of {block!r}")
    plain = rows.select(
        F.col(key).alias("key"),
        bucket(time_col, size).alias("block"),
        micros(time_col).alias("at"),
        F.col(seq).alias("seq"),
        F.col(value).alias("value"),
        F.lit(None).cast("string").alias("reach"),
    )
    # A probe marks how far a reach goes into its last block.
    far = F.explode(F.array(*(F.struct(F.lit(name).alias("reach"), F.lit(n).cast("long").alias("steps")) for name, n in steps.items())))
    probes = plain.drop("reach").withColumn("far", far).select(
        "key",
        (F.col("block") - F.col("far.steps")).alias("block"),
        (F.col("at") - F.col("far.steps") * size).alias("at"),
        "seq",
        F.lit(None).cast(plain.schema["value"].dataType).alias("value"),
        "far.reach",
    )
    real, in_block = F.col("reach").isNull(), Window.partitionBy("key", "block")
    older = in_block.orderBy("at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    newer = in_block.orderBy(F.desc("at"), F.asc_nulls_first("reach")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = (real.cast("long"), F.col("value"), F.col("value").isNotNull().cast("long"), F.col("value"))
    near = plain.unionByName(probes).select(
        "*", _summary(older, *each).alias("own"), _summary(newer, *each).alias("edge"), F.max(F.when(real, F.col("at"))).over(older).alias("last")
    )
    # Whole blocks between the two ends, from one row per key and block.
    line = Window.partitionBy("key").orderBy("block")
    blocks = plain.groupBy("key", "block").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.count("value").alias("filled"), F.max("value").alias("most"), F.max("at").alias("end")
    )
    sums = [F.col(c) for c in ("n", "total", "filled", "most")]
    between = [_summary(line.rangeBetween(1 - n, -1), *sums).alias(f"whole_{name}") for name, n in steps.items() if n > 1]
    whole = blocks.select("key", "block", F.lag("end").over(line).alias("previous"), *between)

    def put_together(name: str) -> Column:
        parts = [F.when(real, F.col("own")), F.when(F.col("reach") == name, F.col("edge"))]
        if steps[name] > 1:
            parts.append(F.when(real, F.col(f"whole_{name}")))
        added = [sum((F.coalesce(F.sum(part[c]), F.lit(0)) for part in parts), F.lit(0)).alias(c) for c in ("n", "total", "filled")]
        most = [F.max(part["most"]) for part in parts]
        return F.struct(*added, F.greatest(*most).alias("most")).alias(name)

    since = F.max(F.when(real, F.col("at") - F.coalesce("last", "previous"))).alias("since")
    return near.join(whole, ["key", "block"], "left").groupBy("seq").agg(since, *(put_together(name) for name in steps))
