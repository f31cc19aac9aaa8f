"""Exact quantiles per key, always values that occur, without sorting a key as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import floor_div


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int], slot: int = 1_000_000) -> DataFrame:
    """Per key the smallest value that at least so many percent of its values do not exceed.

    ``value`` is a whole number. Equal values are counted before any shuffle.
    The values are then cut into slots of width ``slot``; the sizes of a key's
    slots tell in which one each quantile lies, and at which rank, so only the
    values of those slots are sorted: at most ``slot`` different ones at once,
    however many rows a key has.

    Returns the keys, ``n`` (the number of values), ``greatest``, and a column for
    each name in ``percents``. Rows with a null value are left out; keys may be null.
    """
    keys = list(keys)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_slot", floor_div(F.col("_value"), slot))
    in_order = Window.partitionBy(*keys).orderBy("_slot")
    slots = (
        counts.groupBy(*keys, "_slot")
        .agg(F.sum("_n").alias("_size"), F.max("_value").alias("_greatest"))
        .withColumn("_upto", F.sum("_size").over(in_order))
        .withColumn("n", F.sum("_size").over(Window.partitionBy(*keys)))
        .withColumn("greatest", F.max("_greatest").over(Window.partitionBy(*keys)))
    )
    # The rank of a quantile is the number of values that must not exceed it.
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), floor_div(F.col("n") * F.lit(p) + F.lit(99), 100).alias("rank")) for name, p in percents.items()])
    wanted = (
        slots.select(*keys, "_slot", "n", "greatest", "_upto", "_size", F.inline(ranks))
        .filter((F.col("rank") <= F.col("_upto")) & (F.col("rank") > F.col("_upto") - F.col("_size")))
        .withColumn("rank", F.col("rank") - F.col("_upto") + F.col("_size"))
        .groupBy(*keys, "_slot", "n", "greatest")
        .agg(F.collect_list(F.struct("name", "rank")).alias("_wanted"))
    )
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys] + [F.col("c._slot") == F.col("w._slot")]
    condition = same[0]
    for part in same[1:]:
        condition &= part
    near = counts.alias("c").join(wanted.alias("w"), condition).select(*[F.col(f"c.{k}") for k in keys], "c._slot", "_value", "_n", "n", "greatest", "_wanted")
    ranked = near.withColumn("_rank", F.sum("_n").over(Window.partitionBy(*keys, "_slot").orderBy("_value")))

    def reached(name: str):
        rank = F.get(F.filter("_wanted", lambda w: w["name"] == name), F.lit(0))["rank"]
        return F.min(F.when(F.col("_rank") >= rank, F.col("_value"))).alias(name)

    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), F.max("greatest").alias("greatest"), *[reached(name) for name in percents])
