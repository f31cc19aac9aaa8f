"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.saved import saved


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with the smaller id as ``a``, without those of an id and itself."""
    a, b = pairs.columns
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()


def _merge(links: DataFrame, step: int) -> DataFrame:
    """(id, near): the first in rank of every id and its neighbours.

    Ids rank by themselves in the first step, so that copies of one document
    meet at once, and then by a hash that changes with the step: this leaves at
    most 3 of 4 ids on average, however the links run."""

    def ranked(name: str) -> Column:
        rank = F.xxhash64(name, F.lit(step)) if step else F.col(name)
        return F.struct(rank.alias("rank"), F.col(name).alias("id"))

    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = F.least(F.min(ranked("b")), ranked("a"))
    return ends.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("id"), F.col("first.id").alias("near"))


def _followed(near: DataFrame, further: DataFrame) -> DataFrame:
    """Replace the second column of ``near`` by what ``further`` has for it, if anything."""
    start, end = near.columns
    return near.join(further.toDF(end, "beyond"), end, "left").select(start, F.coalesce("beyond", end).alias(end))


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id that a row of ``links`` joins to another.

    ``component`` is the smallest id that can be reached. Every step merges ids
    with a neighbour and keeps only the links between the merged ones, so the
    steps shrink quickly and a star of any size takes one."""
    links, steps = saved(_ordered(links), "links"), []
    while not links.isEmpty():
        near = saved(_merge(links, len(steps)), "merged")
        # A star's links all become one here, before its centre is looked up.
        links = links.join(near.toDF("b", "to"), "b").select("a", "to").distinct()
        links = saved(_ordered(links.join(near.toDF("a", "from"), "a").select("from", "to")), "links")
        steps.append(near)
    if not steps:
        return links.toDF("id", "component")
    first, *later = steps
    if later:
        roots = later.pop()
        while later:
            roots = _followed(later.pop(), roots)
        roots = saved(roots, "roots")
        lowest = roots.groupBy("near").agg(F.min("id").alias("low"))
        first = saved(_followed(first, roots.join(lowest, "near").select("id", "low")), "components")
    return first.toDF("id", "component")
