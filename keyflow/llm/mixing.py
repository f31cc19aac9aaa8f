"""Mixing sources to target weights by repeating documents at random."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.saved import lookup, saved

# The highest mean of a single Poisson draw.
HIGHEST_RATE = 500


def tempered_weights(docs: DataFrame, power: float = 0.5, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """A weight for each source: its number of characters to the given power.

    A power of 1 keeps the shares as they are, 0 makes all sources equal."""
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)))
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(size, F.lit(power)).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Repeat and leave out documents so that sources get their target shares, and shuffle.

    ``weights`` has (source, weight), one row for each source; the result has
    about ``size`` times the characters of ``docs``, in proportion to the
    weights. A source's repetition rate follows from its share now, and each
    document is repeated by a Poisson number with that mean: the inverse of the
    distribution at a hash of seed, id and text, or for high rates the sum of several. So the same rows come out each
    time, whatever the partitions. A null source is a source of its own; one
    without a weight, or with one of 0 or less, is left out. Texts that are
    null or empty follow their source's rate.

    All columns are kept; ``repeat`` (with underscores added if that name is
    taken) counts the copies of a document from 1. Rows are dealt to partitions
    by a hash and sorted by another, which gives one random order of all."""
    name = "repeat"
    while name in docs.columns:
        name += "_"
    source = F.col(f"`{source_col}`")
    amounts = docs.groupBy(source.alias("source")).agg(F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("now"))
    given = weights.select(F.col("source").alias("given"), "weight").where("weight > 0")
    amounts = saved(amounts.join(given, F.col("source").eqNullSafe(F.col("given")), "left"), "amounts")
    total = amounts.agg(F.sum("weight").alias("weight"), F.sum("now").alias("now")).first()
    share = F.col("weight") * F.lit(size * (total["now"] or 0) / (total["weight"] or 1))
    rates = amounts.where("weight is not null").select("source", F.when(F.col("now") > 0, share / F.col("now")).otherwise(F.lit(float(size))).alias("rate"))

    # A high rate is the sum of draws with lower ones, so that no source needs many steps.
    rates = rates.withColumn("draws", F.greatest(F.ceil(F.col("rate") / HIGHEST_RATE), F.lit(1))).withColumn("rate", F.col("rate") / F.col("draws"))
    # The distribution's steps, in logarithms so that high rates don't vanish.
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20)
    steps = F.aggregate(
        F.sequence(F.lit(1).cast("long"), last),
        F.struct((-F.col("rate")).alias("log"), F.array(F.exp(-F.col("rate"))).alias("up_to")),
        lambda so_far, k: F.struct(
            (so_far["log"] + F.log("rate") - F.log(k)).alias("log"),
            F.array_append(so_far["up_to"], F.element_at(so_far["up_to"], -1) + F.exp(so_far["log"] + F.log("rate") - F.log(k))).alias("up_to"),
        ),
    )["up_to"]
    rates = lookup(rates.select(F.col("source").alias("__source"), steps.alias("__steps"), F.col("draws").alias("__draws")), "rates")

    def draw(salt: str):
        return F.xxhash64(F.lit(f"{seed} {salt}"), F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))

    def drawn(i):
        chance = (F.shiftrightunsigned(F.xxhash64("__hash", i), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.size(F.filter("__steps", lambda step: step <= chance))

    copies = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("__draws")), F.lit(0), lambda so_far, i: so_far + drawn(i))
    out = docs.join(rates, source.eqNullSafe(F.col("__source"))).withColumn("__hash", draw("count")).withColumn("__copies", copies).where("__copies > 0")
    out = out.select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias(name))
    place = F.xxhash64(draw("place"), F.col(name))
    return out.repartition(place).sortWithinPartitions(F.xxhash64(F.lit("order"), place))
