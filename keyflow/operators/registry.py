"""Students as a table knows them: current records, their history, and a comparison with a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.timecols import MICROS, bucket
from keyflow.operators.keyed import previous_row, running_aggregates


def current_records(rows: DataFrame) -> DataFrame:
    """The latest record of each id, by time and then by ``seq``: ``id``, ``name``, ``age``.

    Rows without an id or a time are ignored. The latest record is found by a
    grouped maximum, which combines in every task before the shuffle."""
    known = rows.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
    latest = known.groupBy(F.col("id").cast("long").alias("id")).agg(F.max_by(F.struct("name", "age"), F.struct("ts", "seq")).alias("r"))
    return latest.select("id", "r.name", "r.age")


def audit(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per id of either table, with its ``status``.

    ``missing``: the stored table lacks the id; ``unseen``: the stream does;
    ``same``: name and age agree; else ``changed``. Null agrees only with null, and
    names only if every character is the same. ``stored`` has each id once.
    """
    seen = current_records(rows).select("id", F.col("name").alias("stream_name"), F.col("age").alias("stream_age"), F.lit(True).alias("_seen"))
    held = stored.select(F.col("id").cast("long").alias("id"), F.col("name").alias("registry_name"), F.col("age").alias("registry_age"), F.lit(True).alias("_held"))
    agree = F.col("stream_name").eqNullSafe(F.col("registry_name")) & F.col("stream_age").eqNullSafe(F.col("registry_age"))
    status = F.when(F.col("_held").isNull(), "missing").when(F.col("_seen").isNull(), "unseen").when(agree, "same").otherwise("changed")
    return seen.join(held, "id", "full_outer").select("id", status.alias("status"), "stream_name", "registry_name", "stream_age", "registry_age")


def name_history(rows: DataFrame) -> DataFrame:
    """Each id's names with the period in which each was valid, by event time.

    A row opens a period when its name differs from that of the id's row before,
    by (ts, seq); null is the same as null only. ``version`` counts an id's periods
    from 1; ``valid_to`` is the start of the next one, null for the latest; ``rows`` are
    the records of the period. Rows without an id or a time are ignored, and
    copies count once. A busy id is cut into blocks of time."""
    known = rows.select("seq", "id", "ts", "name").filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
    day = MICROS["day"]
    linked = previous_row(known, "id", "ts", ["seq"], ["name"], day, dedupe_on="seq")
    opens = F.col("prev").isNull() | ~F.col("name").eqNullSafe(F.col("prev")["name"])
    numbered = running_aggregates(linked.select("seq", "id", "ts", "name", opens.cast("int").alias("opens")), "id", ["ts", "seq"], bucket("ts", day), sums={"version": "opens"})
    # The first row of a period also ends the one before.
    own = F.struct(F.col("version").cast("int").alias("version"), "name", F.col("ts").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(1).alias("one"))
    ended = F.struct((F.col("version") - 1).cast("int").alias("version"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("timestamp").alias("valid_from"), F.col("ts").alias("valid_to"), F.lit(0).alias("one"))
    parts = numbered.select("id", F.inline(F.when((F.col("opens") == 1) & (F.col("version") > 1), F.array(own, ended)).otherwise(F.array(own))))
    return parts.groupBy("id", "version").agg(
        F.max("name").alias("name"), F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.sum("one").alias("rows")
    )
