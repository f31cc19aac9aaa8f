"""Running stream jobs over bounded inputs and reading their results back.

Every stream job keeps its checkpoint and its output in a run folder under
the session's shared checkpoint root. ``run`` drives a query until all input
that exists is processed (``availableNow``) and returns; running it again on
the same checkpoint after more input landed continues where it stopped,
which is how a stop and restart looks.

Sinks are idempotent per micro-batch: ``changelog_sink`` overwrites the
partition of the batch id, so a batch replayed after a failure replaces its
own rows instead of adding them again; file sinks are exactly-once through
their commit log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """State kept per key across micro-batches lives in RocksDB: it spills to
    local disk and checkpoints incrementally, so state can outgrow memory and
    commits stay cheap. Every stream started through this module uses it."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def await_query(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until the query ends; only with a ``timeout_s`` is it stopped before."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def run(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    output_mode: str = "append",
    fmt: str = "parquet",
    timeout_s: float | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Process all available input of ``stream`` and stop; returns the
    finished query (its progress reports how much state is left).

    Either ``sink`` (a ``foreachBatch`` function) or ``path`` (a file sink
    of ``fmt``) receives the output.
    """
    use_rocksdb(stream.sparkSession)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt).option("path", path)
    query = writer.trigger(availableNow=True).start()
    await_query(query, timeout_s)
    return query


def run_every(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    interval: str = "1 second",
    output_mode: str = "update",
) -> None:
    """Run on a processing-time trigger until all available input is
    processed, then stop: open windows are reported every ``interval``."""
    use_rocksdb(stream.sparkSession)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .foreachBatch(sink)
        .trigger(processingTime=interval)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def settled(batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch, computed once and kept until ``unpersist``.

    Spark also runs micro-batches without rows, to release state. Each use of such a
    batch would go through the whole state again, so it becomes a plain empty table.
    The count reads all partitions, which commits their state.
    """
    rows = batch.persist()
    if rows.count():
        return rows
    rows.unpersist()
    return batch.where(F.lit(False))


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch to the ``batch_id=N``
    partition of a parquet table, replacing that partition if the batch runs
    again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last reported row of every key: the one with the greatest batch id."""
    packed = F.struct(*[F.col(v) for v in values])
    latest = changelog.groupBy(*keys).agg(F.max_by(packed, "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])
