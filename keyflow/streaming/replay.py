"""Replaying a table as a stream, in arrival order and at a bounded rate.

A landing folder of parquet files is the stream: Spark's file source admits
new files in order of modification time and caps each micro-batch with
``maxFilesPerTrigger``. ``stage`` lays a table out that way: rows are
range-partitioned on the arrival order into ``files`` files, sorted inside
each file, and the files get increasing modification times, so a stream
over the folder sees rows in arrival order, whatever the listing order of
the file system.

A bounded replay can be closed with ``close``: it lands marker rows with
a null ``seq`` whose time lies beyond every real row. Event-time operators
use it the way a bounded source signals the end of its input: the watermark
passes every real row, so every held row is decided and every window
closes. Marker rows are never data; every stream job drops rows without a
``seq``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Time of the end-of-input marker rows: far beyond any real event, and still
# inside the range of nanosecond timestamps that pandas can hold.
END_OF_INPUT = "2200-01-01 00:00:00"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _data_files(spark: SparkSession, folder: str) -> list:
    fs, p = _hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(
        (s for s in fs.listStatus(p) if s.getPath().getName().endswith(".parquet")),
        key=lambda s: s.getPath().getName(),
    )


def stage(df: DataFrame, folder: str, order: Sequence[str], files: int = 8, prefix: str = "part") -> None:
    """Land ``df`` in ``folder`` as ``files`` parquet files in ``order``.

    Files already in the folder stay first; the new ones are stamped after
    them, so staging twice appends a later stretch of the stream.
    """
    spark = df.sparkSession
    tmp = f"{folder}/_staging_{prefix}_{uuid.uuid4().hex}"
    (
        df.repartitionByRange(files, *[F.col(c).asc_nulls_first() for c in order])
        .sortWithinPartitions(*order)
        .write.parquet(tmp)
    )
    fs, _ = _hadoop_fs(spark, folder)
    existing = _data_files(spark, folder)
    last = max((s.getModificationTime() for s in existing), default=0)
    jvm = spark._jvm
    base = max(last + 1000, int(jvm.java.lang.System.currentTimeMillis()))
    staged = _data_files(spark, tmp)
    for i, status in enumerate(staged):
        target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{prefix}-{i:05d}.parquet")
        fs.rename(status.getPath(), target)
        fs.setTimes(target, base + 1000 * i, -1)
    fs.delete(jvm.org.apache.hadoop.fs.Path(tmp), True)


def close(spark: SparkSession, folder: str, schema: T.StructType, time_cols: Sequence[str], name: str = "end") -> None:
    """Land the end-of-input marker: rows with null ``seq`` and every time
    column far beyond the data; all other columns null.

    The marker lands as two files a second apart. A watermark computed in one
    micro-batch takes effect in the next, so the second file gives the
    stream one more batch in which every held row and window is released.
    """
    for i in range(2):
        end = F.timestamp_seconds(F.unix_seconds(F.lit(END_OF_INPUT).cast("timestamp")) + F.lit(i))
        cols = [(end if f.name in time_cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        stage(spark.range(1).select(*cols), folder, order=[time_cols[0]], files=1, prefix=f"{name}{i}")


def read(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = 1
) -> DataFrame:
    """The landing folder as a stream with a declared schema, admitting at
    most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_text(spark: SparkSession, folder: str, files_per_batch: int | None = 1, bytes_per_batch: str | None = None) -> DataFrame:
    """Plain text files as a stream of lines (column ``value``), the shape a
    socket source also produces; admission is capped by files or bytes."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(folder)


def share_of_files(spark: SparkSession, folder: str, batches: int = 4) -> int:
    """How many files to admit at once so that what has landed takes about
    ``batches`` micro-batches: larger inputs make larger batches, not more."""
    return max(1, -(-len(_data_files(spark, folder)) // batches))


def data_rows(stream: DataFrame) -> DataFrame:
    """Drop end-of-input markers (rows without ``seq``); a stream without a
    ``seq`` column has none."""
    if "seq" not in stream.columns:
        return stream
    return stream.filter(F.col("seq").isNotNull())
