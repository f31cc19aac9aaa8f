"""Intermediate tables in the shared folder, and a compact filter for ids."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import checkpoint_root

# Fixed size of an id filter: 32 Mbit are 4 MB, whatever the number of ids.
FILTER_BITS = 1 << 25


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run, under the folder all executors share."""
    return f"{checkpoint_root(spark)}/keyflow/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Later steps then start from the files, so neither a lost executor nor a
    second use repeats the work before."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slot(ids: np.ndarray) -> np.ndarray:
    """The filter bit of each id; the same as in ``id_filter``."""
    return np.asarray(ids, np.int64) % FILTER_BITS


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit field of fixed size with the bit of every id in the only column set.

    It passes every id given, and some others that share a bit with one: use
    it to leave out most rows early, before a join that is exact. Executors
    build the field in blocks of 4 KB; its size doesn't depend on the rows."""
    bit = F.pmod(F.col(ids.columns[0]), F.lit(FILTER_BITS)) + 1
    blocks = (
        ids.select(F.bitmap_bucket_number(bit).alias("block"), F.bitmap_bit_position(bit).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    field = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks.where("block is not null").collect():
        at = (row["block"] - 1) * 4096
        field[at : at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return field


def passes(field: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids have their bit set in the field."""
    at = slot(ids)
    return (field[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


# Rows of a lookup table that are sent to every executor: at 16 bytes each, 16 MB.
SMALL_ROWS = 1 << 20


def lookup(df: DataFrame, name: str) -> DataFrame:
    """Save a table of a few narrow columns for a join, and broadcast it if it is small.

    With more than ``SMALL_ROWS`` rows it is joined by a shuffle instead."""
    table = saved(df, name)
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table
