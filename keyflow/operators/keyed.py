"""Skew-safe building blocks for order-dependent work per key.

A keyed stream processes each key's rows in order. On a table that becomes a
window function partitioned by the key, which sends every row of a key to one
task: a key holding a third of all rows would make one task read a third of
the data. The helpers here find the hot keys first (keys with more rows than one
task should sort) and cut only those into blocks of their order (time buckets
or counter ranges). Every
block, and every ordinary key as a whole, is processed in parallel; the
boundaries between a hot key's blocks are repaired with a small per-block
table:

* ``previous_row`` / ``next_row``: the neighbouring row of the same key, exact
  at any distance; a block's first (last) row takes its neighbour from the
  previous (next) non-empty block of its key,
* ``running_aggregates``: running count, sums, minima and maxima per key,
  where each block adds the totals of its key's earlier blocks.

Re-delivered copies of a row (same ``seq``) agree on every column;
``partition_with_block`` collapses them with a map-side partial aggregate
before the keyed exchange, so a large group of copies never piles into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import bucket

BLOCK = "_block"
HOT = "_hot"

# Keys with more rows than this are cut into blocks.
HOT_ROWS = 1_000_000
# There are fewer hot keys than this, so that their table can be broadcast: beyond
# HOT_ROWS * MAX_HOT_KEYS rows in all, a key needs more rows to be hot.
MAX_HOT_KEYS = 1_000_000


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def hot_keys(df: DataFrame, keys: Sequence[str], total_of: DataFrame) -> DataFrame:
    """Keys with more than ``HOT_ROWS`` rows in ``df``, with a flag; fewer than ``MAX_HOT_KEYS``.

    Counting combines partially before its (small) shuffle. ``total_of`` has all
    rows of ``df`` or more; a plain scan keeps its count cheap.
    """
    total = total_of.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > F.greatest(F.lit(HOT_ROWS), total / F.lit(MAX_HOT_KEYS))).select(*keys, F.lit(True).alias(HOT))


def partition_with_block(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    dedupe_on: str | None,
) -> DataFrame:
    """Drop copies, mark hot keys and hash-partition by ``keys`` and a block.

    Copies agree on every column, so a distinct over all columns removes
    them; it runs before the keyed exchange, and its partial aggregate
    collapses copies inside every map task. Hot keys get ``block`` (plus one)
    as their block, every other key block 0, so only hot keys are split. The
    hot-key table has a bounded number of rows and is broadcast. Without keys
    every row is blocked.
    """
    out = df.distinct() if dedupe_on is not None else df
    if keys:
        out = out.join(F.broadcast(hot_keys(out, keys, total_of=df)), list(keys), "left")
        out = out.withColumn(HOT, F.coalesce(F.col(HOT), F.lit(False)))
    else:
        out = out.withColumn(HOT, F.lit(True))
    blocked = F.when(F.col(HOT), F.coalesce(block, F.lit(0).cast("long")) + F.lit(1)).otherwise(F.lit(0).cast("long"))
    # A non-nullable block keeps the optimizer from inferring null filters on
    # join keys, which would make the two uses of this exchange differ.
    return out.withColumn(BLOCK, F.coalesce(blocked, F.lit(0).cast("long"))).repartition(*keys, BLOCK)


def _neighbour(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order: Sequence[str],
    carry: Sequence[str],
    block_us: int,
    out: str,
    dedupe_on: str | None,
    keep: Column | None,
    forward: bool,
) -> DataFrame:
    fields = [time_col, *order, *[c for c in carry if c not in (time_col, *order)]]
    base = partition_with_block(df, keys, bucket(time_col, block_us), dedupe_on)
    w = Window.partitionBy(*keys, BLOCK).orderBy(time_col, *order)
    # Project the struct first: a window over an expression adds a second window operator.
    packed = base.withColumn("_row", F.struct(*[F.col(c) for c in fields]))
    step = F.lead("_row") if forward else F.lag("_row")
    with_step = packed.withColumn("_near", step.over(w)).drop("_row")
    if keep is not None:
        with_step = with_step.filter(keep)
    # One row per non-empty block of a hot key: its first or last row. The
    # neighbouring non-empty block's edge comes from a window over this small
    # table, ordered by block within the key.
    # The block filter is applied to an aggregate output: a filter on the
    # grouping columns would be pushed below the keyed exchange, which would
    # then no longer be shared with the main branch.
    edges = (
        packed.groupBy(*keys, BLOCK)
        .agg((F.min("_row") if forward else F.max("_row")).alias("_edge_row"), F.max(BLOCK).alias("_split"))
        .filter(F.col("_split") > 0)
    )
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    across = (F.lead("_edge_row") if forward else F.lag("_edge_row")).over(wb)
    edge = edges.select(*keys, BLOCK, across.alias("_edge"))
    joined = with_step.join(edge, [*keys, BLOCK], "left")
    return joined.withColumn(out, F.coalesce("_near", "_edge")).drop("_near", "_edge", BLOCK, HOT)


def previous_row(
    df: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    order: Sequence[str],
    carry: Sequence[str],
    block_us: int,
    out: str = "prev",
    dedupe_on: str | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add struct column ``out`` = (time, order..., carry...) of the directly
    preceding row of the same key in order ``(time_col, *order)``; null for a
    key's first row.

    Hot keys are cut into time buckets of ``block_us``. ``keep`` optionally
    filters the rows that need a neighbour (for example only large amounts)
    before the boundary join, which keeps that join small.
    """
    return _neighbour(df, _names(key), time_col, order, carry, block_us, out, dedupe_on, keep, forward=False)


def next_row(
    df: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    order: Sequence[str],
    carry: Sequence[str],
    block_us: int,
    out: str = "next",
    dedupe_on: str | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Mirror of ``previous_row``: the directly following row of the same key."""
    return _neighbour(df, _names(key), time_col, order, carry, block_us, out, dedupe_on, keep, forward=True)


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where a missing side counts as nothing; null only if both are."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def running_aggregates(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    block: Column,
    count: str | None = None,
    sums: dict[str, str] | None = None,
    mins: dict[str, str] | None = None,
    maxes: dict[str, str] | None = None,
    dedupe_on: str | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Running count, sums, minima and maxima per key in ``order``.

    ``block`` must grow with ``order`` (a time bucket of the first order
    column, or a counter range). Hot keys are split into blocks; each row's
    running value is its block-local running value plus the totals of the
    key's earlier blocks, found by a window over the small per-block table of
    the hot keys. ``inclusive=False`` aggregates only the rows strictly
    before.

    With no ``keys`` the whole input is one ordered sequence: it is always
    blocked, blocks run in parallel, and only the per-block table (one row
    per block) is ordered in a single task.

    Output columns are named by the keys of ``sums``/``mins``/``maxes`` and
    by ``count``. Sums skip nulls, are null while every value was null, and
    turn NaN once a NaN was added.
    """
    keys = _names(keys)
    sums, mins, maxes = sums or {}, mins or {}, maxes or {}
    base = partition_with_block(df, keys, block, dedupe_on)
    end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = base
    block_aggs: list[Column] = []
    if count:
        local = local.withColumn("_lc", F.count(F.lit(1)).over(w_local))
        block_aggs.append(F.count(F.lit(1)).alias("_bc"))
    for name, src in sums.items():
        local = local.withColumn(f"_ls_{name}", F.sum(src).over(w_local))
        block_aggs.append(F.sum(src).alias(f"_bs_{name}"))
    for name, src in mins.items():
        local = local.withColumn(f"_lm_{name}", F.min(src).over(w_local))
        block_aggs.append(F.min(src).alias(f"_bm_{name}"))
    for name, src in maxes.items():
        local = local.withColumn(f"_lx_{name}", F.max(src).over(w_local))
        block_aggs.append(F.max(src).alias(f"_bx_{name}"))

    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # As in ``_neighbour``: filter on an aggregate output so the keyed
    # exchange stays shared. The block aggregates need fewer columns than the
    # window, and pruning would then give this branch its own exchange; a
    # (never null) maximum of a hash over every column, checked in the
    # filter, keeps the branch's input identical.
    every = [F.col(c) for c in base.columns if c != HOT]
    blocks = (
        base.groupBy(*keys, BLOCK)
        .agg(*block_aggs, F.max(BLOCK).alias("_split"), F.max(F.xxhash64(*every)).alias("_rows_hash"))
        .filter((F.col("_split") > 0) & F.col("_rows_hash").isNotNull())
    )
    offsets = blocks.select(
        *keys,
        BLOCK,
        *([F.sum("_bc").over(w_blocks).alias("_oc")] if count else []),
        *[F.sum(f"_bs_{n}").over(w_blocks).alias(f"_os_{n}") for n in sums],
        *[F.min(f"_bm_{n}").over(w_blocks).alias(f"_om_{n}") for n in mins],
        *[F.max(f"_bx_{n}").over(w_blocks).alias(f"_ox_{n}") for n in maxes],
    )
    joined = local.join(offsets, [*keys, BLOCK], "left")
    cols: list[Column] = []
    if count:
        cols.append((F.coalesce(F.col("_oc"), F.lit(0)) + F.coalesce(F.col("_lc"), F.lit(0))).alias(count))
    for n in sums:
        cols.append(_add_nullable(F.col(f"_os_{n}"), F.col(f"_ls_{n}")).alias(n))
    for n in mins:
        cols.append(F.least(F.col(f"_om_{n}"), F.col(f"_lm_{n}")).alias(n))
    for n in maxes:
        cols.append(F.greatest(F.col(f"_ox_{n}"), F.col(f"_lx_{n}")).alias(n))
    helper = [c for c in joined.columns if c.startswith(("_lc", "_ls_", "_lm_", "_lx_", "_oc", "_os_", "_om_", "_ox_"))]
    return joined.select(*[c for c in joined.columns if c not in helper and c not in (BLOCK, HOT)], *cols)
