"""Hard negatives: vectors of another label that score almost as high as a positive.

Vectors are whole numbers, and a score is their exact inner product. They are
grouped by length, longest first, so that a group's longest vector bounds every
score in it. Within a group each coordinate has a sorted list of its values. A
score that is still wanted bounds the angle between an anchor and a vector, and so
the values that the vector can have in the anchor's largest coordinates; only
vectors inside all these ranges are multiplied. What is wanted rises with each
group that was searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import floor_div
from keyflow.llm.saved import saved

# Components of rows and of queries that meet in one task.
TASK_SIZE, QUERY_SIZE = 1 << 23, 1 << 20
# Smaller tables are cut into up to so many parts of at least so many rows, to share the work.
TASKS, LEAST_ROWS = 48, 1 << 11
# Vectors of a group with sorted lists, and queries multiplied with it at once.
GROUP, QUERIES = 2048, 1024
# Coordinates of an anchor whose ranges are intersected.
FOCUS = 3
# With more of a group than this in its shortest range, an anchor is multiplied with the whole group.
WIDE = 0.1
# Larger components are taken as this, so that products stay exact in doubles.
LARGEST = 1 << 20

_FOUND = "anchor long, positive long, positive_score long, id long, score long"


class Best:
    """The ``k`` best vectors of each query so far: highest score first, then smallest id."""

    def __init__(self, n: int, k: int) -> None:
        self.k = k
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(n, -np.inf)  # a lower score can't enter

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = np.append(self.query, query), np.append(self.score, score), np.append(self.id, ids)
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]
        full = rank[kept] == self.k - 1
        self.least[self.query[full]] = self.score[full]


class Ranges:
    """The values that vectors can have in each query's largest coordinates, all of length 1."""

    def __init__(self, query: np.ndarray) -> None:
        self.focus = np.argsort(-np.abs(query), axis=1)[:, :FOCUS]
        self.own = np.arccos(np.clip(np.take_along_axis(query, self.focus, axis=1), -1, 1))

    def candidates(self, group: np.ndarray, queries: np.ndarray, cosine: np.ndarray) -> list[np.ndarray | None]:
        """For each of the ``queries`` the vectors of the group that can have at least its cosine; None for too many."""
        focus, own, angle = self.focus[queries], self.own[queries], np.arccos(np.clip(cosine, -1, 1))[:, None]
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle, 0)) + 1e-9
        by_value = np.argsort(group, axis=0)
        start, stop = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            values, at = group[by_value[:, f], f], focus == f
            start[at], stop[at] = np.searchsorted(values, low[at]), np.searchsorted(values, high[at], "right")
        shortest = np.argmin(stop - start, axis=1)
        out: list[np.ndarray | None] = [None] * len(queries)
        for q in np.flatnonzero((stop - start).min(axis=1) <= WIDE * len(group)).tolist():
            i = shortest[q]
            found = by_value[start[q, i] : stop[q, i], focus[q, i]]
            near = group[found][:, focus[q]]
            out[q] = found[((near >= low[q]) & (near <= high[q])).all(axis=1)]
        return out


def search(rows: dict[str, np.ndarray], queries: dict[str, np.ndarray], k: int, same: bool) -> Best:
    """For every query the ``k`` best rows of its label (``same``) or of others, with a score from low to high."""
    length = np.sqrt((rows["vector"] ** 2).sum(axis=1))
    reach = np.sqrt((queries["vector"] ** 2).sum(axis=1))
    best, ranges = Best(len(reach), k), Ranges(queries["vector"] / np.maximum(reach, 1)[:, None])
    order = np.argsort(-length, kind="stable")
    for at in range(0, len(order), GROUP):
        group = order[at : at + GROUP]
        vector, ids, labels = rows["vector"][group], rows["id"][group], rows["label"][group]
        longest = length[group[0]]
        wanted = np.maximum(best.least, queries["low"])
        # No product exceeds that of the lengths; rounding must not lose one that equals it.
        open_ = np.flatnonzero(wanted <= reach * longest * (1 + 1e-12))

        def offer(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
            fits = (labels[row] == queries["label"][query]) == same
            fits &= (ids[row] != queries["anchor"][query]) & (score >= wanted[query]) & (score <= queries["high"][query])
            best.add(query[fits], score[fits], ids[row[fits]])

        # Without a positive score to reach, no vector can be left out.
        bounded = open_[wanted[open_] > 0]
        dense, few = np.setdiff1d(open_, bounded).tolist(), []
        if len(bounded):
            unit = vector / np.maximum(length[group], 1)[:, None]
            for q, found in zip(bounded.tolist(), ranges.candidates(unit, bounded, wanted[bounded] / (reach[bounded] * longest)), strict=True):
                if found is None:
                    dense.append(q)
                elif len(found):
                    few.append((np.full(len(found), q), found, vector[found] @ queries["vector"][q]))
        if few:
            offer(*(np.concatenate(parts) for parts in zip(*few, strict=True)))
        for lo in range(0, len(dense), QUERIES):
            some = np.array(dense[lo : lo + QUERIES])
            score = queries["vector"][some] @ vector.T
            fits = ((labels == queries["label"][some, None]) == same) & (ids != queries["anchor"][some, None])
            fits &= (score >= wanted[some, None]) & (score <= queries["high"][some, None])
            score[~fits] = -np.inf
            # The k-th best of each query in this group: a lower score can't be among its k best.
            cut = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(some), -np.inf)
            query, row = np.nonzero(fits & (score >= cut[:, None]))
            best.add(some[query], score[query, row], ids[row])
    return best


def _columns(table: pa.Table, dims: int, names: list[str]) -> dict[str, np.ndarray]:
    out = {name: table[name].to_numpy() for name in names}
    vectors = table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    full = np.zeros((len(table), dims))
    full[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out | {"vector": full}


def _searched(k: int, same: bool):
    names = [c.split(" ")[0] for c in _FOUND.split(", ")]

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        dims = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, queries))
        asked = _columns(queries, dims, ["anchor", "positive", "positive_score", "label", "low", "high"])
        best = search(_columns(rows, dims, ["id", "label"]), asked, k, same)
        found = [asked["anchor"][best.query], asked["positive"][best.query], asked["positive_score"][best.query], best.id, best.score.astype(np.int64)]
        return pa.table(dict(zip(names, found, strict=True)))

    return run


def _met(rows: DataFrame, queries: DataFrame, parts: int, blocks: int, keys: list[str], k: int, same: bool) -> DataFrame:
    """Bring each part of the rows together with each block of the queries, and search."""
    asked = queries.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    spread = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    on = ["part", "block", *keys]
    return spread.groupBy(*on).cogroup(asked.groupBy(*on)).applyInArrow(_searched(k, same), _FOUND)


def whole_vectors(rows: DataFrame, scale: float, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows (id, label, vector) with components floor(scale * x), each id once.

    Rows with a null id, label or vector, or a component that is null or not finite, are left out."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    kept = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"), F.when(finite, whole).alias("vector"))
    return kept.where("id is not null and label is not null and vector is not null").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: float = 0.5,
    high: float = 0.95,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the hardest ``negatives``.

    Positives are the other rows of the anchor's label with the highest scores.
    Negatives are rows of other labels whose score is at least ``low`` and at most
    ``high`` times the positive's (both in whole percent), highest first. Equal scores go by the smaller id.

    ``anchors`` has ids in its only column. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``. Rows without a usable vector or a label
    take no part. A repeated id counts once, with its smallest label and vector.
    Shorter vectors are filled up with zeros; components beyond 2^20 after scaling
    are taken as that.
    """
    vectors = saved(whole_vectors(rows, scale, id_col, vector_col, label_col), "vectors")
    n, dims = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    parts = max(-(-n * dims // TASK_SIZE), min(TASKS, -(-n // LEAST_ROWS)), 1)
    # Parts are ranges of length. A fraction taken from the id spreads vectors of the same length.
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    placed = vectors.withColumn("place", length + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20)))
    edges = placed.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] if parts > 1 else []
    edge = F.array(*[F.lit(float(e)) for e in edges or []]).cast("array<double>")
    placed = saved(placed.select("id", "label", "vector", F.size(F.filter(edge, lambda e: e < F.col("place"))).alias("part")), "vector-parts")

    wanted = anchors.select(F.col(f"`{anchors.columns[0]}`").cast("long").alias("id")).where("id is not null").distinct()
    asking = saved(vectors.join(wanted, "id").select(F.col("id").alias("anchor"), "label", "vector"), "anchors")
    blocks = max(1, -(-asking.count() * dims // QUERY_SIZE))

    def best(found: DataFrame, by: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    none, every = F.lit(0).cast("long"), F.lit(float("inf"))
    first = asking.select("anchor", none.alias("positive"), none.alias("positive_score"), "label", (-every).alias("low"), every.alias("high"), "vector")
    chosen = best(_met(placed, first, parts, blocks, ["label"], positives, same=True), ["anchor"], positives)
    pairs = saved(chosen.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    # Whole percents keep the limits exact.
    limits = [-floor_div(F.col("positive_score") * -round(100 * low), 100), floor_div(F.col("positive_score") * round(100 * high), 100)]
    second = asking.join(pairs, "anchor").select("anchor", "positive", "positive_score", "label", limits[0].cast("double").alias("low"), limits[1].cast("double").alias("high"), "vector")
    found = best(_met(placed, second, parts, blocks, [], negatives, same=False), ["anchor", "positive"], negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
