"""Documents that contain passages of a benchmark, a few changed words allowed.

Every position of a text is hashed under each of the ``MASKS``, which look at
some of the next ten words and skip the others. A word that was changed at a
skipped position doesn't matter. Equal hashes of a document and an item are
only a hit: the words around it are then compared one by one. Items that are too
short for a mask are looked for as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm import wordhash
from keyflow.llm.saved import id_filter, lookup, passes, saved

# A passage is this many words in a row, of which so many may differ.
PASSAGE, CHANGED = 13, 2
# Whichever two of thirteen words differ, one of these fits in between.
MASKS = ((0, 2, 3, 4, 5, 8), (0, 1, 4, 6, 8, 9))
# Items of so many words or fewer have no room for a mask.
SHORT = 8


def _seeds(field: np.ndarray | None):
    """Each position's hash under each mask, with the words within a passage's length of it.

    Given a field of hashes, only the positions with a hash in it."""
    reach = np.arange(1 - PASSAGE, PASSAGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                found = wordhash.words(batch["text"].slice(lo, hi - lo))
                text = np.repeat(np.arange(hi - lo), np.diff(found.firsts))
                ends = found.firsts[1:][text]
                for number, mask in enumerate(MASKS):
                    seeds = (wordhash.windows(found.hashes, mask) + np.uint64(number)).view(np.int64)
                    at = np.arange(len(seeds)) + mask[-1] < ends
                    if field is not None:
                        at &= passes(field, seeds)
                    at = np.flatnonzero(at)
                    near = at[:, None] + reach
                    inside = (near >= found.firsts[text[at]][:, None]) & (near < ends[at][:, None])
                    around = np.where(inside, found.hashes[np.where(inside, near, 0)], 0) if len(at) else near
                    yield pa.RecordBatch.from_pydict(
                        {
                            "seed": pa.array(seeds[at]),
                            "id": batch["id"].slice(lo, hi - lo).take(pa.array(text[at])),
                            "n": pa.array(np.diff(found.firsts)[text[at]]),
                            "around": pa.array([row.tobytes() for row in around.astype(np.uint64)], pa.binary()),
                        }
                    )

    return run


def _runs(found: wordhash.Words, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on."""
    return (wordhash.windows(found.hashes, tuple(range(size))) + np.uint64(size)).view(np.int64)


def _short_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of all words of each short text."""
    for batch in batches:
        for lo, hi in wordhash.slices(batch["text"]):
            found = wordhash.words(batch["text"].slice(lo, hi - lo))
            sizes = np.diff(found.firsts)
            for size in range(1, SHORT + 1):
                at = np.flatnonzero(sizes == size)
                ids = batch["id"].slice(lo, hi - lo).take(pa.array(at))
                yield pa.RecordBatch.from_pydict({"seed": pa.array(_runs(found, size)[found.firsts[at]]), "id": ids, "n": pa.array(sizes[at])})


def _short_runs(sizes: list[int], field: np.ndarray):
    """The different runs of words of these sizes in each text whose hash is in the field."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                found = wordhash.words(batch["text"].slice(lo, hi - lo))
                text = np.repeat(np.arange(hi - lo), np.diff(found.firsts))
                for size in sizes:
                    seeds = _runs(found, size)
                    at = np.flatnonzero((np.arange(len(seeds)) + size <= found.firsts[1:][text]) & passes(field, seeds))
                    text_at, seeds = np.unique(np.stack((text[at], seeds[at])), axis=1)
                    yield pa.RecordBatch.from_pydict({"seed": pa.array(seeds), "id": batch["id"].slice(lo, hi - lo).take(pa.array(text_at))})

    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most equal words of any passage over each hit, where they suffice."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(-1, 2 * PASSAGE - 1) for c in ("around", "item_around"))
        same = np.cumsum(np.pad((a == b) & (a != 0), ((0, 0), (1, 0))), axis=1)
        most = (same[:, PASSAGE:] - same[:, :-PASSAGE]).max(axis=1) if len(a) else np.zeros(0, np.int64)
        size = batch["n"].to_numpy()
        enough = most >= np.where(size >= PASSAGE, PASSAGE - CHANGED, size)
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "item": batch["item"], "same": pa.array(most)}).filter(pa.array(enough))


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", shortest: int = 1
) -> DataFrame:
    """The documents that hold a passage of a benchmark item: (id, item, same_words).

    A passage is 13 words in a row, of which at least 11 are equal at the same
    places; ``same_words`` is the most of any passage. An item with fewer words
    must occur in full; those with less than ``shortest`` words are left out. Upper
    and lower case are alike. Null and empty texts hold no passage; rows without an id are
    left out, as nothing could name them.

    Of the documents' hashes only those in a filter of fixed size, made from the
    benchmark's, leave their task; the join with the benchmark's is exact."""

    def pick(df: DataFrame, key: str, text: str) -> DataFrame:
        df = df.select(F.col(key).cast("long").alias("id"), F.lower(F.col(text).cast("string")).alias("text"))
        return df.where("id is not null and text is not null")

    kind = "seed long, id long, n long, around binary"
    tests, texts = pick(benchmark, item_col, item_text_col), pick(docs, id_col, text_col)
    items = saved(tests.mapInArrow(_seeds(None), kind).where(F.col("n") >= shortest), "benchmark-seeds")
    items = items.select("seed", F.col("id").alias("item"), "n", F.col("around").alias("item_around"))
    hits = texts.mapInArrow(_seeds(id_filter(items.select("seed"))), kind).drop("n")
    found = hits.join(items, "seed").select("id", "item", "n", "around", "item_around").mapInArrow(_compared, "id long, item long, same long")

    short = lookup(tests.mapInArrow(_short_items, "seed long, id long, n long").where(F.col("n") >= shortest).distinct(), "short-items")
    sizes = sorted(row["n"] for row in short.select("n").distinct().collect())  # up to SHORT numbers
    if sizes:
        runs = texts.mapInArrow(_short_runs(sizes, id_filter(short.select("seed"))), "seed long, id long")
        found = found.unionByName(runs.join(short.toDF("seed", "item", "same"), "seed").select("id", "item", "same"))
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("same").alias("same_words"))
