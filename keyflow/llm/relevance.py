"""Scoring documents by the difference of two language models' losses.

One bigram model is counted from target documents, the other from all. They
share a vocabulary, a smoothing and a size: the counts of all documents are
scaled to the target's. A text that the target model finds easier than the
other is like the target. Texts fall into two halves, and each is scored with
the counts of the other, so that no target text vouches for itself.

Every word and pair of words counts, however rare. The counts of common ones
are sent to all executors. The places of the others are dealt out by a hash in
packed columns, so that all places of a word or pair meet in one group, which
counts them. It returns the shares of the losses packed as they came, in one row
for each slice of texts, where they are summed. A group only hears of the texts
that have a place in it: what is sent grows with the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from keyflow.llm import wordhash
from keyflow.llm.quality import text_half
from keyflow.llm.saved import lookup

# A word or pair is common if it comes up so often in a sample of about so many
# bytes; all others are too rare to make a group uneven. The number of common
# ones is limited by the sample, and the counts don't depend on it.
SAMPLE_BYTES, COMMON = 1 << 26, 8
# Rare words and pairs are dealt to one group for so many bytes of text, and a few more.
GROUP_BYTES, MORE_GROUPS = 1 << 24, 8
# A pair's count weighs against this many words of the unpaired distribution.
SMOOTHING = 20.0

_U = np.uint64
_TOTAL = 0  # the key under which all words are counted; others are odd for words and even for pairs


# A text's flag is twice its half, and one more if it is in the target.
_FLAGS = ("other_0", "target_0", "other_1", "target_1")


class Model(NamedTuple):
    """Counts have one row for the texts of each half, with the target's and all documents' counts in the other half."""

    keys: np.ndarray  # sorted hashes of common words and pairs
    counts: np.ndarray  # of each of them, scaled; 0 after the last
    total: np.ndarray  # words, scaled
    scale: np.ndarray  # what one occurrence counts
    kinds: int  # different words in all documents

    def shares(self, counts: np.ndarray, half: np.ndarray) -> np.ndarray:
        """The weight of words with these counts when the word before says nothing."""
        return SMOOTHING * (counts + 1) / (self.total[half] + self.kinds + 1)


def _by_flag(of: np.ndarray, flags: np.ndarray, n: int) -> np.ndarray:
    """How often each of ``n`` things comes up in texts of each flag."""
    return np.bincount(of * 4 + flags, minlength=4 * n).reshape(n, 4)


def _for_halves(counts: np.ndarray) -> np.ndarray:
    """Turn counts by flag into those that the texts of each half are scored with."""
    others = counts.reshape(-1, 2, 2)[:, ::-1]
    return np.stack((others[..., 1], others.sum(axis=2)), axis=2)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key among sorted ones, or their number, and whether it is there."""
    at = np.searchsorted(keys, wanted)
    known = at < len(keys)
    known[known] = keys[at[known]] == wanted[known]
    return np.where(known, at, len(keys)), known


def _keys(found: wordhash.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of every word, of each with the one before it, and which words have one before."""
    follows = np.ones(len(found.hashes), bool)
    follows[found.firsts[:-1][found.firsts[:-1] < len(follows)]] = False
    pairs = np.zeros(len(follows), _U)
    pairs[1:] = wordhash.windows(found.hashes, (0, 1))[:-1] & ~_U(1)
    return found.hashes | _U(1), pairs, follows


def _counted(common: np.ndarray | None = None):
    """Count words and pairs; given the common ones, all words but only common pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                found = wordhash.words(batch["text"].slice(lo, hi - lo), lower=True)
                flags = np.repeat(batch["flag"].slice(lo, hi - lo).to_numpy(), np.diff(found.firsts))
                words, pairs, follows = _keys(found)
                if common is not None:
                    follows &= _find(common, pairs)[1]
                keys, of = np.unique(np.concatenate((words, pairs[follows])), return_inverse=True)
                counts = np.concatenate((_by_flag(of, np.concatenate((flags, flags[follows])), len(keys)), _by_flag(np.zeros(len(flags), np.int64), flags, 1)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": np.append(keys.view(np.int64), _TOTAL),
                        "common": np.append(_find(common, keys)[1] if common is not None else np.zeros(len(keys), bool), True),
                        **{name: counts[:, k] for k, name in enumerate(_FLAGS)},
                    }
                )

    return run


def _sums(rows: DataFrame, common: np.ndarray | None = None) -> DataFrame:
    counts = rows.mapInArrow(_counted(common), "key long, common boolean, " + ", ".join(f"{name} long" for name in _FLAGS))
    return counts.groupBy("key", "common").agg(*(F.sum(name).alias(name) for name in _FLAGS))


def count_models(rows: DataFrame, size: int) -> Model:
    """Count the common words and pairs of (flag, text) rows with ``size`` bytes of text, and all different words."""
    part = rows.sample(SAMPLE_BYTES / size, seed=0) if size > SAMPLE_BYTES else rows
    often = sum(F.col(name) for name in _FLAGS) >= COMMON
    common = np.sort(_sums(part).where(often & (F.col("key") != _TOTAL)).select("key").toArrow()["key"].to_numpy().view(_U))
    # All rare words end up in one row, which says how many there are.
    every = _sums(rows, common).groupBy(F.when(F.col("common"), F.col("key")).alias("key"))
    table = every.agg(*(F.sum(name).alias(name) for name in _FLAGS), F.count("*").alias("n")).toArrow()
    rare = sum(table.filter(table["key"].is_null())["n"].to_pylist())
    table = table.filter(table["key"].is_valid())
    keys = table["key"].to_numpy().view(_U)
    order = np.argsort(keys)
    keys, counts = keys[order], _for_halves(np.stack([table[name].to_numpy() for name in _FLAGS], axis=1)[order]).astype(float)
    if not len(keys):
        return Model(keys, np.zeros((1, 2, 2)), np.zeros((2, 2)), np.zeros((2, 2)), 0)
    # All counts are scaled to the size of the whole target.
    size_of = np.where(counts[0] > 0, counts[0, :, 0].sum(), 0)
    scale = size_of / np.maximum(counts[0], 1)
    return Model(keys[1:], np.concatenate((counts[1:] * scale, np.zeros((1, 2, 2)))), size_of, scale, rare + int((keys[1:] & _U(1)).sum()))


def _per_text(texts: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(texts, values[:, k], n).astype(float) for k in (0, 1)], axis=1)


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _batch(schema: pa.Schema, n: int, **columns: pa.Array) -> pa.RecordBatch:
    """``n`` rows; columns not given are null."""
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _dealt(model: Model, groups: int, schema: pa.Schema):
    """One row for each slice with what is known of its texts, and one for each group with the places of rare words and pairs.

    A word's loss is -log(share + pair) + log(before + SMOOTHING), with the
    counts of the pair and of the word before. The last part is added where
    the word before is counted. A rare word goes to its own group with the
    pair it ends; a rare pair that ends in a common word, to the pair's. Each
    place comes with its text's tag: four times its number in the slice, and
    the flag. A slice is named by its first row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                part, n = batch.slice(lo, hi - lo), hi - lo
                found = wordhash.words(part["text"], lower=True)
                size = np.diff(found.firsts)
                text = np.repeat(np.arange(n), size)
                first, flags = part["row"][0].as_py(), part["flag"].to_numpy()
                half = flags[text] >> 1
                words, pairs, follows = _keys(found)
                leads = np.append(follows[1:], False)[: len(words)]
                (at, known), (pair_at, pair_known) = _find(model.keys, words), _find(model.keys, pairs)
                pair_known &= follows
                alone = model.counts[at, half]
                each = np.where(known[:, None], -np.log(model.shares(alone, half) + np.where(pair_known[:, None], model.counts[pair_at, half], 0)), 0)
                each += np.where((known & leads)[:, None], np.log(alone + SMOOTHING), 0) + np.where(follows, 0, np.log(SMOOTHING))[:, None]
                whole = {"sizes": size, "losses": _per_text(text, each, n)}
                ids = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), part["id"])
                yield _batch(schema, 1, group=pa.array([first % groups]), slice=pa.array([first]), ids=ids, **{name: pa.array([x.tobytes()]) for name, x in whole.items()})

                # The lowest bit of a rare word says whether another word follows.
                rare, open_ = np.flatnonzero(~known), np.flatnonzero(known & follows & ~pair_known)
                tags = (np.arange(n) * 4 + flags).astype(np.uint32)[text]
                sent, filled = {}, np.zeros(groups, bool)
                for places, keys, columns in (
                    (rare, words[rare], {"words": (words[rare] & ~_U(1)) | leads[rare], "befores": np.where(follows[rare], pairs[rare], _U(0)), "word_tags": tags[rare]}),
                    (open_, pairs[open_], {"pairs": pairs[open_], "ends": at[open_].astype(np.uint32), "pair_tags": tags[open_]}),
                ):
                    group = (wordhash.mix(keys) % _U(groups)).astype(np.int64)
                    order = np.argsort(group.astype(np.uint16) if groups < 1 << 16 else group, kind="stable")
                    cuts = np.searchsorted(group[order], np.arange(groups + 1))
                    filled |= np.diff(cuts) > 0
                    sent |= {name: _packed(values[order], cuts) for name, values in columns.items()}
                yield _batch(schema, groups, group=pa.array(np.arange(groups)), slice=pa.array(np.full(groups, first)), **sent).filter(pa.array(filled))

    return run


def _tally(keys: np.ndarray, flags: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """How often each key comes up in the other half's target and in all of it, for every place."""
    kinds, of = np.unique(keys, return_inverse=True)
    return _for_halves(_by_flag(of, flags, len(kinds)))[of, flags >> 1] * scale[flags >> 1]


def _joined(values: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in all rows of a column, and the row of each."""
    packed = values.to_pylist()
    numbers = np.frombuffer(b"".join(packed), kind)
    return numbers, np.repeat(np.arange(len(packed)), [len(x) // numbers.itemsize for x in packed])


def _settled(model: Model, schema: pa.Schema):
    """Count the rare words and pairs of a group, and sum their losses for each text.

    Returns one row for each slice with the texts that have losses here, and
    what is known of whole slices as it came."""

    def run(table: pa.Table) -> pa.Table:
        whole, parts = table.filter(table["ids"].is_valid()), table.filter(table["ids"].is_null())
        out = [whole.select(schema.names[:-1]).append_column(schema.field("texts"), pa.nulls(len(whole), pa.binary()))]
        if len(parts):
            words, pairs = (_joined(parts[name], _U)[0] for name in ("words", "pairs"))
            befores = _joined(parts["befores"], _U)[0]
            tags, rows = (np.concatenate(x) for x in zip(*(_joined(parts[name], np.uint32) for name in ("word_tags", "pair_tags")), strict=True))
            texts, text = np.unique(rows << 32 | tags, return_inverse=True)
            flags = np.split((tags & 3).astype(np.int64), [len(words)])
            alone = _tally(words | _U(1), flags[0], model.scale)
            together = np.where((befores > 0)[:, None], _tally(befores, flags[0], model.scale), 0)
            each = np.where((words & _U(1) > 0)[:, None], np.log(alone + SMOOTHING), 0) - np.log(model.shares(alone, flags[0] >> 1) + together)
            together, half = _tally(pairs, flags[1], model.scale), flags[1] >> 1
            more = np.log1p(together / model.shares(model.counts[_joined(parts["ends"], np.uint32)[0], half], half))
            sums = _per_text(text, np.concatenate((each, -more)), len(texts))
            some = np.flatnonzero(sums.any(axis=1))
            cuts = np.searchsorted(texts[some] >> 32, np.arange(len(parts) + 1))
            numbers = ((texts[some] & 0xFFFFFFFF) >> 2).astype(np.uint32)
            packed = {"texts": _packed(numbers, cuts), "losses": _packed(sums[some].reshape(-1), 2 * cuts)}
            out.append(pa.Table.from_batches([_batch(schema, len(parts), slice=parts["slice"].combine_chunks(), **packed)]))
        return pa.concat_tables(out)

    return run


def _summed(schema: pa.Schema):
    """Add up the losses of a slice's texts from all groups; one row for each text."""

    def run(table: pa.Table) -> pa.Table:
        whole, parts = table.filter(table["ids"].is_valid()), table.filter(table["ids"].is_null())
        sizes, sums = _joined(whole["sizes"], np.int64)[0], _joined(whole["losses"], np.float64)[0].reshape(-1, 2)
        if len(parts):
            sums = sums + _per_text(_joined(parts["texts"], np.uint32)[0], _joined(parts["losses"], np.float64)[0].reshape(-1, 2), len(sizes))
        ids = pa.chunked_array([x.flatten() for x in whole["ids"].chunks], schema.field("id").type)
        return pa.Table.from_arrays([ids, pa.array(sizes), pa.array(sums[:, 0]), pa.array(sums[:, 1])], schema=schema)

    return run


def relevance(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much easier than usual each text is for a model of the target documents.

    ``target`` holds the target documents' ids in its only column. Returns (id,
    n_words, target_loss, general_loss, difference) for every row: the mean
    loss of a word under both models, and the first less the second, which is
    low for texts like the target. The case of A to Z is ignored. Texts that
    are null or without words have no losses. Rows are scored one by one, so
    ids may be null or repeated. Copies belong to the same half; where the other
    half has no target documents, all words are as likely under the target model."""
    good = lookup(target.select(F.col(target.columns[0]).alias("good")).where("good is not null").distinct(), "target")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.join(good, F.col("id") == F.col("good"), "left")
    flag = 2 * text_half(F.coalesce("text", F.lit(""))) + F.col("good").isNotNull().cast("int")
    rows = rows.select("row", "id", flag.cast("long").alias("flag"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = count_models(rows.select("flag", "text"), size)

    kind = rows.schema["id"].dataType
    known = [StructField("slice", LongType()), StructField("ids", ArrayType(kind)), StructField("sizes", BinaryType()), StructField("losses", BinaryType())]
    places = ("words", "befores", "word_tags", "pairs", "ends", "pair_tags")
    dealt = StructType([StructField("group", LongType()), *known, *(StructField(name, BinaryType()) for name in places)])
    settled = StructType([*known, StructField("texts", BinaryType())])
    summed = StructType([StructField("id", kind), StructField("n_words", LongType()), StructField("t", DoubleType()), StructField("g", DoubleType())])
    sent = rows.mapInArrow(_dealt(model, size // GROUP_BYTES + MORE_GROUPS, to_arrow_schema(dealt)), dealt)
    shares = sent.groupBy("group").applyInArrow(_settled(model, to_arrow_schema(settled)), settled)
    sums = shares.groupBy("slice").applyInArrow(_summed(to_arrow_schema(summed)), summed)
    losses = [F.when(F.col("n_words") > 0, F.col(name) / F.col("n_words")) for name in ("t", "g")]
    return sums.select(F.col("id").alias(id_col), "n_words", losses[0].alias("target_loss"), losses[1].alias("general_loss"), (losses[0] - losses[1]).alias("difference"))
