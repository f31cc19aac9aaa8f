"""Removing lines that repeat an earlier line, or all of it but one word.

Two lines of the same length that differ in one word are equal once the word
at that position is deleted; a line with one word more equals the other once
that word is deleted. So every line is entered under the hashes of all its
variants with one word deleted, together with the position, and once in full.
Equal keys meet in one group, of which only the earliest line is kept in mind:
a group of any size costs one row for each member, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm import wordhash
from keyflow.llm.saved import id_filter, passes, saved

_U = np.uint64
_STEP = _U(0xC2B2AE3D27D4EB4F)
_BACK = _U(pow(int(_STEP), -1, 1 << 64))


class _Sums:
    """Hashes of any run of words, from running sums over a slice of text."""

    def __init__(self, hashes: np.ndarray) -> None:
        rise = np.cumprod(np.concatenate(([_U(1)], np.full(len(hashes), _STEP, _U))))
        self.fall = np.cumprod(np.concatenate(([_U(1)], np.full(len(hashes) + 1, _BACK, _U))))
        self.sums = np.concatenate(([_U(0)], np.cumsum(hashes * rise[:-1])))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.fall[a]

    def without(self, a: np.ndarray, i: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The words from a to b, but for the one at i."""
        return self.of(a, i) + (self.sums[b] - self.sums[i + 1]) * self.fall[a + 1]


def _halves(sums: _Sums, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Four keys for each line, of which lines one word apart share at least one.

    The one edit leaves the first or the last half of the longer line alone."""
    keys = []
    for more in (0, 1):  # this line is the longer one, or the other has one word more
        n = b - a + more
        half = (n - 1) // 2
        for side, run in enumerate((sums.of(a, a + half), sums.of(b - (n - 1 - half), b))):
            keys.append(wordhash.mix(run + (2 * n + side).astype(_U) * _U(0xFF51AFD7ED558CCD)))
    return np.stack(keys, axis=1).view(np.int64)


def _lines(min_words: int, near_words: int, field: np.ndarray | None = None):
    """The lines of at least ``min_words`` words, with their keys.

    Given a field of keys, only the lines of ``near_words`` or more with a key in it, with their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                texts = batch["text"].slice(lo, hi - lo)
                found = wordhash.words(texts)
                lines, sums = wordhash.lines(texts, found), _Sums(found.hashes)
                keep = np.flatnonzero(lines.ends - lines.begins >= (min_words if field is None else near_words))
                halves = _halves(sums, lines.begins[keep], lines.ends[keep])
                if field is not None:
                    hit = passes(field, halves.ravel()).reshape(-1, 4).any(axis=1)
                    keep, halves = keep[hit], halves[hit]
                a, b = lines.begins[keep], lines.ends[keep]
                columns = {
                    "doc": batch["id"].slice(lo, hi - lo).take(pa.array(lines.texts[keep])),
                    "line": pa.array(lines.numbers[keep]),
                    "whole": pa.array(wordhash.mix(sums.of(a, b) + (b - a).astype(_U)).view(np.int64)),
                }
                if field is None:
                    ends = np.concatenate(([0], np.cumsum(4 * (b - a >= near_words)))).astype(np.int32)
                    columns["halves"] = pa.ListArray.from_arrays(ends, halves[b - a >= near_words].ravel())
                else:
                    text = found.data.tobytes()
                    spans = zip(found.starts[a], found.ends[b - 1], strict=True)
                    columns["text"] = pa.array([text[x:y] for x, y in spans], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return run


# How a line takes part in a group of equal keys.
_REPLACED, _LONGER, _FULL = 0, 1, 2


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in wordhash.slices(batch["text"], wordhash.SLICE_BYTES // 4):
            found = wordhash.words(batch["text"].slice(lo, hi - lo))
            sums, a, b = _Sums(found.hashes), found.firsts[:-1], found.firsts[1:]
            line, i = np.repeat(np.arange(hi - lo), b - a), np.arange(len(found.hashes))
            short = sums.without(a[line], i, b[line])
            place = (i - a[line] + 1).astype(_U) * _U(0xFF51AFD7ED558CCD)
            keys = np.concatenate((wordhash.mix(short + place), wordhash.mix(short), wordhash.mix(sums.of(a, b))))
            rows = pa.array(np.concatenate((line, line, np.arange(hi - lo))) + lo)
            kind = np.repeat(np.array([_REPLACED, _LONGER, _FULL], np.int8), (len(line), len(line), hi - lo))
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "kind": pa.array(kind), "doc": batch["doc"].take(rows), "line": batch["line"].take(rows)})


def one_edit_apart(x: list[str], y: list[str]) -> bool:
    """Whether inserting, deleting or replacing at most one word makes x equal y."""
    i = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
    return x[i + 1 :] == y[i + 1 :] or x[i + 1 :] == y[i:] or x[i:] == y[i + 1 :]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["text"].to_pylist(), batch["of_text"].to_pylist(), strict=True)
        good = [one_edit_apart(wordhash.WORD.findall(x), wordhash.WORD.findall(y)) for x, y in pairs]
        yield batch.select(["doc", "line", "of_doc", "of_line"]).filter(pa.array(good, pa.bool_()))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 4, near_words: int = 8) -> DataFrame:
    """Every line that repeats an earlier one: (doc, line, of_doc, of_line).

    Lines count from 0 within their text; earlier means a smaller document id,
    or a smaller number in the same document. A line repeats another if both
    have the same words, at least ``min_words`` of them, or if both have at
    least ``near_words`` words and inserting, deleting or replacing one word
    makes them equal. ``of_doc`` and ``of_line`` are the earliest line with the
    same words or, if this is the first of them, the earliest one word apart.
    White space between words doesn't count. Rows without an id or a text have
    no lines; ids are expected to be unique."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null and text is not null")
    place = F.struct("doc", "line")
    lines = saved(docs.mapInArrow(_lines(min_words, near_words), "doc long, line long, whole long, halves array<long>"), "lines")
    firsts = lines.groupBy("whole").agg(F.min(place).alias("of"), F.count("*").alias("n")).where("n > 1")
    copies = lines.select("doc", "line", "whole").join(firsts, "whole").where(place > F.col("of")).select("doc", "line", "of.*")
    copies = copies.toDF("doc", "line", "of_doc", "of_line")

    # Few lines share half of their words with another; only those can be one edit apart.
    halves = lines.select("whole", F.explode("halves").alias("half")).groupBy("half").agg(F.min("whole").alias("low"), F.max("whole").alias("high"))
    field = id_filter(halves.where("low < high").select("half"))
    near = docs.mapInArrow(_lines(min_words, near_words, field), "doc long, line long, whole long, text string")
    near = saved(near.groupBy("whole").agg(F.min(F.struct("doc", "line", "text")).alias("first")).select("first.*"), "near-lines")

    variants = near.mapInArrow(_variants, "key long, kind byte, doc long, line long")
    earliest = [F.min(F.when(F.col("kind") == kind, place)).alias(name) for kind, name in ((_REPLACED, "replaced"), (_LONGER, "longer"), (_FULL, "full"))]
    groups = variants.groupBy("key").agg(*earliest, F.count("*").alias("n")).where("n > 1")
    other = F.when(F.col("kind") == _REPLACED, F.col("replaced")).when(F.col("kind") == _LONGER, F.col("full")).otherwise(F.col("longer"))
    found = variants.join(groups, "key").withColumn("of", other).where(F.col("of") < place).groupBy("doc", "line").agg(F.min("of").alias("of"))
    found = found.select("doc", "line", F.col("of.doc").alias("of_doc"), F.col("of.line").alias("of_line"))
    found = found.join(near, ["doc", "line"]).join(near.toDF("of_doc", "of_line", "of_text"), ["of_doc", "of_line"])
    edited = found.select("doc", "line", "text", "of_doc", "of_line", "of_text").mapInArrow(_verified, copies.schema)
    return copies.unionByName(edited)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 4, near_words: int = 8) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` finds taken out of their texts.

    Columns stay as they are. A document that loses its last line with a word
    goes as a whole: all it said is in earlier ones."""
    gone = repeated_lines(docs, id_col, text_col, min_words, near_words)
    gone = gone.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("line").alias("__gone"))
    text = F.col(f"`{text_col}`")
    parts = F.struct(F.split(text, "\n").alias("lines"), F.array_except(F.sequence(F.lit(0).cast("long"), F.size(F.split(text, "\n")) - F.lit(1).cast("long")), "__gone").alias("kept"))
    # The one-element array holds the lines, so that they are cut once for each text, not for each line.
    rest = F.transform(F.array(parts), lambda p: F.array_join(F.transform(p["kept"], lambda i: F.get(p["lines"], i.cast("int"))), "\n"))[0]
    out = docs.join(gone, docs[id_col].cast("long") == gone["__doc"], "left")
    out = out.withColumn(text_col, F.when(F.col("__gone").isNull(), text).otherwise(rest))
    return out.where(F.col("__gone").isNull() | text.rlike(r"[^\x20\x09-\x0D]")).select(*(F.col(f"`{c}`") for c in docs.columns))
