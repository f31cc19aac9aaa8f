"""The language of every word, and of a text, by a linear-chain conditional random field.

A word's features are its first and last letters, the runs of three bytes in
it, and the word itself; each is hashed to a row of weights, one for each
language. Learned transitions say how likely the next word is in the same or
another language. Forward and backward sums over a line give every word's
probabilities, so that a short word takes its language from its neighbours and
text that switches languages is followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm import wordhash

ROWS = 1 << 16
# The field is fitted on at most so many different lines of each language, chosen by a hash from all, and so many words of each.
LANGUAGE_LINES, SAMPLE_WORDS = 1500, 60
_U = np.uint64
# Lines of up to so many characters are only learned from where longer ones are too few.
SHORT_LINE = 20


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # ROWS x languages
    moves: np.ndarray  # from language x to language, as logarithms


def _row(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (wordhash.mix(hashes + _U(kind << 56)) % _U(ROWS)).astype(np.int32)


def features(found: wordhash.Words) -> tuple[np.ndarray, np.ndarray]:
    """The rows of weights of each word's own features, and of the three bytes from every position.

    Bytes outside a word count as 0 in the first and last letters."""
    data = np.concatenate((found.data, np.zeros(4, np.uint8))).astype(_U)
    size, own = found.ends - found.starts, [_row(found.hashes, 1)]
    for side, first, step in ((2, found.starts, 1), (5, found.ends - 1, -1)):
        letters = np.zeros(len(size), _U)
        for k in range(4):
            letters = letters * _U(256) + np.where(size > k, data[first + step * np.minimum(k, size - 1)], 0)
            if k:
                own.append(_row(letters, side + k))
    return np.stack(own, axis=1) if len(size) else np.zeros((0, 7), np.int32), _row(data[:-4] + data[1:-3] * _U(256) + data[2:-2] * _U(65536), 9)


def emissions(found: wordhash.Words, weights: np.ndarray) -> np.ndarray:
    """The score of every language for every word."""
    own, triples = features(found)
    scores = weights[own[:, 0]].astype(np.float64)
    for k in range(1, own.shape[1]):
        scores += weights[own[:, k]]
    last = np.maximum(found.ends - 2, found.starts)
    for k in range(weights.shape[1]):
        sums = np.concatenate(([0.0], np.cumsum(weights[:, k][triples], dtype=np.float64)))
        scores[:, k] += sums[last] - sums[found.starts]
    return scores


def chain_sums(scores: np.ndarray, moves: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward sums up to each word, backward sums from after it, and its own part.

    Forward times backward sums, scaled to 1, are the probabilities of the languages.

    The lines, longest first, take each step together; the sums are scaled to 1 as they go."""
    kinds = scores.shape[1]
    level = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    order = np.argsort(begins - ends, kind="stable")
    size, begins = (ends - begins)[order], begins[order]
    going = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
    step, ahead, behind = np.exp(moves), np.zeros_like(level), np.ones_like(level)
    now = np.full((len(size), kinds), 1.0 / kinds)
    for k, n in enumerate(going):
        at = begins[:n] + k
        now = (now[:n] @ step if k else now[:n]) * level[at]
        now /= now.sum(axis=1, keepdims=True)
        ahead[at] = now
    for k in range(len(going) - 2, -1, -1):
        n = going[k + 1]
        at = begins[:n] + k
        back = (behind[at + 1] * level[at + 1]) @ step.T
        behind[at] = back / back.sum(axis=1, keepdims=True)
    return ahead, behind, level


def _shares(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=1, keepdims=True)


def fit(lines: list[tuple[str, str]], rounds: int = 4, seed: int = 0) -> Model:
    """Learn a field from (text, language) lines by stochastic gradient ascent.

    Lines are joined by threes at random, so that the field sees languages
    change as they do in mixed texts."""
    languages = sorted({language for _, language in lines})
    kinds, rng = len(languages), np.random.default_rng(seed)
    weights, moves = np.zeros((ROWS, kinds)), np.zeros((kinds, kinds))
    past_w, past_m = np.full((ROWS, kinds), 1e-3), np.full((kinds, kinds), 1e-3)
    for _ in range(rounds):
        mixed = [lines[i] for i in rng.permutation(len(lines))]
        for start in range(0, len(mixed), 192):
            part = mixed[start : start + 192]
            found = wordhash.words(pa.array([text for text, _ in part]))
            if not len(found.hashes):
                continue
            truth = np.repeat([languages.index(language) for _, language in part], np.diff(found.firsts))
            cuts = np.unique(np.append(found.firsts[::3], found.firsts[-1]))
            begins, ends = cuts[:-1], cuts[1:]
            ahead, behind, level = chain_sums(emissions(found, weights), moves, begins, ends)
            guess = _shares(ahead * behind)
            miss = np.eye(kinds)[truth] - guess
            own, triples = features(found)
            count = np.maximum(found.ends - found.starts - 2, 0)
            word = np.repeat(np.arange(len(count)), count)
            place = found.starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
            rows = np.concatenate((own.ravel(), triples[place]))
            each = np.concatenate((np.repeat(np.arange(len(own)), own.shape[1]), word))
            slope = np.stack([np.bincount(rows, miss[each, k], ROWS) for k in range(kinds)], axis=1) / len(part)
            past_w += slope**2
            weights += 0.3 * slope / np.sqrt(past_w)
            inner = np.setdiff1d(np.arange(len(truth) - 1), ends - 1)
            seen = np.zeros((kinds, kinds))
            np.add.at(seen, (truth[inner], truth[inner + 1]), 1)
            joint = ahead[inner][:, :, None] * np.exp(moves)[None] * (behind * level)[inner + 1][:, None, :]
            slope = (seen - (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)) / len(part)
            past_m += slope**2
            moves += 0.1 * slope / np.sqrt(past_m)
    return Model(languages, weights.astype(np.float32), moves)


def sample_lines(docs: DataFrame, text_col: str, language_col: str) -> list[tuple[str, str]]:
    """At most ``LANGUAGE_LINES`` different lines of each language, those with the smallest hashes.

    Lines of more than ``SHORT_LINE`` characters come first, as they say more; a language
    with too few of them is learned from its short lines too. Each language is
    first cut down to about twice as many lines of either kind by its number of
    different ones, so that only few lines are compared and ordered."""
    lines = docs.where(F.col(language_col).isNotNull()).select(F.explode(F.split(text_col, "\n")).alias("line"), F.col(language_col).alias("language"))
    first = F.array_join(F.slice(F.split(F.trim("line"), " "), 1, SAMPLE_WORDS), " ")
    lines = lines.select(first.alias("line"), "language").where("line != ''").withColumn("hash", F.xxhash64("line")).withColumn("short", F.length("line") <= SHORT_LINE)
    sizes = lines.groupBy("language", "short").agg(F.approx_count_distinct("hash").alias("n"))
    share = (F.col("hash").cast("double") + 2.0**63) / 2.0**64
    few = lines.join(F.broadcast(sizes), ["language", "short"]).where(share * F.col("n") <= 2 * LANGUAGE_LINES).select("language", "short", "hash", "line").distinct()
    place = F.row_number().over(Window.partitionBy("language").orderBy("short", "hash", "line"))
    chosen = few.withColumn("place", place).where(F.col("place") <= LANGUAGE_LINES)
    return [tuple(row) for row in chosen.orderBy("hash", "line", "language").select("line", "language").collect()]


def _letters(texts: pa.Array) -> np.ndarray:
    """Which texts have a letter; only those without one from A to Z are decoded."""
    data, offsets = wordhash.text_bytes(texts)
    plain = np.concatenate(([0], np.cumsum((data | 32) - ord("a") < 26)))
    out = plain[offsets[1:]] > plain[offsets[:-1]]
    for i in np.flatnonzero(~out & (np.diff(offsets) > 0)):
        out[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return out


def _predict(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                texts = batch["text"].slice(lo, hi - lo)
                found = wordhash.words(texts)
                lines = wordhash.lines(texts, found)
                filled = lines.ends > lines.begins
                ahead, behind, _ = chain_sums(emissions(found, model.weights), model.moves, lines.begins[filled], lines.ends[filled])
                each = _shares(ahead * behind)
                sums = np.concatenate((np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)))
                size = np.diff(found.firsts)
                mean = (sums[found.firsts[1:]] - sums[found.firsts[:-1]]) / np.maximum(size, 1)[:, None]
                known = _letters(texts)
                names = np.where(known, np.array(model.languages, object)[mean.argmax(axis=1)], "und")
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(lo, hi - lo) for c in batch.schema.names if c != "text"), pa.array(names, pa.string()), pa.array(np.where(known, np.clip(mean.max(axis=1), 0, 1), 0.0))],
                    names=[*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"],
                )

    return run


def predict_language(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every row's whole text: (id, lang_pred, score).

    ``score`` is the mean probability of that language over the words. A text
    that is null or has no letter is ``und`` with a score of 0. Only the text
    is looked at; rows are judged one by one, so ids may be null or repeated."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_predict(model), "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all ids, by their checksum, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Learn from the labelled rows outside the held-out quarter, then predict all rows.

    Returns (id, held_out, lang_pred, score). Without a labelled text to learn
    from, every text is ``und``."""
    lines = sample_lines(docs.where(~held_out(id_col)), text_col, language_col)
    found = predict_language(docs, fit(lines or [("", "und")]), id_col, text_col)
    return found.select(id_col, held_out(id_col).alias("held_out"), "lang_pred", "score")
