"""Quality rules: plain counts, then the likeness of a text to trusted ones.

The words and word pairs of a text are hashed to a fixed number of buckets.
One multinomial over the buckets is counted from trusted documents, another
from all. A text's score is the mean logarithm of their ratio over its words
and pairs. Texts fall into two halves, and each is scored with the counts of
the other: no text vouches for itself, so trusted ones score like others of
their kind in a corpus of any size. Everything is built from SQL functions; arrays that a function
needs for each of its elements are handed to it in a one-element array, so
that they are computed once for each text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.saved import lookup

BUCKETS = 1 << 16
# Texts that score below all but this share of the trusted ones are unlike them.
LOWEST = 0.01
MIN_WORDS = 50

_SPACE = " \t\n\x0b\x0c\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_SPACE))


def word_hashes(text: Column) -> Column:
    """The hash of every word of a text, in order; none for null."""
    flat = F.coalesce(_trimmed(text), F.lit(""))
    words = F.transform(F.split(flat, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))
    return F.when(flat == "", F.array().cast("array<long>")).otherwise(words)


def _runs(words: Column, size: int) -> Column:
    """The hash of every run of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))


def _buckets(words: Column) -> Column:
    return F.transform(F.concat(words, _runs(words, 2)), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs twice or more."""

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(
            ordered,
            lambda rows: F.filter(rows, lambda row, k: F.coalesce(row["h"] == F.get(rows, k + 1)["h"], F.lit(False)) | F.coalesce(row["h"] == F.get(rows, k - 1)["h"], F.lit(False))),
        )
        places = F.flatten(F.transform(again, lambda row: F.array(row["i"], row["i"] + 1, row["i"] + 2)))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(F.size(F.array_distinct(places)))

    return _let(_runs(words, 3), covered)


def repeated_line_count(text: Column) -> Column:
    """How many lines with a word are equal to an earlier line of the text."""
    return _let(F.filter(F.split(text, "\n"), lambda line: _trimmed(line) != ""), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def text_half(text: Column) -> Column:
    """Which half a text belongs to, 0 or 1; copies belong to the same."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def bucket_weights(docs: DataFrame) -> list[Column]:
    """The log-likelihood ratio of every bucket for the texts of each half, as constant arrays.

    ``docs`` has the columns text and trusted. The counts are those of the
    other half. Both multinomials add one to each bucket, so that none is
    impossible. All documents are counted; the counts of the buckets, whose
    number is fixed, are all that reaches the driver."""
    # The half is found before the text is taken apart: once for a text, not once for each of its words.
    halves = docs.select(F.col("trusted").cast("long").alias("good"), text_half(F.col("text")).cast("long").alias("half"), "text")
    each = halves.select("good", "half", F.explode(_let(word_hashes(F.col("text")), _buckets)).alias("bucket"))
    sums = [F.count("*").alias("all"), F.sum("good").alias("good"), F.sum("half").alias("all1"), F.sum(F.col("good") * F.col("half")).alias("good1")]
    counts = {row["bucket"]: row for row in each.groupBy("bucket").agg(*sums).collect()}

    def count(bucket: int, side: str, half: int) -> int:
        row = counts.get(bucket)
        return 0 if row is None else row[f"{side}1"] if half else row[side] - row[f"{side}1"]

    def weights(other: int) -> Column:
        sides = [[1 + count(b, side, other) for b in range(BUCKETS)] for side in ("good", "all")]
        ratio = math.log(sum(sides[1]) / sum(sides[0]))
        return F.split(F.lit(",".join(f"{math.log(good / every) + ratio:.5f}" for good, every in zip(*sides, strict=True))), ",").cast("array<double>")

    return [weights(1), weights(0)]


def _found(text: Column, weights: list[Column]) -> Column:
    """A text's number of words, how many of them are repeated, and its score."""
    own = F.when(text_half(text) == 0, weights[0]).otherwise(weights[1])

    def judged(words: Column) -> Column:
        buckets = _let(F.struct(_buckets(words).alias("at"), own.alias("of")), lambda s: F.aggregate(s["at"], F.lit(0.0), lambda total, b: total + F.get(s["of"], b)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            (buckets / F.when(F.size(words) > 0, 2 * F.size(words) - 1)).alias("score"),
        )

    return _let(word_hashes(text), judged)


def _failed(found: str) -> Column:
    return (F.col(f"{found}.n_words") < MIN_WORDS) | (100 * F.col(f"{found}.n_repeat_words") > 50 * F.col(f"{found}.n_words"))


def quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every row of ``docs``: its id, the counts below, ``score`` and ``kept``.

    n_words: runs of characters other than white space; word_chars: characters
    in them; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word that
    equal an earlier one; n_repeat_words: words in a run of three that occurs
    twice or more, the first included; base_failed: fewer than 50 words, or
    more than half of them repeated. ``score`` is the mean log-likelihood ratio,
    null without words. A text is kept if the base rules pass and it doesn't
    score below 99 % of the trusted texts that pass them; without such texts,
    the base rules decide. ``trusted`` has the ids of the trusted documents in
    its only column.

    A null or empty text has counts of 0 and fails. Rows are judged one by
    one, so repeated and null ids stay as they are."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    good = lookup(trusted.select(F.col(trusted.columns[0]).alias("__good")).where("__good is not null").distinct(), "trusted")
    plain_rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    weights = bucket_weights(plain_rows.join(good, F.col("id") == F.col("__good"), "left").select("text", F.col("__good").isNotNull().alias("trusted")))
    scores = plain_rows.join(good, F.col("id") == F.col("__good"), "left_semi").select(_found(F.col("text"), weights).alias("found"))
    threshold = scores.agg(F.percentile_approx(F.when(~_failed("found"), F.col("found.score")), LOWEST, 10000)).first()[0]
    plain = F.translate(text, _SPACE, "")
    rows = docs.select(
        F.col(f"`{id_col}`"),
        _found(text, weights).alias("found"),
        F.length(plain).cast("long").alias("word_chars"),
        (F.length(plain) - F.length(F.translate(plain, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        repeated_line_count(text).cast("long").alias("n_dup_lines"),
    )
    failed = _failed("found")
    return rows.select(
        F.col(f"`{id_col}`"),
        "found.n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "found.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("found.score") >= (-math.inf if threshold is None else threshold))).alias("kept"),
        "found.score",
    )
