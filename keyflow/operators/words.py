"""Word counting over text lines: tokens, totals, running counts and sketches.

Tokens come from ``keyflow.functions.tokens.tokenize`` (JVM-side array
expressions), are flattened with ``posexplode`` and counted with partial
aggregation before the shuffle, so a word that makes up a large share of all
tokens is pre-counted in every task instead of piling up in one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.timecols import bucket_start, floor_div, shift, to_micros, utc_day
from keyflow.functions.tokens import split_lines, tokenize
from keyflow.operators.keyed import running_aggregates


def token_arrays(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per line: ``seq`` and its ``tokens`` array."""
    return lines.select("seq", tokenize(value).alias("tokens"))


def line_tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``seq``, 0-based ``pos``, ``word``, ``one`` = 1, plus ``keep`` columns."""
    return lines.select("seq", *keep, F.posexplode(tokenize(value)).alias("pos", "word")).select(
        "seq", "pos", "word", F.lit(1).alias("one"), *keep
    )


def word_counts(tokens: DataFrame) -> DataFrame:
    """``word``, ``count`` over a token table (column ``word``)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(tokens: DataFrame, block_lines: int = 1_000_000) -> DataFrame:
    """For every occurrence in (seq, pos) order, the running count of its word.

    Occurrences are blocked into ranges of ``block_lines`` line counters so a
    frequent word is counted by many tasks; each block adds the totals of the
    word's earlier blocks.
    """
    out = running_aggregates(
        tokens.select("seq", "pos", "word"),
        keys=["word"],
        order=["seq", "pos"],
        block=floor_div(F.col("seq"), block_lines),
        count="count",
    )
    return out.select("seq", "pos", "word", "count")


# Words are counted in line order for so many line counters in one place.
BLOCK_LINES = 10_000


def lines_in_blocks(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``block``, ``seq``, ``value``, with each range of ``block_lines`` line counters in one partition."""
    # With a given number of partitions they stay as they are, and nothing grouped by block is shuffled again.
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.select(floor_div(F.col("seq"), block_lines).alias("block"), "seq", "value").repartition(parts, "block")


def block_word_counts(blocks: DataFrame) -> DataFrame:
    """``block``, ``word``, ``count`` over ``lines_in_blocks``."""
    return blocks.select("block", F.explode(tokenize("value")).alias("word")).groupBy("block", "word").agg(F.count(F.lit(1)).alias("count"))


def _counting_on() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Numbers the words of a block's lines in order, each from its count in ``starts`` on."""

    def count(lines: pa.Table, starts: pa.Table) -> pa.Table:
        lines = lines.sort_by("seq")
        tokens = lines["tokens"].combine_chunks()
        words, line = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
        place = np.arange(len(words))
        line_start = np.cumsum(pc.list_value_length(tokens).to_numpy()) - pc.list_value_length(tokens).to_numpy()
        word = pc.index_in(words, starts["word"].combine_chunks()).to_numpy()
        # Sorted by word, occurrences keep their order, and their distance from the word's first is their number.
        by_word = np.argsort(word, kind="stable")
        first = np.flatnonzero(np.diff(word[by_word], prepend=-1))
        number = np.empty_like(place)
        number[by_word] = place - np.repeat(first, np.diff(first, append=len(words))) + 1
        pos = (place - line_start[line]).astype("int32")
        return pa.table({"seq": lines["seq"].take(line), "pos": pos, "word": words, "count": number + starts["count"].to_numpy()[word]})

    return count


def running_counts_by_block(blocks: DataFrame, counts: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``running_word_counts`` of ``lines_in_blocks``, without a shuffle or sort of single words.

    ``counts`` are their ``block_word_counts``. Summed up they tell what each word had
    before a block, which is sent to the block's lines. ``before`` has the
    ``count`` that words start with.
    """
    earlier = Window.partitionBy("word").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("block", "word", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("count"))
    if before is not None:
        starts = starts.join(before.withColumnRenamed("count", "_before"), "word", "left").select(
            "block", "word", (F.col("count") + F.coalesce("_before", F.lit(0))).alias("count")
        )
    tokens = blocks.select("block", "seq", tokenize("value").alias("tokens"))
    return tokens.groupBy("block").cogroup(starts.withColumnRenamed("block", "of").groupBy("of")).applyInArrow(_counting_on(), "seq long, pos int, word string, count long")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: rank by count descending, then by word
    in binary (code point) order. Only ``k`` rows reach the ranking window."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


def trending_words(lines: DataFrame, k: int = 20, time_col: str = "arrival_ts") -> DataFrame:
    """Per UTC day but the first, the ``k`` words whose count rose most over the day before.

    ``day``, ``rank``, ``word``, ``count``, ``previous`` (0 if the word didn't occur);
    ties go by word in code point order, and words that didn't rise are left
    out. Each count is sent to its own day and, as the previous one, to the
    next, so no day is joined with another. Spark keeps the first ``k`` words of
    every task before it ranks a day, however many words the day has.
    """
    days = lines.select(utc_day(time_col).alias("day"), "value")
    counts = days.select("day", F.explode(tokenize("value")).alias("word")).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(
        F.struct("day", F.col("n").alias("count"), F.lit(0).cast("long").alias("previous")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("count"), F.col("n").alias("previous")),
    )
    rises = counts.select("word", F.inline(both)).groupBy("day", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    first = days.agg(F.min("day")).scalar()
    order = Window.partitionBy("day").orderBy((F.col("count") - F.col("previous")).desc(), "word")
    rising = rises.filter((F.col("count") > F.col("previous")) & (F.col("day") > first))
    return rising.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("day", "rank", "word", "count", "previous")


def windowed_word_counts(lines: DataFrame, window: str = "1 hour", time_col: str = "arrival_ts") -> DataFrame:
    """Occurrences per epoch-aligned tumbling window of ``time_col`` and word."""
    size = to_micros(window)
    toks = lines.select(bucket_start(time_col, size).alias("window_start"), F.explode(tokenize("value")).alias("word"))
    return (
        toks.groupBy("window_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("window_start", shift("window_start", size).alias("window_end"), "word", "count")
    )


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """One row: distinct ``words``, token occurrences ``tokens``, non-null ``lines``.

    One pass: every line yields its tokens (or one empty marker row), and a
    single aggregate counts distinct words (planned as a partial, distributed
    distinct aggregation), token rows and lines.
    """
    rows = lines.select(
        F.col("value").isNotNull().alias("present"),
        F.posexplode_outer(tokenize("value")).alias("pos", "word"),
    )
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.agg(
        F.count_distinct("word").alias("words"),
        F.count("word").alias("tokens"),
        F.count_if(F.col("present") & first_of_line).cast("long").alias("lines"),
    )


def approx_vocabulary(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words; memory does not grow with
    the vocabulary."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"))


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line of every document: ``seq`` = doc id, ``line_no``, ``value``."""
    return docs.select(F.col("doc_id").alias("seq"), F.posexplode(split_lines("text")).alias("line_no", "value"))


# Heavy hitters: Misra-Gries summaries per partition, merged in Spark.

_SUMMARY = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def _misra_gries(capacity: int):
    """Per-partition summary with at most ``capacity`` counters.

    Each Arrow batch is counted exactly and merged into the running summary;
    when more than ``capacity`` words remain, the (capacity+1)-th largest
    counter is subtracted from all and non-positive counters are dropped.
    Every estimate then lies in [true - n/(capacity+1), true] for the n
    tokens the partition saw, and memory stays bounded by the capacity and
    the batch size.
    """

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            if pdf.empty:
                continue
            merged = summary.add(pdf["word"].value_counts(dropna=False), fill_value=0).astype("int64")
            if len(merged) > capacity:
                cut = merged.nlargest(capacity + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            summary = merged
        if len(summary):
            yield pd.DataFrame({"word": summary.index.astype(object), "count": summary.values.astype("int64")})

    return summarise


def heavy_hitters(tokens: DataFrame, share: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with bounded memory.

    Every word with count >= share*N is reported, none with count <
    (share-error)*N, and each estimate is within error*N of the truth.
    Partitions build Misra-Gries summaries of ``ceil(1/error)`` counters,
    each under-counting by at most its tokens/(capacity+1); Spark sums the
    summaries per word, so a summed estimate under-counts by at most
    N/(capacity+1) < error*N, and keeps the words at or above (share-error)*N.
    """
    import math

    capacity = math.ceil(1.0 / error)
    summaries = tokens.select("word").mapInPandas(_misra_gries(capacity), _SUMMARY)
    summed = summaries.groupBy("word").agg(F.sum("count").cast("long").alias("est_count"))
    total = tokens.agg(F.count(F.lit(1)).alias("n")).scalar()
    return summed.filter(F.col("est_count") >= F.lit(share - error) * total)


def keywords(docs: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The ``k`` words that tell each document from others of its language.

    ``count`` is a word's number in the document, ``df`` the number of the language's documents
    with it. The score is count * ln(N / df), to 6 decimals, with N the language's documents
    that have a word at all; words of all of them are left out. Ties go by word in
    code point order. Empty tokens are no words, and null is a language of its
    own. A document's words are counted where it is read, so a frequent word is
    one small row for each document, and these are sent twice: by word, then by document.
    """
    words = F.filter(F.flatten(F.transform(split_lines(text_col), tokenize)), lambda word: word != "")
    counts = docs.select(F.col(id_col), F.col(group_col).alias("_group"), F.sort_array(words).alias("_words"))
    # In sorted words, the last place of each less that of the word before is its number.
    last = F.filter(F.sequence(F.lit(1), F.size("_words")), lambda i: ~F.get("_words", i).eqNullSafe(F.get("_words", i - 1)))
    counts = counts.filter(F.size("_words") > 0).withColumn("_last", last)
    number = F.transform("_last", lambda end, i: F.struct(F.get("_words", end - 1).alias("word"), (end - F.coalesce(F.get("_last", i - 1), F.lit(0))).cast("long").alias("count")))
    # All of a word's documents then meet in one place, where repeated ids also become one.
    counts = counts.select(id_col, "_group", F.inline(number)).repartition("_group", "word")
    counts = counts.groupBy(id_col, "_group", "word").agg(F.sum("count").alias("count"))
    sizes = docs.filter(F.size(words) > 0).groupBy(F.col(group_col).alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    spread = counts.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("_group", "word")))
    scored = spread.join(F.broadcast(sizes), F.col("_group").eqNullSafe(F.col("_of"))).filter(F.col("df") < F.col("_n"))
    scored = scored.withColumn("score", F.round(F.col("count") * F.log(F.col("_n") / F.col("df")), 6))
    order = Window.partitionBy(id_col).orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(id_col, "rank", "word", "count", "df", "score")
