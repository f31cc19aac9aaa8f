"""Word count jobs over the text line table and the shared documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import words as W
from keyflow.sources.tables import documents, text_lines


def tokens_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Every line's array of tokens under the delimiter rule."""
    return W.token_arrays(text_lines(spark, root))


def tokens_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per token with its line and 0-based position."""
    return W.line_tokens(text_lines(spark, root))


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return W.word_counts(W.line_tokens(text_lines(spark, root)))


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """For every occurrence in line order, the word's count so far."""
    return W.running_word_counts(W.line_tokens(text_lines(spark, root)))


def most_frequent(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their rank."""
    return W.top_words(totals(spark, root), k)


def hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per hourly window of line arrival."""
    return W.windowed_word_counts(text_lines(spark, root), "1 hour", "arrival_ts")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct words, tokens and lines."""
    return W.vocabulary_size(text_lines(spark, root))


def vocabulary_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-memory estimate of the number of distinct words."""
    return W.approx_vocabulary(W.line_tokens(text_lines(spark, root)))


def frequent_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of at least 0.1% of all tokens, found with bounded memory."""
    return W.heavy_hitters(W.line_tokens(text_lines(spark, root)), share=0.001, error=0.0002)


def document_totals(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the documents, each split into lines, then tokens."""
    return W.word_counts(W.line_tokens(W.document_lines(documents(spark, root))))


def rising_words(spark: SparkSession, root: str) -> DataFrame:
    """The 20 words of each day that were used more than the day before by most."""
    return W.trending_words(text_lines(spark, root), k=20)


def document_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that characterise each document best within its language."""
    return W.keywords(documents(spark, root), k=10)
