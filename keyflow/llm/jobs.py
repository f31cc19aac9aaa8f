"""The operators of this package applied to a folder of tables, with the settings for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.decontamination import benchmark_passages
from keyflow.llm.language import languages
from keyflow.llm.line_dedup import repeated_lines
from keyflow.llm.mixing import mix_sources, tempered_weights
from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.packing import packed_sequences
from keyflow.llm.quality import quality
from keyflow.llm.relevance import relevance
from keyflow.llm.token_counts import load_pieces, token_counts
from keyflow.llm.warc import archived_pages
from keyflow.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def trusted_ids(spark: SparkSession, root: str) -> DataFrame:
    """The documents labelled as good and not toxic."""
    return _table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated so that sources weigh by the square root of their size, in random order."""
    docs = _table(spark, root, "documents")
    return mix_sources(docs, tempered_weights(docs, power=0.5))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, with the item."""
    return benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def target_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Every document's difference of losses between a model of trusted documents and one of all."""
    return relevance(_table(spark, root, "documents"), trusted_ids(spark, root))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, however short, or a longer one but for one word."""
    return repeated_lines(_table(spark, root, "documents"), min_words=1).withColumnsRenamed({"doc": "doc_id", "of_doc": "of_doc_id"})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return quality(_table(spark, root, "documents"), trusted_ids(spark, root))


def document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The number of tokens of every document.

    ``model`` is a SentencePiece file; by default the one in the folder that
    the environment variable TOKENIZER_DIR names."""
    return token_counts(_table(spark, root, "documents"), load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every web page as archived in WARC files and read back."""
    return archived_pages(_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return languages(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids.

    ``tokenizer`` is the file of a byte-level BPE tokenizer; by default the one in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = packed_sequences(_table(spark, root, "documents"), file.read())
    length = F.call_function("div", F.octet_length("ids"), F.lit(4))
    return pieces.select("doc_id", "start", length.cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
