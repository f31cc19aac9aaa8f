"""From raw documents to a training mix, in five stages.

Every stage is a function of the session, the documents that the stage before
kept, and the folder of tables. It decides on all of them and returns those
that stay; its result is written before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.decontamination import benchmark_passages
from keyflow.llm.jobs import trusted_ids
from keyflow.llm.line_dedup import without_repeated_lines
from keyflow.llm.mixing import mix_sources, tempered_weights
from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.quality import quality
from keyflow.llm.saved import lookup, saved
from keyflow.sources.tables import documents, table_path


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the given ids; those without an id stay."""
    return docs.join(lookup(ids, name), "doc_id", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    # A filter on the verdict would compute it anew, with a second copy of the model in the plan.
    judged = saved(quality(docs, trusted_ids(spark, sf_dir)).select("doc_id", "kept"), "verdicts")
    return _without(docs, judged.where("not kept").select("doc_id"), "rejected")


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; a document without any other line goes."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept").select("doc_id"), "copies")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark.

    Items of up to four words don't count: a document may hold them by chance."""
    leaks = benchmark_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), shortest=5)
    return _without(docs, leaks.select("doc_id").distinct(), "leaks")


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh by the square root of their size, in random order."""
    return mix_sources(docs, tempered_weights(docs, power=0.5))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("lines", fresh_lines),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
