"""Mixing to target weights: shares, repeatability and Poisson counts."""

import math
from collections import Counter

from pyspark.sql import functions as F

from keyflow.llm.mixing import mix_sources, tempered_weights


def documents(spark, n=6000):
    source = F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 10 == 1, F.lit(None)).when(F.col("id") % 10 == 2, "unused").otherwise("b")
    return spark.range(n).select(F.col("id").alias("doc_id"), F.lpad("id", 10, "x").alias("text"), source.alias("source"), F.lit(1).alias("repeat"))


def test_shares_follow_the_weights(spark):
    docs = documents(spark)
    weights = spark.createDataFrame([("a", 6.0), ("b", 3.0), (None, 1.0), ("unused", 0.0), ("unknown", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, size=2.0)
    assert mixed.columns == [*docs.columns, "repeat_"]
    rows = mixed.collect()
    total, by = len(rows), Counter(r.source for r in rows)
    assert abs(total - 12000) < 5 * math.sqrt(12000 * 3)
    for source, share in (("a", 0.6), ("b", 0.3), (None, 0.1)):
        assert abs(by[source] / total - share) < 0.03
    assert by["unused"] == 0 and by["unknown"] == 0
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5), weights, size=2.0).collect()), key=str)
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_counts_have_a_poisson_distribution(spark):
    docs = documents(spark).withColumn("source", F.lit("all"))
    for rate in (0.3, 4.0, 900.0):
        sample = docs if rate < 10 else docs.limit(40)
        n = sample.count()
        counts = [r["count"] for r in mix_sources(sample, tempered_weights(sample), size=rate).groupBy("doc_id").count().collect()]
        counts += [0] * (n - len(counts))
        mean = sum(counts) / n
        assert abs(mean - rate) < 5 * math.sqrt(rate / n)
        assert 0.4 < sum((c - mean) ** 2 for c in counts) / n / rate < 1.9
        if rate == 0.3:
            assert abs(counts.count(0) / n - math.exp(-rate)) < 0.03


def test_rows_come_in_random_order(spark):
    ids = [r.doc_id for r in mix_sources(documents(spark), tempered_weights(documents(spark))).collect()]
    rising = sum(a < b for a, b in zip(ids, ids[1:]))
    assert abs(rising / len(ids) - 0.5) < 0.05


def test_a_tiny_source_can_be_repeated_very_often(spark):
    docs = spark.createDataFrame([(1, "x" * 10, "tiny"), (2, "y" * 10_000_000, "large"), (3, None, "tiny"), (4, "", None)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("tiny", 1.0), ("large", 1.0), (None, 1e-9)], "source string, weight double")
    counts = {r.doc_id: r["count"] for r in mix_sources(docs, weights, size=0.4).groupBy("doc_id").count().collect()}
    for doc in (1, 3):  # a null text follows its source
        assert abs(counts[doc] - 200_000) < 5 * math.sqrt(200_000)
