"""Tokenizer: the delimiter rule, against fixtures and a model of the JVM's split."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions.tokens import split_lines, tokenize

CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("it's", ["it", "s"]),
    ("a|b\tc", ["a", "b", "c"]),
    ("A a,", ["A", "a,"]),
    ("foo \r", ["foo", "\r"]),
    ("x y z", ["x y", "z"]),
    (None, []),
]


def jvm_split(text):
    """String.split with the four delimiters: trailing empty tokens removed."""
    if text is None:
        return []
    parts = re.split(r"[\t|' ]", text)
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = df.select("i", tokenize("value").alias("t")).collect()
    return [r.t for r in sorted(rows, key=lambda r: r.i)]


def test_fixture_cases(spark):
    got = tokens_of(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="a\t|' \r é", max_size=6), min_size=1, max_size=25))
def test_matches_jvm_split(spark, values):
    assert tokens_of(spark, values) == [jvm_split(v) for v in values]


def test_split_lines(spark):
    texts = ["a\nb", "a\n", "a\n\n", "", "\n", None, "x\r\ny"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.l for r in sorted(df.select("i", split_lines("text").alias("l")).collect(), key=lambda r: r.i)]
    assert got == [["a", "b"], ["a"], ["a", ""], [""], [""], [], ["x\r", "y"]]


def test_posexplode_positions(spark):
    df = spark.createDataFrame([(1, " a|b")], "seq long, value string")
    rows = df.select(F.posexplode(tokenize("value"))).collect()
    assert [(r.pos, r.col) for r in rows] == [(0, ""), (1, "a"), (2, "b")]
