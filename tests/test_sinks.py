"""Sinks: text round trips, JDBC on embedded Derby, versioned keyed tables."""

import tempfile
import uuid
from keyflow.plans.merges import lines_batch_id

from moments import at


def test_batches_of_lines_are_told_apart_by_contents(spark):
    columns = "seq long, value string"
    rows = [(1, "a b"), (2, "c"), (3, None)]
    name = lines_batch_id(spark.createDataFrame(rows, columns))
    assert name == lines_batch_id(spark.createDataFrame(rows[::-1], columns))
    assert name != lines_batch_id(spark.createDataFrame([(1, "a b"), (2, "d"), (3, None)], columns))
    assert lines_batch_id(spark.createDataFrame([], columns)) == "lines:None:None:0"
