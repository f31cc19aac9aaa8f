"""Every job with a SQL statement beside it, compared with DuckDB."""

import math

import pytest

from keyflow.plans import reference_sql, transactions, words
from keyflow.testing import duckdb_query


def test_account_features_match_sql(spark, small_root, odd_root):
    """Means of a few amounts lie halfway between two rounded values too often to be compared after rounding."""
    for root in (small_root, odd_root):
        job = transactions.account_features(spark, root)
        table = duckdb_query(root, reference_sql("transaction_feature_job")).select(job.columns).to_pylist()
        expected = {row["seq"]: row for row in table}
        rows = [row.asDict() for row in job.collect()]
        assert len(rows) == len(table) and {row["seq"] for row in rows} == set(expected)
        for row in rows:
            for name, value in row.items():
                other = expected[row["seq"]][name]
                if isinstance(value, float) and isinstance(other, float):
                    assert math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-12) or (math.isnan(value) and math.isnan(other))
                else:
                    assert value == other, (row["seq"], name)
