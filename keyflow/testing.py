"""Helpers to compare a job's DataFrame with an independent SQL statement.

The SQL runs in DuckDB over the same parquet tables, registered as views under
their table names. Results are compared as multisets after normalising
values: times become UTC epoch microseconds, dates ISO text, arrays tuples,
and doubles are compared with a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import pandas as pd


def duckdb_query(root: str, sql: str):
    """Run ``sql`` in DuckDB over every parquet table of ``root``; an Arrow table.

    Arrow keeps null and NaN apart, which a pandas frame would merge."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.tz_convert("UTC").value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return tuple(_norm(x, digits) for x in seq)
        return _norm(seq, digits)
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, int):
        return int(v)
    return v


def normalise_rows(rows, columns: list[str], digits: int = 9) -> Counter:
    out = Counter()
    for r in rows:
        vals = []
        for c in columns:
            x = r[c]
            try:
                if not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x) and not (isinstance(x, float) and math.isnan(x)):
                    x = None
            except (TypeError, ValueError):
                pass
            vals.append(_norm(x, digits))
        out[tuple(vals)] += 1
    return out


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def expected_rows(expected) -> tuple[list[str], list[dict]]:
    if isinstance(expected, pd.DataFrame):
        return list(expected.columns), expected.to_dict(orient="records")
    return list(expected.column_names), expected.to_pylist()


def assert_same_rows(spark_df, expected, digits: int = 9, columns: list[str] | None = None) -> None:
    """Assert the DataFrame and the expected rows (pandas or Arrow) are equal as multisets."""
    cols = columns or list(spark_df.columns)
    exp_cols, exp_rows = expected_rows(expected)
    assert set(cols) <= set(exp_cols), f"columns differ: {spark_df.columns} vs {exp_cols}"
    got = normalise_rows(spark_rows(spark_df.select(*cols)), cols, digits)
    want = normalise_rows(exp_rows, cols, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
