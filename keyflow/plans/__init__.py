"""Ready-made jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement ``name.sql`` kept beside the jobs.

    The statements state independently, in plain SQL over the same tables,
    what a job returns; the tests compare each job with its statement.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
