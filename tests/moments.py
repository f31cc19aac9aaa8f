"""Times used by the tests: seconds after 2024-01-01 00:00:00 UTC."""

import datetime as dt

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """A time ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return T0 + dt.timedelta(seconds=seconds)


def seconds_of(ts: dt.datetime) -> float:
    """Seconds from 2024-01-01 UTC of a collected timestamp (naive means UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - T0).total_seconds()
