import os

import pytest

from keyflow.operators import keyed
from keyflow.session import build_session

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(DATA, "sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    path = os.path.join(DATA, "odd")
    if not os.path.isdir(path):
        pytest.skip("no table copy with odd rows")
    return path


@pytest.fixture(autouse=True)
def few_rows_make_a_key_hot(monkeypatch):
    """Small tables then have both kinds of keys: whole ones and ones cut into blocks."""
    monkeypatch.setattr(keyed, "HOT_ROWS", 5)
