"""Shared fixtures: one local Spark session and DuckDB connections over the test tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table sets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from tidemark.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


# The small scale and the copy with NULLs, repeated rows and repeated keys.
SMALL_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def duck():
    from tests.oracle import duck_for

    cache: dict[str, object] = {}

    def get(folder: str):
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]

    return get
