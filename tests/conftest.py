"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the small
``odd`` set with nulls, repeats and repeated keys) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shelfwise-test-")
    session = build_session("local[*]", 8, app_name="shelfwise-tests",
                            extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh folder for tables a test writes."""
    return str(tmp_path)


@pytest.fixture(scope="module")
def rng():
    return random.Random(3)


def as_dicts(df, *, sort_by=None):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    if sort_by:
        rows.sort(key=lambda r: tuple(r[k] for k in sort_by))
    return rows
