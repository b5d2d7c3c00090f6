"""Shared fixtures: one local Spark session and the input folders.

The folder holding the sf0.001, sf0.01 and sf0.1 inputs comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from hirespark.session import build_session, ensure_checkpoint_dir


def data_dir(*parts: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, *parts)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="hirespark-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="hirespark-test-")
