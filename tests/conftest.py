"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _build_session(*args, **kwargs):
    from draftlens.session import build_session
    return build_session(*args, **kwargs)


@pytest.fixture(scope="session")
def spark():
    session = _build_session("draftlens-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="draftlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])
