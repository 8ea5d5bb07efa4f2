"""Shared fixtures: one local Spark session, the data folder and a DuckDB connection over it."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from marketlake.session import build_session

    scratch = tempfile.mkdtemp(prefix="marketlake-tests-")
    session = build_session(
        "local[4]",
        app_name="marketlake-tests",
        shuffle_partitions=4,
        extra_conf={"spark.ui.enabled": "false", "spark.local.dir": scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def work_dir(spark) -> str:
    from marketlake.session import new_work_dir

    return new_work_dir(spark, "test").removeprefix("file:")
