"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and repeated
keys).  It has no default.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


def tables(name: str) -> str:
    return str(DATA_DIR / name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skarv-checkpoints-"))
    yield session


@pytest.fixture()
def table_dir(tmp_path):
    """A folder to write small hand-made input tables into."""
    return tmp_path
