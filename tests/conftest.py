"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    # Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("feedlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None):
        # Tests only: a scratch folder when the session names none.
        scratch = tempfile.mkdtemp(prefix="feedlens-tests-")
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_views():
    """Open DuckDB connections with every table of a data folder as a view."""
    import duckdb

    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for name in sorted(os.listdir(folder)):
                if name.endswith(".parquet"):
                    view = name[: -len(".parquet")]
                    con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
            cache[folder] = con
        return cache[folder]

    return connect
