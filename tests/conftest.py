"""Shared fixtures: one local Spark session and the test feed folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` feed sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = (
    "raw_customers", "raw_transactions", "raw_customer_activity", "raw_support_tickets",
    "customer_changes", "retention_interventions", "churn_labels", "intervention_outcomes",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnwise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("churnwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.churnwise.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every feed of ``folder`` as a view."""
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
