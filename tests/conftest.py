"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("shoppers", "purchases", "purchase_lines", "products", "login_history",
          "campaign_engagement", "support_tickets", "sales_archive",
          "campaigns", "signin_attempts")


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shopscope-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("shopscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def duckdb_over(folder: str):
    """A DuckDB connection with one view per table, named as the table."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb_over(root)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_root():
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return data_root("odd")


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    con = duckdb_over(odd_root)
    yield con
    con.close()
