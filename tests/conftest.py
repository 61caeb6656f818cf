"""Shared fixtures: one local Spark session pinned to UTC, the test data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest

from strata.session import build_session

TABLES = [
    "bronze_votes", "bronze_posts", "post_reload", "silver_posts_current", "silver_votes_current",
    "gold_vote_stats_current", "bronze_files", "vote_files",
]


def pytest_configure(config):
    # Python renders Spark timestamps in the process's zone; keep it UTC like the sessions.
    os.environ["TZ"] = "UTC"
    time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="strata-tests-"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture
def scratch(spark):
    """A fresh folder for one test's writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
