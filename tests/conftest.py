"""Shared fixtures: one local Spark session, the test table folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tallyho.session import build_session

TABLES = ("score_messages", "user_histories", "checked_histories", "segment_rules", "text_lines", "json_lines",
          "topic_records")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyho-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "tallyho-tests", "local[4]",
        {"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": f"{scratch}/checkpoints",
         "spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.driver.memory": "4g",
         "spark.tallyho.spreadScans": "true"})  # the test tables are single files
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def duck_views(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{base_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
