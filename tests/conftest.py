"""Shared fixtures: one local Spark session, the test data folder, a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import DataFrame, Row

from newsdesk.session import build_session
from newsdesk.sources.tables import TABLES, table_path


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="newsdesk-test-")


@pytest.fixture(scope="session")
def spark(scratch: str):
    session = build_session(
        master="local[*]",
        app_name="newsdesk-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, digits: int):
    if isinstance(value, Row):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    return value


def _sort_key(row):
    return tuple((v is not None, repr(type(v)), repr(v)) for v in row)


def rows_of(df: DataFrame, digits: int = 6) -> list[tuple]:
    return sorted((_norm(r, digits) for r in df.collect()), key=_sort_key)


def assert_same_rows(df: DataFrame, expected: list[tuple], digits: int = 6) -> None:
    got = rows_of(df, digits)
    want = sorted((_norm(r, digits) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
