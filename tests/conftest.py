"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tickstats import build_session

TABLES = ("tick_history", "markets", "fetch_runs", "quote_responses", "snapshot_rows")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickstats-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((v is None, "NaN" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((v is None, str(v)))
    return tuple(out)


def assert_same_rows(actual, expected):
    """Multiset equality of row tuples, floats compared with a relative tolerance."""
    actual = sorted((tuple(r) for r in actual), key=_sort_key)
    expected = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if all(len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)) for a, e in zip(actual, expected)):
        return
    unmatched = list(expected)
    for row in actual:
        for i, cand in enumerate(unmatched):
            if len(cand) == len(row) and all(_same(x, y) for x, y in zip(row, cand)):
                del unmatched[i]
                break
        else:
            raise AssertionError(f"row {row} not expected; e.g. expected {unmatched[:3]}")
