"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from gridcast.session import build_session

TABLES = ["race_results", "races", "drivers", "constructors", "circuits", "api_payloads", "race_inputs", "model_scores"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="gridcast-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridcast-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(canon(x) for x in r) for r in rel.fetchall()]


def _is_float(x) -> bool:
    return isinstance(x, float)


def key(row: tuple) -> tuple:
    """Sort rows by their exact values first and their rounded floats last."""
    exact = tuple((x is None, str(x)) for x in row if not _is_float(x) and not isinstance(x, tuple))
    approx = tuple((x is None, x if _is_float(x) else str(x)) for x in row if _is_float(x) or isinstance(x, tuple))
    return exact + tuple((a, b) for a, b in approx)


def assert_same_rows(spark_df, con, sql: str) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert spark_df.columns == cols
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected)
    g = sorted(got, key=key)
    e = sorted(expected, key=key)
    for a, b in zip(g, e):
        assert _close(a, b), (a, b)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b
