"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB
connection with the input tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from foodcomp.session import build_session, ensure_checkpoint_dir

INPUT_TABLES = ["sheet_rows", "sheet_layouts", "food_groups", "nutrient_labels", "basis_suffixes",
                "synonyms", "api_keys", "api_requests", "meal_specs", "search_queries"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=8, driver_memory="8g")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="foodcomp-test-checkpoint-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "isoformat"):
        return str(v).replace("T", " ")
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns):
    res = con.sql(sql)
    names = res.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


def _key(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _floats(row):
    return [v for v in row if isinstance(v, float)]


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(_floats(a), _floats(b)))


def assert_same_rows(spark_df, con, sql, columns=None):
    """Same multiset of rows; doubles compare with a relative tolerance of 1e-9."""
    columns = columns or spark_df.columns
    a = rows_of_spark(spark_df, columns)
    b = rows_of_duck(con, sql, columns)
    only_a = a - b
    only_b = b - a
    groups: dict = {}
    for row, n in only_a.items():
        groups.setdefault(_key(row), [[], []])[0].extend([row] * n)
    for row, n in only_b.items():
        groups.setdefault(_key(row), [[], []])[1].extend([row] * n)
    bad_a, bad_b = [], []
    for left, right in groups.values():
        left.sort(key=_floats)
        right.sort(key=_floats)
        if len(left) != len(right) or not all(_close(x, y) for x, y in zip(left, right)):
            bad_a += left
            bad_b += right
    assert not bad_a and not bad_b, (
        f"spark-only {len(bad_a)} e.g. {bad_a[:3]}; duckdb-only {len(bad_b)} e.g. {bad_b[:3]}")
