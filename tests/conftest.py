"""Shared fixtures: a local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="countylens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("countylens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(_data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test tables")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(data_dir, name)}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(frame) -> list[tuple]:
    """Rows of a Spark or pandas frame as sorted tuples with NaN as None."""
    if isinstance(frame, DataFrame):
        frame = frame.toPandas()
    frame = frame.astype(object).where(pd.notna(frame), None)
    rows = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual, expected, tol: float = 1e-9) -> None:
    """Equal multisets of rows; floats compared with a relative tolerance."""
    a, b = rows_of(actual), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol), (ra, rb)
            else:
                assert x == y, (ra, rb)


def assert_matches_sql(spark_df: DataFrame, data_dir: str, sql: str, tol: float = 1e-9) -> None:
    """The query's rows equal those of reference SQL run by DuckDB."""
    expected = duck(data_dir).execute(sql).df()
    actual = spark_df.toPandas()
    assert_same_rows(actual, expected[list(actual.columns)], tol)
