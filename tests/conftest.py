"""Shared fixtures: a local Spark session, the test table folders and DuckDB."""

from __future__ import annotations

import datetime
import os
import sys
import tempfile

import pandas as pd
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="farewatch-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("farewatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="farewatch-case-")


TABLES = ["airports", "search_plans", "provider_responses", "fare_messages", "fare_quotes", "stored_prices"]


def duck(folder: str):
    """A DuckDB connection with the folder's tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    """Comparable frame: UTC-naive timestamps, rounded floats, sorted rows."""
    out = pdf.copy()
    for col in out.columns:
        s = out[col]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = s.astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(s):
            out[col] = s.round(6)
        elif s.dtype == object:
            out[col] = s.map(lambda v: pd.Timestamp(v) if isinstance(v, (datetime.date, datetime.datetime)) else v)
    out = out.astype(object).where(out.notna(), None)
    cols = list(out.columns)
    out = out.sort_values(cols, key=lambda c: c.map(lambda v: (v is None, str(v))), ignore_index=True)
    return out


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas with timestamps as UTC wall clock."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(left: pd.DataFrame, right: pd.DataFrame):
    left, right = normalize(left), normalize(right)
    assert list(left.columns) == list(right.columns)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    pd.testing.assert_frame_equal(left, right, check_dtype=False)
