"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["statement_lines", "trades", "workbook_rows", "charge_sessions", "brand_pairs",
          "order_details", "order_headers", "customers", "payments", "products",
          "product_lines", "employees", "dividends", "broker_ledger"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fintally-test-")
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same_rows(df, con, sql: str) -> None:
    got = rows_of(df)
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"{sum(got.values())} rows vs {sum(want.values())}; "
        f"only in Spark: {list(only_got)[:3]}; only in reference: {list(only_want)[:3]}")
