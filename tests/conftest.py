"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table sets.
"""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_AND_DELIVERY_TABLES = (
    "ods_order_items", "ods_orders", "ods_products", "ods_product_category_translation", "ods_customers",
    "ods_sellers", "ods_order_payments", "ods_order_reviews", "ods_geolocation", "delivery_archives", "landed_files",
)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("salesmix-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmix-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> Path:
    """A fresh folder for one test's files."""
    return Path(tempfile.mkdtemp(prefix="run-"))


def duck_rows(tables_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB ``sql`` with the raw tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    for t in RAW_AND_DELIVERY_TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    return [c[0] for c in con.description], rows


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, columns: list[str], expected: list[tuple]) -> None:
    """The DataFrame has exactly these columns and, in any order, these rows."""
    assert df.columns == columns
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
