"""Shared fixtures: one local Spark session and access to the test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import decimal
import math
import os
import sys
import tempfile
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="starforge-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return folder


def normalise(value):
    """A hashable, engine-neutral form of one cell for multiset comparison."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float("{:.9g}".format(value))
    if isinstance(value, decimal.Decimal):
        return float("{:.9g}".format(float(value)))
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(
            "CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')".format(t=t, d=tables_dir)
        )
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rows_of(rel.fetchall())


def assert_same_rows(df, sql: str, tables_dir: str, tables: list[str]) -> None:
    """The Spark result equals the SQL result as a multiset of rows, by column name."""
    cols, expected = duckdb_rows(sql, tables_dir, tables)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    got = rows_of(df.select(*cols).collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, "missing {} / extra {}: e.g. {} / {}".format(
        sum(missing.values()), sum(extra.values()), list(missing)[:3], list(extra)[:3]
    )
