"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["film_records", "crawl_runs", "listing_pages", "detail_pages", "landed_json", "crawl_shards", "shard_fetches",
          "state_labels"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[8]")
               .appName("reelframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def assert_same_rows(spark_df, duck_con, sql, ordered=False):
    got = norm_rows([tuple(r) for r in spark_df.collect()])
    exp = norm_rows(duck_con.execute(sql).fetchall())
    if not ordered:
        got = sorted(got, key=repr)
        exp = sorted(exp, key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    if got != exp:
        diff_a = [r for r in got if r not in set(exp)][:5]
        diff_b = [r for r in exp if r not in set(got)][:5]
        raise AssertionError(f"rows differ; only in Spark: {diff_a}; only in SQL: {diff_b}")
