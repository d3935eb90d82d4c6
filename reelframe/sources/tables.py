"""Readers for the catalogue's stored tables.

Every table is one Parquet dataset named after the table inside a folder the
caller passes in.  Reading through spark.read.parquet lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILM_RECORDS = "film_records"
CRAWL_RUNS = "crawl_runs"
LISTING_PAGES = "listing_pages"
DETAIL_PAGES = "detail_pages"
LANDED_JSON = "landed_json"
CRAWL_SHARDS = "crawl_shards"
SHARD_FETCHES = "shard_fetches"
STATE_LABELS = "state_labels"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of the catalogue."""
    return spark.read.parquet(table_path(tables_dir, name))


def film_records(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw film records; ``partitions`` spreads them over that many, for a table stored as one large row group."""
    df = read_table(spark, tables_dir, FILM_RECORDS)
    return df.repartition(partitions, "record_id") if partitions else df


def detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched detail pages."""
    return read_table(spark, tables_dir, DETAIL_PAGES)


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched listing pages."""
    return read_table(spark, tables_dir, LISTING_PAGES)


def landed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw JSON bodies."""
    return read_table(spark, tables_dir, LANDED_JSON)
