"""Runnable jobs on record, page and crawl health, approximate statistics and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import approx as A
from reelframe.operators import clean as clean_ops
from reelframe.operators import crawls as CR
from reelframe.operators import records as REC
from reelframe.operators import titles as T
from reelframe.plans.reports import clean_table
from reelframe.sources import outputs
from reelframe.sources.tables import (CRAWL_RUNS, CRAWL_SHARDS, DETAIL_PAGES, LISTING_PAGES, SHARD_FETCHES, film_records,
                                      read_table)


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.redelivered_records(film_records(spark, tables_dir))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.late_record_report(film_records(spark, tables_dir))


def daily_scrape_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.daily_scrape_activity(film_records(spark, tables_dir))


def repeated_listings_per_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.repeated_listings_per_crawl(film_records(spark, tables_dir))


def placeholder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.placeholder_counts(film_records(spark, tables_dir))


def raw_record_validation(spark: SparkSession, tables_dir: str, prefix: str = "checked_") -> DataFrame:
    """Check every record; flagged ones also go to the table ``quarantined_records`` behind ``prefix``."""
    recs = REC.distinct_records(film_records(spark, tables_dir))
    return REC.split_validated(REC.raw_record_validation(clean_ops.clean_films(recs, keep=("record_id", "name"))), prefix)


def field_loss_per_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.field_loss_per_crawl(film_records(spark, tables_dir))


def landing_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.landing_latency_quantiles(film_records(spark, tables_dir))


def _pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, LISTING_PAGES), read_table(spark, tables_dir, DETAIL_PAGES)


def usable_pages(spark: SparkSession, tables_dir: str, rejected: str = "rejected_pages") -> DataFrame:
    """Pages fetched with status 200; all others replace the table ``rejected``, with their url and status."""
    pages = _pages(spark, tables_dir)
    outputs.replace(REC.rejected_pages(*pages), rejected)
    return REC.usable_pages(*pages)


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CR.crawl_coverage(read_table(spark, tables_dir, CRAWL_SHARDS), read_table(spark, tables_dir, SHARD_FETCHES))


def recrawl_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CR.recrawl_worklist(*_pages(spark, tables_dir))


def page_fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.page_fetch_status_summary(*_pages(spark, tables_dir))


def crawl_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing, detail = _pages(spark, tables_dir)
    return REC.crawl_run_summary(read_table(spark, tables_dir, CRAWL_RUNS), listing, detail,
                                 film_records(spark, tables_dir))


def approx_distinct_actors_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_actors_per_genre(clean_table(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_rating_quantiles(clean_table(spark, tables_dir))


def same_title_different_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.same_title_different_links(film_records(spark, tables_dir))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.near_duplicate_titles(film_records(spark, tables_dir))
