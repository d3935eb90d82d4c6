"""Runnable jobs over fetched pages: extraction steps and the whole scrape job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import extraction as X
from reelframe.operators.clean import clean_films
from reelframe.operators.records import rejected_pages
from reelframe.plans.batch_job import write_outputs
from reelframe.sources import outputs
from reelframe.sources import sinks as S
from reelframe.sources.tables import detail_pages, listing_pages


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_pages(spark, tables_dir)


def _detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detail_pages(spark, tables_dir)


def listing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.listing_headers(_listing(spark, tables_dir)).select(
        "listing_page_id", "crawl_id", "header_index", "name", "link")


def listing_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.listing_kinds(_listing(spark, tables_dir))


def detail_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.detail_fields(_detail(spark, tables_dir))


def detail_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.detail_notice(_detail(spark, tables_dir))


def detail_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.detail_rating(_detail(spark, tables_dir))


def assemble_raw_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.assemble_raw_films(_listing(spark, tables_dir), _detail(spark, tables_dir))


def run_scrape_job(listing_pages: DataFrame, detail_pages: DataFrame, prefix: str) -> DataFrame:
    """Extract raw films from fetched pages and write them; returns them, read back.

    Replaces ``skipped_pages`` (every page with another status, with its url
    and status), ``films`` (the raw films with the headers they come from)
    and ``films_json`` (the same records as JSON Lines under the crawler's keys),
    all behind ``prefix``.
    """
    outputs.replace(rejected_pages(listing_pages, detail_pages), f"{prefix}skipped_pages")
    films = outputs.replace(X.assemble_raw_films(listing_pages, detail_pages), f"{prefix}films")
    S.land_raw_records(films, f"{prefix}films_json")
    return films


def scrape_pages_to_raw_films(spark: SparkSession, tables_dir: str, prefix: str = "scraped_") -> DataFrame:
    return run_scrape_job(_listing(spark, tables_dir), _detail(spark, tables_dir), prefix)


def site_to_search_job(spark: SparkSession, tables_dir: str, prefix: str = "site_") -> DataFrame:
    """From fetched pages to search indices: the scrape job, then clean films, their JSON copy, the reports and all indices."""
    films = run_scrape_job(_listing(spark, tables_dir), _detail(spark, tables_dir), prefix)
    keys = ["listing_page_id", "header_index"]
    return write_outputs(clean_films(films, keep=keys), keys, prefix)
