"""Health of the landed raw records and of the crawls behind them.

These read film_records (and the page tables) directly, mostly over distinct
record ids: copies of a record are identical, so deduplication is a hash
aggregation whose map-side step already drops most copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.cleaning import NOT_AVAILABLE, UPDATING_TEXT
from reelframe.functions.text import WHITESPACE_SQL, strip
from reelframe.operators.clean import CLEAN_FILMS_SQL
from reelframe.sources import outputs

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
LATE_AFTER_SECONDS = 24 * 3600


def distinct_records(raw: DataFrame, *cols: str) -> DataFrame:
    """One row per record_id, keeping only ``cols`` (all columns when none are named)."""
    src = raw.select("record_id", *cols) if cols else raw
    return src.dropDuplicates(["record_id"])


def delay_micros() -> F.Column:
    """Microseconds from scraping to landing."""
    return F.unix_micros("ingested_at") - F.unix_micros("scraped_at")


def utc_day(ts: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def redelivered_records(raw: DataFrame) -> DataFrame:
    """record_ids carried by more than one row, with their number of copies."""
    return (raw.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def late_record_report(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Records that landed more than ``late_after_seconds`` after they were scraped."""
    d = delay_micros()
    late = raw.filter(d > F.lit(late_after_seconds * MICROS_PER_SECOND))
    return (distinct_records(late, "crawl_id", "link", "scraped_at", "ingested_at")
            .select("record_id", "crawl_id", "link",
                    F.floor(d / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("delay_seconds")))


def daily_scrape_activity(raw: DataFrame) -> DataFrame:
    """Records, distinct links and first-seen links per UTC day of scraping."""
    recs = distinct_records(raw, "link", "scraped_at").withColumn("scrape_day", utc_day("scraped_at"))
    per_day = recs.groupBy("scrape_day").agg(F.count(F.lit(1)).alias("records"),
                                             F.count_distinct("link").alias("links"))
    first = (recs.groupBy("link").agg(F.min("scraped_at").alias("first_at"))
             .select(utc_day("first_at").alias("scrape_day"))
             .groupBy("scrape_day").agg(F.count(F.lit(1)).alias("new_links")))
    return (per_day.join(first, "scrape_day", "left")
            .select("scrape_day", "records", "links",
                    F.coalesce("new_links", F.lit(0)).cast("bigint").alias("new_links")))


def repeated_listings_per_crawl(raw: DataFrame) -> DataFrame:
    """(crawl, link) pairs scraped as several records, with their distinct listing pages."""
    return (raw.groupBy("crawl_id", "link")
            .agg(F.count_distinct("record_id").alias("records"),
                 F.count_distinct("listing_url").alias("listing_pages"))
            .filter(F.col("records") > 1))


PLACEHOLDER_FIELDS = ["year_text", "progress", "episodes", "state", "genres", "director", "actors", "rating"]
# Exact raw texts that stand for an unknown value.
PLACEHOLDERS = [NOT_AVAILABLE, UPDATING_TEXT, "? Tập", ""]


def placeholder_counts(raw: DataFrame) -> DataFrame:
    """How often each raw field is null or exactly one of the known placeholders."""
    def marker(c: str) -> F.Column:
        col = F.col(c)
        return F.when(col.isNull(), F.lit("null")).when(col.isin(*PLACEHOLDERS), col)

    pairs = F.array(*[F.struct(F.lit(c).alias("field_name"), marker(c).alias("marker"))
                      for c in PLACEHOLDER_FIELDS])
    return (raw.select(F.inline(pairs))
            .filter(F.col("marker").isNotNull())
            .groupBy("field_name", "marker").agg(F.count(F.lit(1)).alias("row_count")))


CRAWLED_FIELDS = ["name", "year_text", "progress", "duration", "episodes", "state", "genres", "director", "actors", "rating", "content"]


def field_loss_per_crawl(raw: DataFrame) -> DataFrame:
    """How often each field is missing in a crawl against all earlier crawls together.

    ``score`` is the two-proportion z-score: a field that suddenly went
    missing stands out, one that was often missing before does not.  Records are
    reduced to one line per crawl before crawls are put in order of their
    first scrape.
    """
    missing = [(F.coalesce(strip(F.col(c)), F.lit("")) == "").cast("int").alias(c) for c in CRAWLED_FIELDS]
    crawls = (raw.select("record_id", "crawl_id", "scraped_at", *missing).dropDuplicates(["record_id"]).groupBy("crawl_id")
              .agg(F.min("scraped_at").alias("began"), F.count(F.lit(1)).alias("records"), *(F.sum(c).alias(c) for c in CRAWLED_FIELDS)))
    fields = F.inline(F.array(*(F.struct(F.lit(c).alias("field_name"), F.col(c).alias("missing")) for c in CRAWLED_FIELDS)))
    earlier = Window.partitionBy("field_name").orderBy("began", "crawl_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = crawls.select("crawl_id", "began", "records", fields).withColumns(
        {"n2": F.sum("records").over(earlier), "x2": F.sum("missing").over(earlier)})
    q = (F.col("missing") + F.col("x2")) / (F.col("records") + F.col("n2"))
    deviation = F.sqrt(q * (1 - q) * (1 / F.col("records") + 1 / F.col("n2")))
    share = F.col("x2") / F.col("n2")
    score = F.when(q.isin(0.0, 1.0), 0.0).when(q.isNotNull(), (F.col("missing") / F.col("records") - share) / deviation)
    return rows.select("crawl_id", "field_name", "records", "missing", share.alias("earlier_share"), score.alias("score"))


VALIDATION_RULES = ["name_missing", "year_unreadable", "episodes_unreadable", "state_unknown",
                    "genres_missing", "rating_unreadable"]


def raw_record_validation(clean_with_name: DataFrame) -> DataFrame:
    """Every broken rule of each distinct record, in a fixed order; valid when none.

    Expects the clean columns plus the raw ``name`` (for the blank-title rule).
    """
    checks = [
        F.col("name").isNull() | (strip(F.col("name")) == F.lit("")),
        F.col("ReleaseYear").isNull(),
        F.col("EpisodeCount").isNull(),
        F.col("Condition") == F.lit("Unknown"),
        F.col("Genres").isNull() | F.forall("Genres", lambda g: g == F.lit("")),
        F.col("Rating").isNull() | F.isnan("Rating"),
    ]
    flags = F.array(*[F.when(ok, F.lit(rule)) for ok, rule in zip(checks, VALIDATION_RULES)])
    issues = F.filter(flags, lambda x: x.isNotNull())
    return (clean_with_name.select("record_id", issues.alias("issues"))
            .withColumn("valid", F.size("issues") == 0))


def split_validated(validated: DataFrame, prefix: str) -> DataFrame:
    """Replace the tables ``valid_records`` and ``quarantined_records`` (behind ``prefix``); returns both together."""
    checked = outputs.replace(validated, f"{prefix}record_checks")
    good, bad = (outputs.replace(checked.filter(F.col("valid") == ok), f"{prefix}{name}")
                 for ok, name in ((True, "valid_records"), (False, "quarantined_records")))
    return good.unionByName(bad)


def landing_latency_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile landing delay (seconds) per crawl.

    percentile_approx keeps a bounded sketch per crawl and merges partial
    sketches, so one crawl with most of the records never needs its values
    gathered in one place; each returned value is one of the observed delays.
    """
    recs = distinct_records(raw, "crawl_id", "scraped_at", "ingested_at")
    lat = (delay_micros() / F.lit(float(MICROS_PER_SECOND))).alias("lat")
    q = F.percentile_approx("lat", [0.5, 0.95], accuracy)
    return (recs.select("crawl_id", lat)
            .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("crawl_id", "records", F.col("q")[0].alias("p50_seconds"),
                    F.col("q")[1].alias("p95_seconds")))


# -- pages and crawl runs ----------------------------------------------------------


def tagged_pages(listing: DataFrame, detail: DataFrame, *cols: str) -> DataFrame:
    """Both page tables as one, with page_kind 'listing' or 'detail'."""
    keep = ["page_id", "crawl_id", "url", "status_code", *cols]
    return (listing.select(F.lit("listing").alias("page_kind"), *keep)
            .unionByName(detail.select(F.lit("detail").alias("page_kind"), *keep)))


def usable_pages(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Pages fetched with status exactly 200."""
    return (tagged_pages(listing, detail).filter(F.col("status_code") == 200)
            .select("page_kind", "page_id", "crawl_id", "url"))


def rejected_pages(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Pages with any other status, time-outs (null status) included, for the crawl report."""
    return (tagged_pages(listing, detail)
            .filter(~F.coalesce(F.col("status_code") == 200, F.lit(False)))
            .select("page_kind", "page_id", "crawl_id", "url", "status_code"))


def page_fetch_status_summary(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Fetched pages per (crawl, page kind, status); a time-out is its own group."""
    return (tagged_pages(listing, detail)
            .groupBy("crawl_id", "page_kind", "status_code").agg(F.count(F.lit(1)).alias("pages")))


def crawl_run_summary(runs: DataFrame, listing: DataFrame, detail: DataFrame,
                      raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """One health line per crawl run; every side is aggregated to one row per crawl first."""
    def page_counts(pages: DataFrame, prefix: str) -> DataFrame:
        return pages.groupBy("crawl_id").agg(
            F.count(F.lit(1)).alias(f"{prefix}_pages"),
            F.count(F.when(F.col("status_code") == 200, 1)).alias(f"{prefix}_ok"))

    recs = distinct_records(raw, "crawl_id", "link", "scraped_at", "ingested_at")
    late = delay_micros() > F.lit(late_after_seconds * MICROS_PER_SECOND)
    rec_counts = recs.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("link").alias("links"),
        F.count(F.when(late, 1)).alias("late_records"))
    out = (runs.select("crawl_id", F.col("finished_at").isNotNull().alias("finished"))
           .join(page_counts(listing, "listing"), "crawl_id", "left")
           .join(page_counts(detail, "detail"), "crawl_id", "left")
           .join(rec_counts, "crawl_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "crawl_id", "finished",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["listing_pages", "listing_ok", "detail_pages", "detail_ok", "records", "links", "late_records"]])


# DuckDB statements of the same rules, used by the tests as independent checks.
REDELIVERED_RECORDS_SQL = """
SELECT record_id, count(*) AS copies FROM film_records GROUP BY record_id HAVING count(*) > 1"""

LATE_RECORD_REPORT_SQL = """
SELECT DISTINCT record_id, crawl_id, link,
  CAST(floor((epoch_us(ingested_at) - epoch_us(scraped_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM film_records WHERE epoch_us(ingested_at) - epoch_us(scraped_at) > 86400000000"""

DAILY_SCRAPE_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT record_id, link, scraped_at, CAST(timezone('UTC', scraped_at) AS DATE) AS d
           FROM film_records),
f AS (SELECT CAST(timezone('UTC', min(scraped_at)) AS DATE) AS d FROM r GROUP BY link)
SELECT d AS scrape_day, count(*) AS records, count(DISTINCT link) AS links,
       (SELECT count(*) FROM f WHERE f.d = r.d) AS new_links
FROM r GROUP BY d"""

REPEATED_LISTINGS_PER_CRAWL_SQL = """
SELECT crawl_id, link, count(DISTINCT record_id) AS records, count(DISTINCT listing_url) AS listing_pages
FROM film_records GROUP BY crawl_id, link HAVING count(DISTINCT record_id) > 1"""

PLACEHOLDER_COUNTS_SQL = """
SELECT field_name, marker, count(*) AS row_count FROM (
  SELECT field_name, CASE WHEN v IS NULL THEN 'null'
                          WHEN v IN ('N/A', 'Đang cập nhật', '? Tập', '') THEN v END AS marker
  FROM (SELECT year_text, progress, episodes, state, genres, director, actors, rating FROM film_records)
  UNPIVOT INCLUDE NULLS (v FOR field_name IN (year_text, progress, episodes, state, genres,
                                              director, actors, rating)))
WHERE marker IS NOT NULL GROUP BY 1, 2"""

RAW_RECORD_VALIDATION_SQL = """
WITH c AS (SELECT DISTINCT ON (record_id) * FROM (""" + CLEAN_FILMS_SQL + """)),
f AS (SELECT c.record_id, list_filter([
          CASE WHEN c.FilmName IS NULL OR trim(c.FilmName, '""" + WHITESPACE_SQL + """') = ''
               THEN 'name_missing' END,
          CASE WHEN c.ReleaseYear IS NULL THEN 'year_unreadable' END,
          CASE WHEN c.EpisodeCount IS NULL THEN 'episodes_unreadable' END,
          CASE WHEN c.Condition = 'Unknown' THEN 'state_unknown' END,
          CASE WHEN c.Genres IS NULL OR len(list_filter(c.Genres, lambda g: g <> '')) = 0
               THEN 'genres_missing' END,
          CASE WHEN c.Rating IS NULL OR isnan(c.Rating) THEN 'rating_unreadable' END], lambda x: x IS NOT NULL)
        AS issues FROM c)
SELECT record_id, issues, len(issues) = 0 AS valid FROM f"""

PAGE_FETCH_STATUS_SUMMARY_SQL = """
SELECT crawl_id, page_kind, status_code, count(*) AS pages FROM (
  SELECT crawl_id, 'listing' AS page_kind, status_code FROM listing_pages
  UNION ALL SELECT crawl_id, 'detail', status_code FROM detail_pages) GROUP BY 1, 2, 3"""

USABLE_PAGES_SQL = """
SELECT 'listing' AS page_kind, page_id, crawl_id, url FROM listing_pages WHERE status_code = 200
UNION ALL SELECT 'detail', page_id, crawl_id, url FROM detail_pages WHERE status_code = 200"""

CRAWL_RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT record_id, crawl_id, link, scraped_at, ingested_at FROM film_records)
SELECT c.crawl_id, c.finished_at IS NOT NULL AS finished,
  (SELECT count(*) FROM listing_pages p WHERE p.crawl_id = c.crawl_id) AS listing_pages,
  (SELECT count(*) FROM listing_pages p WHERE p.crawl_id = c.crawl_id AND status_code = 200) AS listing_ok,
  (SELECT count(*) FROM detail_pages p WHERE p.crawl_id = c.crawl_id) AS detail_pages,
  (SELECT count(*) FROM detail_pages p WHERE p.crawl_id = c.crawl_id AND status_code = 200) AS detail_ok,
  (SELECT count(*) FROM r WHERE r.crawl_id = c.crawl_id) AS records,
  (SELECT count(DISTINCT link) FROM r WHERE r.crawl_id = c.crawl_id) AS links,
  (SELECT count(*) FROM r WHERE r.crawl_id = c.crawl_id
     AND epoch_us(ingested_at) - epoch_us(scraped_at) > 86400000000) AS late_records
FROM crawl_runs c"""
