"""What crawls asked for, what they got, and what to fetch again.

All of it works on narrow rows about fetches; page markup is read only to find
the links that listing pages hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.operators.extraction import listing_headers
from reelframe.operators.records import tagged_pages

# Listing pages of series and of single films; the page number follows.
SERIES_PAGE = "https://phim.example/danh-sach/phim-bo?page="
SINGLE_PAGE = "https://phim.example/danh-sach/phim-le?page="
OK = 200


def crawl_coverage(shards: DataFrame, fetches: DataFrame) -> DataFrame:
    """Listing pages that each crawl run asked for, and those among them that it fetched.

    A run asks for series pages start_page to end_page and single-film pages
    start_page to a quarter of end_page, rounded down.  The ranges are never
    listed: their length is arithmetic, and a fetched page only has to lie
    within its run's range.  A page counts once however often it was fetched.
    """
    runs = shards.select("shard_id", F.col("start_page").cast("bigint").alias("first"), F.col("end_page").cast("bigint").alias("series_last"),
                         F.floor(F.col("end_page") / 4).alias("single_last"))
    page = F.substring_index("url", "=", -1).try_cast("bigint")
    number = lambda start: F.when(F.col("url") == F.concat(F.lit(start), page.cast("string")), page)
    fetched = (fetches.filter(F.col("status_code") == OK).select("shard_id", "url").distinct()
               .select("shard_id", number(SERIES_PAGE).alias("series"), number(SINGLE_PAGE).alias("single")))
    inside = lambda kind: F.count(F.when(F.col(kind).between(F.col("first"), F.col(f"{kind}_last")), 1)).alias(f"{kind}_fetched")
    counts = fetched.join(runs, "shard_id").groupBy("shard_id").agg(inside("series"), inside("single"))
    asked = lambda kind: F.greatest(F.col(f"{kind}_last") - F.col("first") + 1, F.lit(0)).alias(f"{kind}_requested")
    got = lambda kind: F.coalesce(f"{kind}_fetched", F.lit(0)).cast("bigint").alias(f"{kind}_fetched")
    return (runs.join(counts, "shard_id", "left")
            .select("shard_id", asked("series"), got("series"), asked("single"), got("single")))


def recrawl_worklist(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Pages whose last fetch failed, and listed films that were never fetched, with their failures since the last success.

    Time-outs (null status) are failures.  The last fetch and the last success
    of a URL are maxima; only fetches of URLs on the list are then counted, so no
    URL's history is ever sorted.
    """
    key = ["page_kind", "url"]
    when = F.struct("fetched_at", "page_id")
    fetches = tagged_pages(listing, detail, "fetched_at").select(*key, when.alias("at"), "status_code")
    listed = (listing_headers(listing).select(F.lit("detail").alias("page_kind"), F.col("link").alias("url")).distinct()
              .select(*key, F.lit(None).cast(fetches.schema["at"].dataType).alias("at"), F.lit(None).cast("int").alias("status_code")))
    good: Column = F.col("status_code") == OK
    state = (fetches.unionByName(listed).groupBy(*key)
             .agg(F.max(F.when(F.col("at").isNotNull(), F.struct("at", "status_code"))).alias("last"),
                  F.max(F.when(good, F.col("at"))).alias("last_ok")))
    failing = state.filter(~F.coalesce(F.col("last.status_code") == OK, F.lit(False))).select(
        *key, F.col("last.status_code").alias("last_status"), "last_ok")
    failures = (fetches.join(failing, key).filter(F.col("last_ok").isNull() | (F.col("at") > F.col("last_ok")))
                .groupBy(*key).agg(F.count(F.lit(1)).alias("failures")))
    return (failing.join(failures, key, "left")
            .select(*key, "last_status", F.col("last_ok.fetched_at").alias("last_ok_at"),
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))


# SQL statements of the same rules, used by the tests as independent checks.
CRAWL_COVERAGE_SQL = f"""
WITH f AS (SELECT DISTINCT shard_id, url FROM shard_fetches WHERE status_code = 200),
asked AS (SELECT shard_id, unnest(range(start_page, end_page + 1)) AS n, '{SERIES_PAGE}' AS base FROM crawl_shards
          UNION ALL SELECT shard_id, unnest(range(start_page, CAST(floor(end_page / 4.0) AS BIGINT) + 1)), '{SINGLE_PAGE}'
          FROM crawl_shards)
SELECT s.shard_id,
  (SELECT count(*) FROM asked a WHERE a.shard_id = s.shard_id AND a.base = '{SERIES_PAGE}') AS series_requested,
  (SELECT count(*) FROM asked a JOIN f ON f.shard_id = a.shard_id AND f.url = a.base || a.n
   WHERE a.shard_id = s.shard_id AND a.base = '{SERIES_PAGE}') AS series_fetched,
  (SELECT count(*) FROM asked a WHERE a.shard_id = s.shard_id AND a.base = '{SINGLE_PAGE}') AS single_requested,
  (SELECT count(*) FROM asked a JOIN f ON f.shard_id = a.shard_id AND f.url = a.base || a.n
   WHERE a.shard_id = s.shard_id AND a.base = '{SINGLE_PAGE}') AS single_fetched
FROM crawl_shards s"""
