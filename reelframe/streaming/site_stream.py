"""The current film catalogue, kept up to date while the crawler is still fetching.

Listing and detail pages arrive as two streams, in any order.  Their markup is
parsed once, in the stream, and only what it held is kept for a batch.  What a batch
holds about a film link is merged into a table of what was seen: per crawl the newest
listing header and the newest detail page.  The catalogue's rows for those
links are then made anew from that table.  Both steps are maxima, so the
order of arrival, the split into batches and a batch that runs twice do not change
the result, and a failed fetch, which holds nothing, cannot remove a film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelframe.operators import extraction as X
from reelframe.operators.clean import TRACKED_COLUMNS, clean_films
from reelframe.operators.records import rejected_pages
from reelframe.sources import outputs
from reelframe.streaming.film_stream import append_to, start

LIVE_COLUMNS = ["link", "crawl_id", "fetched_at", *TRACKED_COLUMNS]
_DETAIL = ["fetched_at", "page_id", "pairs", "notice", "has_star", "score"]
_HEADER = ["fetched_at", "page_id", "header_index", "name", "kind"]


def _newest(seen: DataFrame) -> DataFrame:
    return seen.groupBy("link", "crawl_id").agg(F.max("header").alias("header"), F.max("detail").alias("detail"))


def page_contents(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """What pages hold, without their markup: rows of listing pages (``listed``), film headers (``header_index``) and detail pages (``detail``)."""
    listed = listing.select(F.col("page_id").alias("listing_page_id"), F.struct("fetched_at").alias("listed"))
    parts = X.detail_parts(detail).withColumn("pairs", X.field_pairs(F.col("rows")))
    details = parts.select(F.col("url").alias("link"), "crawl_id", F.struct(*_DETAIL).alias("detail"))
    return (listed.unionByName(X.listing_headers(listing), allowMissingColumns=True)
            .unionByName(details, allowMissingColumns=True))


def seen_on_pages(contents: DataFrame) -> DataFrame:
    """(link, crawl_id, header, detail): the newest header and detail page of every link, null where these pages have none."""
    fetched = contents.filter("listed IS NOT NULL").select("listing_page_id", "listed.fetched_at")
    headers = (contents.filter("header_index IS NOT NULL").join(fetched, "listing_page_id")
               .withColumns({"kind": X.listing_kind(F.col("url")), "page_id": F.col("listing_page_id")})
               .select("link", "crawl_id", F.struct(*_HEADER).alias("header")))
    details = contents.filter("detail IS NOT NULL").select("link", "crawl_id", "detail")
    return _newest(headers.unionByName(details, allowMissingColumns=True))


def _films(seen: DataFrame) -> DataFrame:
    """One clean row per link that has both a header and a detail page in some crawl, from the newest detail page."""
    best = F.max(F.struct("detail", "header", "crawl_id")).alias("b")
    chosen = (seen.filter("header IS NOT NULL AND detail IS NOT NULL").groupBy("link").agg(best)
              .select("link", F.col("link").alias("of_link"), "b.crawl_id", "b.detail.*", "b.header.name", "b.header.kind")
              .withColumn("f", F.map_from_entries("pairs")))
    raw = chosen.select("of_link", "crawl_id", "fetched_at", *X.merged_fields())
    return clean_films(raw, keep=("of_link", "crawl_id", "fetched_at")).withColumnRenamed("of_link", "link").select(*LIVE_COLUMNS)


def merge_pages(contents: DataFrame, prefix: str, buckets: int = 16) -> None:
    """Merge what a batch of pages holds into the tables ``seen`` and ``films`` behind ``prefix``."""
    contents = contents.persist()
    new = seen_on_pages(contents).persist()
    try:
        contents.count()  # Otherwise the stages that read it start together, and each may parse the pages.
        seen = outputs.merge(new, f"{prefix}seen", "link", lambda old, _: new if old is None else _newest(old.unionByName(new)), buckets)
        outputs.merge(new, f"{prefix}films", "link", lambda _, touched: _films(seen.filter(touched)), buckets)
    finally:
        new.unpersist()
        contents.unpersist()


def start_live_catalogue(listing: DataFrame, detail: DataFrame, prefix: str, output_dir: str,
                         available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries: the catalogue table (``films`` behind ``prefix``), and skipped pages (output_dir/skipped)."""
    base = output_dir.rstrip("/")
    films = page_contents(listing, detail).writeStream.foreachBatch(lambda df, _: merge_pages(df, prefix))
    return (start(films, f"{base}/_checkpoint_films", available_now),
            start(append_to(rejected_pages(listing, detail), f"{base}/skipped"), f"{base}/_checkpoint_skipped", available_now))


def live_catalogue(spark: SparkSession, prefix: str) -> DataFrame:
    return spark.table(f"{prefix}films").select(*LIVE_COLUMNS)
