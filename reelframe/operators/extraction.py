"""From fetched pages to raw film records, as DataFrame jobs.

Only status-200 pages reach the per-page parsing step (the filter runs
before it, on the scan).  Parsing happens where the pages are stored; only
the small extracted structs are shuffled, never the markup.  The rules that
turn an info-block row into a (label, value) pair are built-in expressions:

1. the row has a span: the first span's stripped text;
2. it has anchors: their stripped texts joined by ', ';
3. its text contains '(': the text after the last '(' up to the next ')',
   and the label becomes the release-year label;
4. otherwise the text after the first colon (newlines removed), or all of it;

then white-space runs collapse to one space, pairs with an empty label or
value are dropped, and for a repeated label the last one wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField, StructType,
                               TimestampType)

from reelframe.functions import html as H
from reelframe.functions.cleaning import SERIES_KIND, SINGLE_KIND
from reelframe.functions.text import collapse_whitespace, strip

YEAR_LABEL = "Năm phát hành"
SINGLE_LISTING_MARK = "phim-le"

# Detail labels and the raw field each one fills.
FIELD_LABELS: dict[str, str] = {
    "Năm phát hành": "year_text",
    "Trạng thái": "progress",
    "Thời lượng": "duration",
    "Số tập": "episodes",
    "Tình trạng": "state",
    "Thể loại": "genres",
    "Đạo diễn": "director",
    "Diễn viên": "actors",
    "Đánh giá": "rating",
}

RAW_FILM_COLUMNS = ["crawl_id", "listing_page_id", "header_index", "name", "link", "kind", "year_text",
                    "progress", "duration", "episodes", "state", "genres", "director", "actors", "rating",
                    "content"]

LISTING_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("crawl_id", LongType()), StructField("url", StringType()),
    StructField("headers", ArrayType(StructType([StructField("name", StringType()),
                                                 StructField("link", StringType())]))),
])

DETAIL_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("crawl_id", LongType()), StructField("url", StringType()),
    StructField("fetched_at", TimestampType()), StructField("has_block", BooleanType()),
    StructField("rows", ArrayType(StructType([StructField("text", StringType()), StructField("span", StringType()),
                                              StructField("anchors", ArrayType(StringType()))]))),
    StructField("notice", StringType()), StructField("has_star", BooleanType()), StructField("score", StringType()),
])


def usable(pages: DataFrame) -> DataFrame:
    """Pages fetched with status exactly 200 (a time-out has a null status and is left out)."""
    return pages.filter(F.col("status_code") == 200)


def listing_kind(url: Column) -> Column:
    """Single-film listing when the URL holds 'phim-le' (case matters), else series."""
    return F.when(url.contains(SINGLE_LISTING_MARK), F.lit(SINGLE_KIND)).otherwise(F.lit(SERIES_KIND))


def listing_kinds(listing_pages: DataFrame) -> DataFrame:
    return usable(listing_pages).select(F.col("page_id").alias("listing_page_id"), "url",
                                        listing_kind(F.col("url")).alias("kind"))


def listing_headers(listing_pages: DataFrame) -> DataFrame:
    """One row per film heading of every usable listing page, numbered from 0 per page."""
    parsed = (usable(listing_pages).select("page_id", "crawl_id", "url", "html")
              .mapInArrow(H.listing_batches, LISTING_SCHEMA))
    return parsed.select(F.col("page_id").alias("listing_page_id"), "crawl_id", "url",
                         F.posexplode("headers").alias("header_index", "h")) \
        .select("listing_page_id", "crawl_id", "url", F.col("header_index").cast("int"),
                F.col("h.name").alias("name"), F.col("h.link").alias("link"))


def detail_parts(detail_pages: DataFrame) -> DataFrame:
    """Raw parts (info rows, notice text, star) of every usable detail page."""
    return (usable(detail_pages).select("page_id", "crawl_id", "url", "fetched_at", "html")
            .mapInArrow(H.detail_batches, DETAIL_SCHEMA))


def _row_pair(row: Column) -> Column:
    t = row["text"]
    u = F.replace(t, F.lit("\n"), F.lit(""))
    label = strip(F.substring_index(u, ":", 1))
    after_colon = F.when(F.instr(u, ":") > 0, F.substring(u, F.instr(u, ":") + 1, F.length(u))).otherwise(u)
    has_span = row["span"].isNotNull()
    has_anchor = F.size(row["anchors"]) > 0
    in_parens = t.contains("(")
    value = (F.when(has_span, strip(row["span"]))
             .when(has_anchor, F.array_join(F.transform(row["anchors"], strip), ", "))
             .when(in_parens, F.substring_index(F.substring_index(t, "(", -1), ")", 1))
             .otherwise(strip(after_colon)))
    label = F.when(~has_span & ~has_anchor & in_parens, F.lit(YEAR_LABEL)).otherwise(label)
    return F.struct(label.alias("label"), collapse_whitespace(value).alias("value"))


def field_pairs(rows: Column) -> Column:
    """(label, value) pairs of the info rows: empty ones dropped, the last of a repeated label kept.

    Spark evaluates what a lambda names anew for every element, so texts are stripped
    in a step of their own and the pairs are walked through once.
    """
    stripped = F.transform(rows, lambda row: row.withField("text", strip(row["text"])))
    pairs = F.filter(F.transform(stripped, _row_pair),
                     lambda p: (p["label"] != F.lit("")) & (p["value"] != F.lit("")))
    return F.aggregate(pairs, F.array().cast("array<struct<label:string,value:string>>"),
                       lambda kept, p: F.concat(F.filter(kept, lambda q: q["label"] != p["label"]), F.array(p)))


def detail_fields(detail_pages: DataFrame) -> DataFrame:
    """(page_id, label, value) for every usable detail page that has an info block."""
    return (detail_parts(detail_pages).filter("has_block")
            .select("page_id", F.inline(field_pairs(F.col("rows")))))


def notice_content(notice: Column) -> Column:
    """What follows the last colon of the stripped notice text (a leading space survives)."""
    return F.substring_index(strip(notice), ":", -1)


def detail_notice(detail_pages: DataFrame) -> DataFrame:
    return (detail_parts(detail_pages).filter(F.col("notice").isNotNull())
            .select("page_id", notice_content(F.col("notice")).alias("content")))


def detail_rating(detail_pages: DataFrame) -> DataFrame:
    return detail_parts(detail_pages).filter("has_star").select("page_id", "score")


def chosen_details(parts: DataFrame) -> DataFrame:
    """One detail page per (crawl, url): the latest fetch, then the larger page id.

    A hash aggregation with a map-side step: a film whose page was fetched
    many times in one crawl (a featured film) is reduced in every task
    before the shuffle.
    """
    best = F.max(F.struct("fetched_at", "page_id", field_pairs(F.col("rows")).alias("pairs"),
                          "notice", "has_star", "score"))
    return (parts.groupBy("crawl_id", "url").agg(best.alias("d"))
            .select("crawl_id", F.col("url").alias("link"), "d.*")
            .withColumn("f", F.map_from_entries("pairs")).drop("pairs"))


def assemble_raw_films(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Every listing header merged with its chosen detail page; headers without one are dropped."""
    headers = listing_headers(listing_pages).withColumn("kind", listing_kind(F.col("url")))
    details = chosen_details(detail_parts(detail_pages))
    return headers.join(details, ["crawl_id", "link"], "inner").select("crawl_id", "listing_page_id", "header_index", *merged_fields())


def merged_fields() -> list[Column]:
    """The raw film fields of a header (name, link, kind) next to the chosen page's ``f``, notice, has_star and score."""
    def field(label: str) -> Column:
        return F.try_element_at(F.col("f"), F.lit(label))

    cols = {
        "name": F.coalesce(field("name"), F.col("name")),
        "link": F.coalesce(field("link"), F.col("link")),
        "kind": F.coalesce(field("type"), F.col("kind")),
    }
    for label, column in FIELD_LABELS.items():
        cols[column] = field(label)
    cols["rating"] = F.when(F.col("has_star"), F.col("score")).otherwise(field("Đánh giá"))
    cols["content"] = notice_content(F.col("notice"))
    return [cols[c].alias(c) for c in RAW_FILM_COLUMNS[3:]]


# DuckDB statement of the listing-kind rule, used by the tests as an independent check.
LISTING_KIND_SQL = """
SELECT page_id AS listing_page_id, url,
       CASE WHEN strpos(url, 'phim-le') > 0 THEN 'Phim lẻ' ELSE 'Phim bộ' END AS kind
FROM listing_pages WHERE status_code = 200"""
