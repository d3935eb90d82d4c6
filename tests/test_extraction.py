"""Extraction from fetched pages: page fragments with the fields they hold, and the stored pages."""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa
import pytest
from conftest import data_dir, norm_rows
from pyspark.sql import functions as F

from reelframe.functions.html import detail_batches, detail_parts, listing_batches, listing_headers
from reelframe.operators import extraction as X
from reelframe.operators.clean import clean_films
from reelframe.plans import scrape as SC
from reelframe.sources.sinks import landed_fields, read_bulk_documents

YEAR = "Năm phát hành"


def page_frame(spark, rows):
    return spark.createDataFrame(
        [(i + 1, 1, f"https://films.example/p/{i}", 200, html) for i, html in enumerate(rows)],
        "page_id long, crawl_id long, url string, status_code int, html string") \
        .withColumn("fetched_at", F.current_timestamp())


# Made-up page fragments for the test, each inside an info block.
FRAGMENTS = [
    ('<h6>Trạng thái: <span> Tập 5  Vietsub</span><span>x</span><a>y</a></h6>', {"Trạng thái": "Tập 5 Vietsub"}),
    ('<h6>Thể loại: <a> A </a> / <a>B</a></h6>', {"Thể loại": "A, B"}),
    ('<h6>Title (Part 2) (2021)</h6>', {YEAR: "2021"}),
    ('<h6>Năm phát hành: 2020</h6><h6>Số tập: 12 (dự kiến)</h6>', {YEAR: "dự kiến"}),
    ('<h6>Thời lượng: 09:08</h6>', {"Thời lượng": "09:08"}),
    ('<h6>Solo</h6>', {"Solo": "Solo"}),
    ('<h6>Đạo diễn: <span> </span></h6>', {}),
    ('<div><h6>Nested: deep</h6></div><br><h6>Số tập:\n 16\tTập</h6>', {"Nested": "deep", "Số tập": "16 Tập"}),
    ('<h6>Đánh giá: 7.0</h6><h6>Đánh giá: 9.0</h6>', {"Đánh giá": "9.0"}),
]


@pytest.mark.parametrize("inner,expected", FRAGMENTS)
def test_fragment_fields(spark, inner, expected):
    html = f'<html><body><div class="x info-block">{inner}</div><h6>Outside: no</h6></body></html>'
    got = {r.label: r.value for r in X.detail_fields(page_frame(spark, [html])).collect()}
    assert got == expected


def test_field_pairs_walk_the_rows_once(spark):
    """Spark evaluates an expression as often as it is named."""
    assert str(X.field_pairs(F.col("info_rows"))).count("info_rows") == 1


def test_listing_fragments():
    html = ('<h4 class="title big"><a href="/p/1"> A &amp; B </a></h4>'
            '<h4 class="subtitle"><a href="/p/2">X</a></h4>'
            '<h4 class="title">No anchor</h4>'
            '<h4 class="title"><span><a href="/p/3">Nested</a></span></h4>'
            '<h4 class="title"><a>no href</a><a href="/p/4">second</a></h4>')
    assert listing_headers(html) == [{"name": "A & B", "link": "/p/1"}, {"name": "Nested", "link": "/p/3"}]


def test_notice_and_star_fragments(spark):
    pages = ['<div class="myui-player__notice">Lịch: 20:30 thứ hai</div><div id="star" data-score="7.5"></div>',
             '<div class="myui-player__notice">Lịch: thứ hai</div><div id="star"></div>',
             '<p>nothing</p>']
    df = page_frame(spark, pages)
    notices = {r.page_id: r.content for r in X.detail_notice(df).collect()}
    stars = {r.page_id: r.score for r in X.detail_rating(df).collect()}
    assert notices == {1: "30 thứ hai", 2: " thứ hai"}
    assert stars == {1: "7.5", 2: None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_notices_and_stars_of_stored_pages(spark, scale):
    d = data_dir(scale)
    pages = spark.read.parquet(f"{d}/detail_pages.parquet").filter("status_code = 200").collect()
    notices = {r.page_id: r.content for r in SC.detail_notice(spark, d).collect()}
    stars = {r.page_id: r.score for r in SC.detail_rating(spark, d).collect()}
    exp_notice, exp_star = {}, {}
    for p in pages:
        parts = detail_parts(p.html)
        if parts["notice"] is not None:
            exp_notice[p.page_id] = parts["notice"].strip().split(":")[-1]
        if parts["has_star"]:
            exp_star[p.page_id] = parts["score"]
    assert notices == exp_notice and stars == exp_star


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assemble_matches_python(spark, scale):
    d = data_dir(scale)
    listing = spark.read.parquet(f"{d}/listing_pages.parquet").filter("status_code = 200").collect()
    detail = spark.read.parquet(f"{d}/detail_pages.parquet").filter("status_code = 200").collect()
    chosen = {}
    for p in detail:
        key = (p.crawl_id, p.url)
        if key not in chosen or (p.fetched_at, p.page_id) > (chosen[key].fetched_at, chosen[key].page_id):
            chosen[key] = p
    labels, fields = dict(X.FIELD_LABELS), {}
    for r in SC.detail_fields(spark, d).collect():
        fields.setdefault(r.page_id, {})[r.label] = r.value
    exp = set()
    for lp in listing:
        kind = "Phim lẻ" if "phim-le" in lp.url else "Phim bộ"
        for i, h in enumerate(listing_headers(lp.html)):
            page = chosen.get((lp.crawl_id, h["link"]))
            if page is None:
                continue
            f = fields.get(page.page_id, {})
            parts = detail_parts(page.html)
            rec = {"name": f.get("name", h["name"]), "link": f.get("link", h["link"]), "kind": f.get("type", kind)}
            for label, col in labels.items():
                rec[col] = f.get(label)
            if parts["has_star"]:
                rec["rating"] = parts["score"]
            rec["content"] = None if parts["notice"] is None else parts["notice"].strip().split(":")[-1]
            exp.add((lp.crawl_id, lp.page_id, i, *[rec[c] for c in X.RAW_FILM_COLUMNS[3:]]))
    got = {tuple(r) for r in SC.assemble_raw_films(spark, d).collect()}
    assert got == exp


def test_scrape_job_writes_records_and_skipped(spark, tables_dir):
    films = SC.scrape_pages_to_raw_films(spark, tables_dir, "scraped_").collect()
    assert sorted(norm_rows(films), key=repr) == sorted(norm_rows(SC.assemble_raw_films(spark, tables_dir).collect()), key=repr)
    back = landed_fields(spark.table("scraped_films_json")).collect()
    assert sorted(((r.name, r.link, r.rating) for r in back), key=repr) == sorted(((r.name, r.link, r.rating) for r in films), key=repr)
    skipped = spark.table("scraped_skipped_pages")
    total = sum(spark.read.parquet(f"{tables_dir}/{t}.parquet").filter("status_code IS NULL OR status_code <> 200")
                .count() for t in ("listing_pages", "detail_pages"))
    assert skipped.count() == total
    assert set(skipped.columns) >= {"url", "status_code", "page_kind"}


def test_site_to_search_job(spark, tables_dir):
    for _ in range(2):  # a rerun replaces every output
        rows = SC.site_to_search_job(spark, tables_dir, "site_")
        keys = ["listing_page_id", "header_index"]
        expected = clean_films(SC.assemble_raw_films(spark, tables_dir), keep=keys)
        assert sorted(norm_rows(rows.collect()), key=repr) == sorted(norm_rows(expected.collect()), key=repr)
        n = rows.count()
        assert spark.table("site_films_json").count() == spark.table("site_clean_json").count() == n
        assert read_bulk_documents(spark, "site_index_", ["recruit"]).count() == n
        years = read_bulk_documents(spark, "site_index_", ["yearly_film_counts"]).collect()
        assert sum(json.loads(r.doc)["FilmCount"] for r in years) == rows.filter("FilmName IS NOT NULL").count()


def test_listing_kind_matches_sql(spark, duck, tables_dir):
    from conftest import assert_same_rows

    assert_same_rows(SC.listing_kind(spark, tables_dir), duck, X.LISTING_KIND_SQL)


@pytest.mark.parametrize("parse", [detail_batches, listing_batches])
def test_memory_does_not_grow_with_the_batch(parse):
    page = ("<div class='info-block'>" + "<h6>Label: <a>value</a></h6>" * 20 + "</div>"
            + "<h4 class='title'><a href='x'>name</a></h4>" * 20)  # made up

    def peak(n: int) -> int:
        fetched = pa.array([0] * n, pa.timestamp("us"))
        batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(range(n)), pa.array(["u"] * n), fetched, pa.array([page] * n)],
                                           ["page_id", "crawl_id", "url", "fetched_at", "html"])
        tracemalloc.start()
        assert sum(out.num_rows for out in parse(iter([batch]))) == n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(2000) < 2 * peak(300)
