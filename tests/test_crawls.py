"""Crawl coverage, what to fetch again, and the crawler's own files."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, data_dir, norm_rows

from reelframe.functions.html import listing_headers
from reelframe.operators import crawls as CR
from reelframe.plans import records as P


def test_coverage_matches_sql(spark, duck, tables_dir):
    assert_same_rows(P.crawl_coverage(spark, tables_dir), duck, CR.CRAWL_COVERAGE_SQL)


def test_coverage_of_odd_runs(spark):
    page = "https://phim.example/danh-sach/phim-{}?page={}".format
    runs = spark.createDataFrame([(1, 2, 9), (2, 9, 2), (3, 1, 3)], "shard_id long, start_page int, end_page int")
    fetches = [(1, page("bo", 2), 200), (1, page("bo", 2), 200), (1, page("bo", 4), 404), (1, page("bo", "03"), 200), (1, page("bo", 10), 200),
               (1, page("le", 2), 200), (1, page("le", 3), 200), (1, page("bo", 5), None), (2, page("bo", 5), 200), (1, "https://phim.example/", 200)]
    got = CR.crawl_coverage(runs, spark.createDataFrame(fetches, "shard_id long, url string, status_code int")).collect()
    assert sorted(map(tuple, got)) == [(1, 8, 1, 1, 1), (2, 0, 0, 0, 0), (3, 3, 0, 0, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_worklist_brute_force(spark, scale):
    d = data_dir(scale)
    history = {}
    for kind in ("listing", "detail"):
        for p in spark.read.parquet(f"{d}/{kind}_pages.parquet").collect():
            history.setdefault((kind, p.url), []).append((p.fetched_at, p.page_id, p.status_code))
            if kind == "listing" and p.status_code == 200:
                for h in listing_headers(p.html):
                    history.setdefault(("detail", h["link"]), [])
    expected = []
    for (kind, url), fetches in history.items():
        fetches.sort(key=lambda f: f[:2])
        good = [i for i, f in enumerate(fetches) if f[2] == 200]
        if not fetches or fetches[-1][2] != 200:
            expected.append((kind, url, fetches[-1][2] if fetches else None, fetches[good[-1]][0] if good else None,
                             len(fetches) - (good[-1] + 1 if good else 0)))
    got = norm_rows(P.recrawl_worklist(spark, d).collect())
    assert sorted(got, key=repr) == sorted(norm_rows(expected), key=repr) and len(got) > 0


def test_worklist_never_fetched_and_timed_out(spark):
    at = lambda minute: dt.datetime(2024, 5, 1, 8, minute)
    schema = "page_id long, crawl_id long, url string, status_code int, fetched_at timestamp, html string"
    header = '<h4 class="title"><a href="/film/{0}">{0}</a></h4>'.format  # made-up markup for the test
    listing = spark.createDataFrame([(1, 1, "/list", 200, at(0), header("new") + header("slow") + header("fine"))], schema)
    detail = spark.createDataFrame([(1, 1, "/film/slow", 200, at(1), ""), (2, 1, "/film/slow", 500, at(2), ""), (3, 2, "/film/slow", None, at(2), None),
                                    (4, 1, "/film/fine", 404, at(1), ""), (5, 1, "/film/fine", 200, at(2), "")], schema)
    got = sorted(map(tuple, CR.recrawl_worklist(listing, detail).collect()))
    assert got == [("detail", "/film/new", None, None, 0), ("detail", "/film/slow", None, at(1), 2)]
