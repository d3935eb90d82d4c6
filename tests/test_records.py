"""Record, page and crawl health; approximate statistics; title matching."""

from __future__ import annotations

import itertools
import random

import pytest
from conftest import assert_same_rows

from reelframe.operators import records as REC
from reelframe.plans import records as P
from reelframe.plans.reports import clean_table

SQL_CHECKS = [
    ("redelivered_records", REC.REDELIVERED_RECORDS_SQL),
    ("late_record_report", REC.LATE_RECORD_REPORT_SQL),
    ("daily_scrape_activity", REC.DAILY_SCRAPE_ACTIVITY_SQL),
    ("repeated_listings_per_crawl", REC.REPEATED_LISTINGS_PER_CRAWL_SQL),
    ("placeholder_counts", REC.PLACEHOLDER_COUNTS_SQL),
    ("page_fetch_status_summary", REC.PAGE_FETCH_STATUS_SUMMARY_SQL),
    ("usable_pages", REC.USABLE_PAGES_SQL),
    ("crawl_run_summary", REC.CRAWL_RUN_SUMMARY_SQL),
    ("raw_record_validation", REC.RAW_RECORD_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKS, ids=[n for n, _ in SQL_CHECKS])
def test_matches_sql(spark, duck, tables_dir, name, sql):
    assert_same_rows(getattr(P, name)(spark, tables_dir), duck, sql)


def test_raw_record_validation(spark, tables_dir):
    rows = {r.record_id: r for r in P.raw_record_validation(spark, tables_dir).collect()}
    clean = {r.record_id: r for r in clean_table(spark, tables_dir).collect()}
    raw = {r.record_id: r for r in spark.read.parquet(f"{tables_dir}/film_records.parquet").collect()}
    assert set(rows) == set(clean)
    for rid, r in rows.items():
        c, w = clean[rid], raw[rid]
        exp = []
        if w.name is None or w.name.strip() == "":
            exp.append("name_missing")
        if c.ReleaseYear is None:
            exp.append("year_unreadable")
        if c.EpisodeCount is None:
            exp.append("episodes_unreadable")
        if c.Condition == "Unknown":
            exp.append("state_unknown")
        if c.Genres is None or all(g == "" for g in c.Genres):
            exp.append("genres_missing")
        if c.Rating is None or c.Rating != c.Rating:
            exp.append("rating_unreadable")
        assert list(r.issues) == exp and r.valid == (not exp)


def test_landing_latency_quantiles_within_rank_bounds(spark, tables_dir):
    recs = spark.read.parquet(f"{tables_dir}/film_records.parquet").dropDuplicates(["record_id"]).collect()
    by_crawl = {}
    for r in recs:
        by_crawl.setdefault(r.crawl_id, []).append((r.ingested_at - r.scraped_at).total_seconds())
    out = P.landing_latency_quantiles(spark, tables_dir).collect()
    assert {r.crawl_id for r in out} == set(by_crawl)
    for r in out:
        vals = sorted(by_crawl[r.crawl_id])
        n = len(vals)
        assert r.records == n
        for q, got in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-6]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_distinct_actors_within_five_percent(spark, tables_dir):
    clean = clean_table(spark, tables_dir).collect()
    exact = {}
    for r in clean:
        for g in r.Genres or []:
            s = exact.setdefault(g, set())
            s.update(a for a in (r.Actors or []) if a not in ("N/A", ""))
    out = {r.Genres: r.actors_estimate for r in P.approx_distinct_actors_per_genre(spark, tables_dir).collect()}
    assert set(out) == set(exact)
    for g, s in exact.items():
        assert abs(out[g] - len(s)) <= 0.05 * len(s)


def test_approx_rating_quantiles_within_rank_bounds(spark, tables_dir):
    clean = clean_table(spark, tables_dir).collect()
    vals = {}
    for r in clean:
        if r.Rating is None or r.Rating != r.Rating:
            continue
        for g in r.Genres or []:
            vals.setdefault(g, []).append(r.Rating)
    out = P.approx_rating_quantiles(spark, tables_dir).collect()
    assert {r.Genres for r in out} == set(vals)
    for r in out:
        v = sorted(vals[r.Genres])
        n = len(v)
        assert r.rated == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_large_state_dictionary_gives_the_same_labels(spark):
    from reelframe.operators.clean import with_state_label

    raw = spark.createDataFrame([(1, "Đang chiếu"), (2, "khác"), (3, None)], "record_id long, state string")
    small = [("Đang chiếu", "Ongoing")]
    for rows in (small, small + [(f"state {i}", "Other") for i in range(1001)]):
        labels = spark.createDataFrame(rows, "state_text string, label string")
        got = {r.record_id: r._label for r in with_state_label(raw, labels).collect()}
        assert got == {1: "Ongoing", 2: "Unknown", 3: "Unknown"}
