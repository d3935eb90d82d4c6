"""Streaming jobs: final results against batch statements, and stop/restart behaviour."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from conftest import data_dir, norm_rows
from pyspark.sql import functions as F
from reelframe.operators.clean import clean_films
from reelframe.operators.extraction import assemble_raw_films, listing_headers
from reelframe.plans.reports import clean_table
from reelframe.streaming import film_stream as FS
from reelframe.streaming import raw_ingest as RI
from reelframe.streaming import site_stream as SS


@pytest.fixture()
def run_dir(scratch):
    path = os.path.join(scratch, "stream-" + uuid.uuid4().hex)
    os.makedirs(path)
    return path


def _records(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/film_records.parquet")


def _with_restart(spark, df, col, base, start, *closing):
    """Land the rows in two halves (and any closing rows after them); the job stops after each and resumes."""
    middle = F.lit(df.selectExpr(f"percentile(unix_micros({col}), 0.5)").first()[0])
    time = F.unix_micros(col)
    for i, part in enumerate([df.filter(time <= middle), df.filter(time > middle), *closing]):
        part.write.parquet(f"{base}/landing/{i}")
        queries = start(FS.landing_stream(spark, f"{base}/landing/*/*.parquet", df.schema, files_per_trigger=None))
        FS.await_all(*(queries if isinstance(queries, tuple) else (queries,)))


def test_genre_counts_stream_with_restart(spark, tables_dir, run_dir):
    df = _records(spark, tables_dir)
    _with_restart(spark, df, "ingested_at", run_dir, lambda stream: FS.start_genre_counts(stream, "genre_counts_now", f"{run_dir}/checkpoint"))
    got = {r.Genres: r.films for r in spark.table("genre_counts_now").collect()}
    clean = clean_table(spark, tables_dir).dropDuplicates(["record_id"])
    exp = {r.g: r.n for r in clean.select(F.explode(F.array_distinct("Genres")).alias("g"))
           .groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == exp


def test_hourly_counts_stream_with_restart(spark, tables_dir, run_dir):
    df = _records(spark, tables_dir)
    names = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema if f.name != "scraped_at"]
    heartbeat = df.agg((F.max("scraped_at") + F.expr("INTERVAL 1 DAY")).alias("scraped_at")).select("scraped_at", *names).select(*df.columns)
    out = f"{run_dir}/out"
    _with_restart(spark, df, "ingested_at", run_dir, lambda stream: FS.start_hourly_counts(stream, out), heartbeat)
    # Every hour stands there once: nothing is updated or given out early.
    got = sorted(norm_rows(spark.read.parquet(f"{out}/hours").select("window_start", "window_end", "records", "links").collect()))
    recs = df.dropDuplicates(["record_id"]).withColumn("w", F.window("scraped_at", "1 hour"))
    on_time = F.col("ingested_at") <= F.col("w.end") + F.expr("INTERVAL 6 HOURS")
    exp = (recs.filter(on_time).groupBy("w").agg(F.count(F.lit(1)).alias("records"),
                                                 F.count_distinct("link").alias("links"))
           .select("w.start", "w.end", "records", "links"))
    assert got == sorted(norm_rows(exp.collect()))
    late = [r.record_id for r in spark.read.parquet(f"{out}/late").collect()]
    assert sorted(late) == sorted(r.record_id for r in recs.filter(~on_time).select("record_id").collect())


def test_open_hours_are_not_given_out(spark, tables_dir, run_dir):
    """The hours that on-time records can still reach wait for a later record."""
    df = _records(spark, tables_dir)
    _with_restart(spark, df, "ingested_at", run_dir, lambda stream: FS.start_hourly_counts(stream, f"{run_dir}/out"))
    latest = df.agg(F.max("scraped_at")).first()[0]
    ends = [r.window_end for r in spark.read.parquet(f"{run_dir}/out/hours").collect()]
    assert ends and max(ends) <= latest - dt.timedelta(hours=6)


def test_first_seen_stream_with_restart(spark, tables_dir, run_dir):
    df = _records(spark, tables_dir)
    out = f"{run_dir}/out"
    _with_restart(spark, df, "ingested_at", run_dir, lambda stream: FS.start_first_seen(stream, "first_seen_now", out))
    FS.merge_first_seen(df.limit(100), "first_seen_now")  # a batch that runs again changes nothing
    got = sorted(norm_rows(spark.table("first_seen_now").drop("bucket").collect()))
    first = F.min(F.struct("ingested_at", "record_id"))
    exp = (df.groupBy("link").agg(first.alias("f"), F.min("scraped_at").alias("s"))
           .select("link", "f.record_id", "f.ingested_at", "s"))
    assert got == sorted(norm_rows(exp.collect()))
    events = spark.read.parquet(f"{out}/events")
    assert events.count() == events.select("link").distinct().count() == df.select("link").distinct().count()


def test_raw_ingest_takes_each_place_once(spark, run_dir):
    """Copies within a batch and across batches, rows without a file or a place, and one state row for many places."""
    # Made-up landed rows for the test: (doc_id, file_name, item_index, body, landed_at).
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    film = '{"name": "Made up"}'
    first = [(10 + i, "a.json", i, film, day[2]) for i in range(200)]
    first += [(1, "a.json", 7, film, day[1]), (2, "a.json", 8, film, day[3]), (4, "a.json", 100_000, film, day[2]), (3, "a.json", 100_000, film, day[2]),
              (5, "a.json", -1, film, day[2]), (6, "a.json", None, film, day[3]), (7, "a.json", None, film, day[2]), (8, None, 7, film, day[2]),
              (9, "a.json", 300, "[]", day[1])]
    second = [(301, "a.json", 7, film, day[0]), (302, "a.json", None, film, day[0]), (303, None, 7, film, day[0]), (304, "a.json", 300, film, day[4]),
              (305, "a.json", 200, film, day[4]), (306, "a.json", 200, film, day[3])]
    schema = "doc_id long, file_name string, item_index int, body string, landed_at timestamp"
    out = f"{run_dir}/out"
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run_dir}/landing/{i}")
        clean, quarantine = RI.start_raw_ingest(FS.landing_stream(spark, f"{run_dir}/landing/*/*.parquet", spark.createDataFrame([], schema).schema), out)
        FS.await_all(clean, quarantine)
    taken = [10 + i for i in range(200) if i != 7] + [1, 3, 5, 7, 8, 304, 306]
    assert sorted(r.doc_id for r in spark.read.parquet(f"{out}/clean").collect()) == sorted(taken)
    assert [r.doc_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [9]
    assert clean.lastProgress["stateOperators"][0]["numRowsTotal"] < 10


def test_live_catalogue_in_any_order(spark, run_dir):
    """Pages land as detail pages first, then listing pages, then all of them again."""
    pages = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in ("listing_pages", "detail_pages")}
    for i, landed in enumerate([("detail_pages",), ("listing_pages",), ("listing_pages", "detail_pages")]):
        for name, table in pages.items():
            (table if name in landed else table.limit(0)).write.parquet(f"{run_dir}/{name}/{i}")
        streams = [FS.landing_stream(spark, f"{run_dir}/{n}/*/*.parquet", t.schema, files_per_trigger=None) for n, t in pages.items()]
        films, skipped = SS.start_live_catalogue(*streams, "live_test_", f"{run_dir}/out")
        FS.await_all(films, skipped)
    # The markup of the last batch, which holds every page, was read once.
    assert films.lastProgress["sources"][1]["numInputRows"] == pages["detail_pages"].count()
    got = SS.live_catalogue(spark, "live_test_")

    films = {(r.listing_page_id, r.header_index): r for r in assemble_raw_films(*pages.values()).collect()}
    clean = clean_films(assemble_raw_films(*pages.values()), keep=("listing_page_id", "header_index"))
    clean = {(r.listing_page_id, r.header_index): r for r in clean.collect()}
    headers = listing_headers(pages["listing_pages"]).collect()
    listed = {r.page_id: r.fetched_at for r in pages["listing_pages"].collect()}
    fetched = {}
    for p in pages["detail_pages"].filter("status_code = 200").collect():
        fetched[p.crawl_id, p.url] = max(fetched.get((p.crawl_id, p.url), (p.fetched_at, p.page_id)), (p.fetched_at, p.page_id))
    best = {}
    for h in headers:
        key = (h.listing_page_id, h.header_index)
        if key in films:
            order = (fetched[h.crawl_id, h.link], listed[h.listing_page_id], *key)
            best[h.link] = max(best.get(h.link, (order, h.crawl_id, key)), (order, h.crawl_id, key))
    expected = [(link, crawl, order[0][0], *(clean[key][c] for c in SS.LIVE_COLUMNS[3:])) for link, (order, crawl, key) in best.items()]
    assert sorted(norm_rows(got.collect()), key=repr) == sorted(norm_rows(expected), key=repr) and expected
    rejected = sum(t.filter("status_code IS NULL OR status_code <> 200").count() for t in pages.values())
    assert spark.read.parquet(f"{run_dir}/out/skipped").count() == 2 * rejected


def test_live_catalogue_with_repeated_pages(spark, run_dir):
    """A page id that comes twice counts with its latest fetch; a page without markup or id and a failed fetch hold nothing."""
    # Made-up pages for the test.
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    heading = '<h4 class="title"><a href="/f">{}</a></h4>'
    listing = [(1, 1, "/phim-le", day[0], 200, heading.format("Old")), (1, 1, "/phim-le", day[3], 500, None),
               (2, 1, "/phim-bo", day[2], 200, heading.format("Newer page")), (None, 1, "/phim-bo", day[4], 200, heading.format("No id")),
               (3, 1, "/phim-bo", day[4], 200, None)]
    detail = [(7, 1, "/f", day[0], 200, '<div class="info-block"><h6>Số tập: 4</h6><h6>Số tập: 5</h6></div>'), (8, 1, "/f", day[4], 500, None)]
    schema = "page_id long, crawl_id long, url string, fetched_at timestamp, status_code int, html string"
    for name, rows in (("listing", listing), ("detail", detail)):
        spark.createDataFrame(rows, schema).write.parquet(f"{run_dir}/{name}/0")
    streams = [FS.landing_stream(spark, f"{run_dir}/{n}/*/*.parquet", spark.createDataFrame([], schema).schema, files_per_trigger=None)
               for n in ("listing", "detail")]
    FS.await_all(*SS.start_live_catalogue(*streams, "live_repeats_", f"{run_dir}/out"))
    assert [(r.link, r.FilmName, r.IsMovies, r.EpisodeCount) for r in SS.live_catalogue(spark, "live_repeats_").collect()] == [("/f", "Old", 0, 5)]
