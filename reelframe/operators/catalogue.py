"""The current catalogue (one clean row per film link) and its history.

A link's current row is its record with the latest scraped_at, then the later
ingested_at, then the larger record_id.  "Latest" is a max over a struct
inside a hash aggregation: map-side partial aggregation reduces a link's rows
in every task before the shuffle, so a featured film listed on every page
costs one row per task, not one giant group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.cleaning import UNKNOWN_CONDITION
from reelframe.functions.text import strip
from reelframe.operators.clean import CLEAN_COLUMNS, RAW_COLUMNS, RAW_FIELDS_OF, TRACKED_COLUMNS, clean_films
from reelframe.operators.clean import CLEAN_FILMS_SQL as _CLEAN_SQL
from reelframe.operators.sequence import with_neighbour, with_running_number
from reelframe.operators.similar import PLACEHOLDERS
from reelframe.session import cut_lineage
from reelframe.sources import outputs

ORDER = ["scraped_at", "ingested_at", "record_id"]
_RAW_FIELDS = [c for c in RAW_COLUMNS if c != "link"]


def latest_struct(cond: F.Column | None = None, fields: Sequence[str] = _RAW_FIELDS) -> F.Column:
    """max of (scraped_at, ingested_at, record_id, raw fields...), optionally over rows meeting cond."""
    s = F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in fields])
    return F.max(s if cond is None else F.when(cond, s))


def current_catalogue(raw: DataFrame, labels: Mapping[str, str] | DataFrame | None = None,
                      columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """One clean row per link from its newest record; keeps link, record_id and the times.

    Only the raw fields that ``columns`` are made from travel.
    """
    fields = sorted({f for c in columns for f in RAW_FIELDS_OF[c]} - {"link"})
    latest = raw.groupBy("link").agg(latest_struct(fields=fields).alias("_r")).select("link", "_r.*")
    others = [F.lit(None).cast("string").alias(f) for f in _RAW_FIELDS if f not in fields]
    return clean_films(latest.select("*", *others), keep=("link", *ORDER), labels=labels).select("link", *ORDER, *columns)


CATALOGUE_COLUMNS = ["link", "record_id", "scraped_at", "FilmName", "IsMovies", "ReleaseYear", "Status",
                     "EpisodeCount", "Condition", "Genres", "Director", "Actors", "Rating"]


def upsert_catalogue(new_raw: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Merge newly scraped raw records into a stored catalogue keyed by link; returns it.

    A new row replaces the stored one only when it is newer by (scraped_at,
    ingested_at, record_id); new links are inserted.  Merging the same records
    again gives the same table, and merging batches in any split equals one
    merge of all.  Only the table's partitions that the new links fall into are
    rewritten.
    """
    incoming = current_catalogue(new_raw).select(*CATALOGUE_COLUMNS, "ingested_at")
    rest = [c for c in CATALOGUE_COLUMNS if c not in ("link", *ORDER)]

    def newest(stored: DataFrame | None, _) -> DataFrame:
        if stored is None:
            return incoming
        best = F.max(F.struct(*ORDER, *rest)).alias("_b")
        return stored.unionByName(incoming).groupBy("link").agg(best).select("link", "_b.*").select(*CATALOGUE_COLUMNS, "ingested_at")

    return outputs.merge(new_raw.select("link"), table, "link", newest, buckets)


def catalogue_best_known(raw: DataFrame) -> DataFrame:
    """One row per link holding each attribute's last known value, which may come from different records.

    One aggregation keeps, for every column, the newest record in which it is
    known; placeholders, blank titles and totals of 0 are not.  A column never
    known is null, the condition Unknown.
    """
    def named(c: str) -> F.Column:
        return F.exists(c, lambda v: v.isNotNull() & ~v.isin(*PLACEHOLDERS))

    known = {
        "FilmName": strip(F.col("FilmName")) != "",
        "IsMovies": F.col("IsMovies").isNotNull(),
        "ReleaseYear": F.col("ReleaseYear").isNotNull(),
        "EpisodeCount": F.col("EpisodeCount") != 0,
        "Condition": F.col("Condition") != UNKNOWN_CONDITION,
        "Genres": named("Genres"),
        "Director": ~F.col("Director").isin(*PLACEHOLDERS),
        "Actors": named("Actors"),
        "Rating": F.col("Rating").isNotNull() & ~F.isnan("Rating"),
    }
    clean = clean_films(raw, keep=("link", *ORDER))
    newest = [F.max(F.when(ok, F.struct(*ORDER, F.col(c).alias("value")))).getField("value").alias(c) for c, ok in known.items()]
    return clean.groupBy("link").agg(*newest).fillna(UNKNOWN_CONDITION, ["Condition"])


def longest_series_top_k(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k current series with the most episodes, ties at the cut kept."""
    from reelframe.operators.reports import rank_by_histogram

    series = (current_catalogue(raw, columns=["FilmName", "IsMovies", "EpisodeCount"])
              .filter((F.col("IsMovies") == 1) & F.col("EpisodeCount").isNotNull())
              .select("link", "FilmName", "EpisodeCount"))
    return rank_by_histogram(series, [], "EpisodeCount", k, "series_rank").select(
        "link", "FilmName", "EpisodeCount", "series_rank")


def current_condition_counts(raw: DataFrame, labels: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """Current films (one per link) per series flag and lifecycle condition."""
    return (current_catalogue(raw, labels, ["IsMovies", "Condition"]).groupBy("IsMovies", "Condition")
            .agg(F.count(F.lit(1)).alias("films")))


def _pairs_sorted(arr: F.Column) -> F.Column:
    """All (x, y) with x before y in an array, as structs a, b."""
    return F.flatten(F.transform(arr, lambda x, i: F.transform(
        F.slice(arr, i + 2, F.size(arr)), lambda y: F.struct(x.alias("a"), y.alias("b")))))


def genre_cooccurrence(raw: DataFrame) -> DataFrame:
    """Current links carrying each unordered pair of different non-empty genres."""
    genres = F.array_sort(F.array_distinct(F.filter("Genres", lambda g: g != F.lit(""))))
    return (current_catalogue(raw, columns=["Genres"]).select(F.explode(_pairs_sorted(genres)).alias("p"))
            .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("films")))


def real_cast(actors: F.Column) -> F.Column:
    """Distinct cast entries other than the exact 'N/A' placeholder and the empty name."""
    return F.array_distinct(F.filter(actors, lambda a: (a != F.lit("N/A")) & (a != F.lit(""))))


def director_actor_links(raw: DataFrame) -> DataFrame:
    """Current links per (director, actor)."""
    return (current_catalogue(raw, columns=["Director", "Actors"]).filter(F.col("Director").isNotNull())
            .select("Director", F.explode(real_cast(F.col("Actors"))).alias("actor"))
            .groupBy("Director", "actor").agg(F.count(F.lit(1)).alias("films")))


def current_casts(raw: DataFrame) -> DataFrame:
    """(link, cast) of the current catalogue, cast sorted and distinct."""
    return current_catalogue(raw, columns=["Actors"]).select("link", F.array_sort(real_cast(F.col("Actors"))).alias("cast"))


def costar_edges_from_casts(casts: DataFrame) -> DataFrame:
    return (casts.select(F.explode(_pairs_sorted(F.col("cast"))).alias("p"))
            .groupBy(F.col("p.a").alias("actor_a"), F.col("p.b").alias("actor_b"))
            .agg(F.count(F.lit(1)).alias("films")))


def costar_edges(raw: DataFrame) -> DataFrame:
    """Weighted co-star graph: unordered actor pairs and the current links they share."""
    return costar_edges_from_casts(current_casts(raw))


def actor_degree(raw: DataFrame) -> DataFrame:
    """Current links per actor and number of distinct co-stars."""
    casts = current_casts(raw)
    films = (casts.select(F.explode("cast").alias("actor"))
             .groupBy("actor").agg(F.count(F.lit(1)).alias("films")))
    edges = costar_edges_from_casts(casts)
    ends = (edges.select(F.col("actor_a").alias("actor")).unionByName(edges.select(F.col("actor_b").alias("actor")))
            .groupBy("actor").agg(F.count(F.lit(1)).alias("co_stars")))
    return (films.join(ends, "actor", "left")
            .select("actor", "films", F.coalesce("co_stars", F.lit(0)).cast("bigint").alias("co_stars")))


# -- history ---------------------------------------------------------------------

HISTORY_COLUMNS = ["link", "version", "valid_from", "valid_to", "is_current", "first_record_id",
                   *TRACKED_COLUMNS]
BUCKET_SECONDS = 3600


def film_history(raw: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Versions of each link's tracked clean values, with validity intervals.

    A version starts at a link's first record and wherever the tracked values
    differ from the previous record's (null equals null, NaN equals NaN).
    Neighbours are found per (link, time bucket) and stitched across buckets,
    so a link with a huge history is spread over many tasks.
    """
    recs = raw.dropDuplicates(["record_id"])
    clean = clean_films(recs, keep=("link", *ORDER))
    bucket = F.floor(F.unix_micros("scraped_at") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    tracked = clean.select("link", *ORDER, bucket.alias("_bucket"),
                           F.struct(*TRACKED_COLUMNS).alias("tv"))
    with_prev = with_neighbour(tracked, ["link"], "_bucket", ORDER, "tv", "_prev", "previous")
    starts = with_prev.filter(~F.col("_prev.found") | ~F.col("_prev.value").eqNullSafe(F.col("tv")))
    # Numbering and closing the versions read them several times; there are far fewer than records.
    starts = cut_lineage(starts.drop("_prev"))
    numbered = with_running_number(starts, ["link"], "_bucket", ORDER, "version")
    with_next = with_neighbour(numbered, ["link"], "_bucket", ORDER, "scraped_at", "_next", "next")
    return with_next.select(
        "link", "version", F.col("scraped_at").alias("valid_from"),
        F.when(F.col("_next.found"), F.col("_next.value")).alias("valid_to"),
        (~F.col("_next.found")).alias("is_current"),
        F.col("record_id").alias("first_record_id"),
        *[F.col(f"tv.{c}").alias(c) for c in TRACKED_COLUMNS])


def upsert_history(new_raw: DataFrame, all_raw: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Bring a stored history, keyed by link and version, up to date with new records; returns it.

    ``all_raw`` holds every record so far, the new ones included, so that a late
    record splits the version it falls into.  Only the table's partitions that the
    new links fall into are computed and rewritten; the same records again change
    nothing.
    """
    return outputs.merge(new_raw.select("link"), table, "link",
                         lambda _, touched: film_history(all_raw.filter(touched)).select(*HISTORY_COLUMNS), buckets)


# -- snapshots and transitions ---------------------------------------------------


def catalogue_snapshot_diff(raw: DataFrame, t1, t2, labels: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """Links added or changed between the catalogue as of t1 and as of t2.

    Both snapshots come out of one aggregation: a conditional "latest" per
    point in time.
    """
    ts = F.col("scraped_at")
    snaps = raw.groupBy("link").agg(latest_struct(ts <= F.lit(t1)).alias("s1"),
                                    latest_struct(ts <= F.lit(t2)).alias("s2"))

    def cleaned(snap: str) -> DataFrame:
        side = snaps.filter(F.col(snap).isNotNull()).select("link", f"{snap}.*")
        return clean_films(side, keep=("link",), labels=labels).select(
            "link", *[F.col(c).alias(f"{c}_{snap}") for c in ("Condition", "EpisodeCount", "Status", "Rating")])

    after = cleaned("s2")
    before = cleaned("s1")
    j = after.join(before, "link", "left")
    same = F.lit(True)
    for c in ("Condition", "EpisodeCount", "Status", "Rating"):
        same = same & F.col(f"{c}_s1").eqNullSafe(F.col(f"{c}_s2"))
    had_before = F.col("Condition_s1").isNotNull()
    kind = F.when(~had_before, F.lit("added")).when(~same, F.lit("changed"))
    return (j.withColumn("change_kind", kind).filter(F.col("change_kind").isNotNull())
            .select("link", "change_kind",
                    F.col("Condition_s1").alias("condition_before"), F.col("Condition_s2").alias("condition_after"),
                    F.col("EpisodeCount_s1").alias("episodes_before"), F.col("EpisodeCount_s2").alias("episodes_after")))


def completion_transitions(clean_with_times: DataFrame) -> DataFrame:
    """Links first seen Ongoing and later seen Completed, with the first such completion."""
    def times(condition: str) -> DataFrame:
        return clean_with_times.filter(F.col("Condition") == condition).select("link", "scraped_at")

    first = times("Ongoing").groupBy("link").agg(F.min("scraped_at").alias("first_ongoing_at"))
    return (times("Completed").join(first, "link").filter(F.col("scraped_at") > F.col("first_ongoing_at"))
            .groupBy("link", "first_ongoing_at").agg(F.min("scraped_at").alias("completed_at")))


def first_fitting_int(text: F.Column) -> F.Column:
    """The first run of ASCII digits that fits in a 32-bit integer, else null."""
    runs = F.transform(F.regexp_extract_all(text, F.lit("[0-9]+"), 0), lambda r: r.try_cast("int"))
    return F.get(F.filter(runs, lambda n: n.isNotNull()), 0)


def series_progress_snapshots(raw: DataFrame) -> DataFrame:
    """Highest aired episode and latest scrape time per (link, crawl)."""
    recs = raw.select("record_id", "link", "crawl_id", "scraped_at", "progress").dropDuplicates(["record_id"])
    aired = first_fitting_int(F.col("progress"))
    return (recs.select("link", "crawl_id", "scraped_at", aired.alias("aired"))
            .filter(F.col("aired").isNotNull())
            .groupBy("link", "crawl_id")
            .agg(F.max("scraped_at").alias("seen_at"), F.max("aired").alias("aired")))


def new_episode_events(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose aired episode rose above the link's previous snapshot.

    A link has at most one snapshot per crawl run, so its window stays as
    small as the number of crawls.
    """
    w = Window.partitionBy("link").orderBy("seen_at", "crawl_id")
    return (snapshots.withColumn("previous_aired", F.lag("aired").over(w))
            .filter(F.col("aired") > F.col("previous_aired"))
            .select("link", "crawl_id", "seen_at", "previous_aired", "aired"))


# -- DuckDB statements of the same rules, used by the tests as independent checks.
# They read a view named film_records.

_CURRENT = ("WITH clean AS (" + _CLEAN_SQL + """),
cur AS (SELECT * FROM clean QUALIFY row_number() OVER (
          PARTITION BY LinkFilm ORDER BY scraped_at DESC, ingested_at DESC, record_id DESC) = 1),
cast_of AS (SELECT DISTINCT LinkFilm, actor FROM (SELECT LinkFilm, unnest(Actors) AS actor FROM cur)
            WHERE actor NOT IN ('N/A', ''))
""")

CATALOGUE_UPSERT_BY_LINK_SQL = _CURRENT + """
SELECT LinkFilm AS link, record_id, scraped_at, FilmName, IsMovies, ReleaseYear, Status, EpisodeCount,
       Condition, Genres, Director, Actors, Rating FROM cur"""

CURRENT_CONDITION_COUNTS_SQL = _CURRENT + """
SELECT IsMovies, Condition, count(*) AS films FROM cur GROUP BY 1, 2"""

LONGEST_SERIES_TOP_K_SQL = _CURRENT + """
SELECT link, FilmName, EpisodeCount, series_rank FROM (
  SELECT LinkFilm AS link, FilmName, EpisodeCount,
         CAST(rank() OVER (ORDER BY EpisodeCount DESC) AS INTEGER) AS series_rank
  FROM cur WHERE IsMovies = 1 AND EpisodeCount IS NOT NULL) WHERE series_rank <= 10"""

GENRE_COOCCURRENCE_SQL = _CURRENT + """
, g AS (SELECT DISTINCT LinkFilm, g FROM (SELECT LinkFilm, unnest(Genres) AS g FROM cur) WHERE g <> '')
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS films
FROM g a JOIN g b ON a.LinkFilm = b.LinkFilm AND a.g < b.g GROUP BY 1, 2"""

DIRECTOR_ACTOR_LINKS_SQL = _CURRENT + """
SELECT cur.Director, cast_of.actor, count(*) AS films
FROM cur JOIN cast_of ON cur.LinkFilm = cast_of.LinkFilm
WHERE cur.Director IS NOT NULL GROUP BY 1, 2"""

COSTAR_EDGES_SQL = _CURRENT + """
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS films
FROM cast_of a JOIN cast_of b ON a.LinkFilm = b.LinkFilm AND a.actor < b.actor GROUP BY 1, 2"""

ACTOR_DEGREE_SQL = _CURRENT + """
, f AS (SELECT actor, count(*) AS films FROM cast_of GROUP BY actor),
p AS (SELECT a.actor, count(DISTINCT b.actor) AS co FROM cast_of a JOIN cast_of b
      ON a.LinkFilm = b.LinkFilm AND a.actor <> b.actor GROUP BY a.actor)
SELECT f.actor, f.films, coalesce(p.co, 0) AS co_stars FROM f LEFT JOIN p ON f.actor = p.actor"""

FILM_HISTORY_SCD2_SQL = "WITH clean AS (" + _CLEAN_SQL + """),
r AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
s AS (SELECT *, struct_pack(FilmName, IsMovies, ReleaseYear, Status, EpisodeCount, Condition, Genres,
                            Director, Actors, Rating) AS tv FROM r),
t AS (SELECT *, lag(tv) OVER w AS prev, row_number() OVER w AS rn FROM s
      WINDOW w AS (PARTITION BY LinkFilm ORDER BY scraped_at, ingested_at, record_id)),
st AS (SELECT * FROM t WHERE rn = 1 OR prev IS DISTINCT FROM tv)
SELECT LinkFilm AS link, CAST(row_number() OVER w2 AS INTEGER) AS version, scraped_at AS valid_from,
       lead(scraped_at) OVER w2 AS valid_to, lead(scraped_at) OVER w2 IS NULL AS is_current,
       record_id AS first_record_id, FilmName, IsMovies, ReleaseYear, Status, EpisodeCount, Condition,
       Genres, Director, Actors, Rating
FROM st WINDOW w2 AS (PARTITION BY LinkFilm ORDER BY scraped_at, ingested_at, record_id)"""

CATALOGUE_SNAPSHOT_DIFF_SQL = "WITH clean AS (" + _CLEAN_SQL + """),
s1 AS (SELECT * FROM clean WHERE scraped_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
       QUALIFY row_number() OVER (PARTITION BY LinkFilm ORDER BY scraped_at DESC, ingested_at DESC, record_id DESC) = 1),
s2 AS (SELECT * FROM clean WHERE scraped_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
       QUALIFY row_number() OVER (PARTITION BY LinkFilm ORDER BY scraped_at DESC, ingested_at DESC, record_id DESC) = 1)
SELECT s2.LinkFilm AS link, CASE WHEN s1.LinkFilm IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
       s1.Condition AS condition_before, s2.Condition AS condition_after,
       s1.EpisodeCount AS episodes_before, s2.EpisodeCount AS episodes_after
FROM s2 LEFT JOIN s1 ON s1.LinkFilm = s2.LinkFilm
WHERE s1.LinkFilm IS NULL OR s1.Condition IS DISTINCT FROM s2.Condition
   OR s1.EpisodeCount IS DISTINCT FROM s2.EpisodeCount OR s1.Status IS DISTINCT FROM s2.Status
   OR s1.Rating IS DISTINCT FROM s2.Rating"""

COMPLETION_TRANSITIONS_SQL = "WITH clean AS (" + _CLEAN_SQL + """),
o AS (SELECT LinkFilm, min(scraped_at) AS f FROM clean WHERE Condition = 'Ongoing' GROUP BY 1)
SELECT o.LinkFilm AS link, o.f AS first_ongoing_at, min(c.scraped_at) AS completed_at
FROM o JOIN clean c ON c.LinkFilm = o.LinkFilm AND c.Condition = 'Completed' AND c.scraped_at > o.f
GROUP BY 1, 2"""

SERIES_PROGRESS_SNAPSHOTS_SQL = """
WITH r AS (SELECT DISTINCT record_id, link, crawl_id, scraped_at,
                  list_filter(list_transform(regexp_extract_all(progress, '[0-9]+'),
                                             lambda x: TRY_CAST(x AS INTEGER)),
                              lambda x: x IS NOT NULL)[1] AS a FROM film_records)
SELECT link, crawl_id, max(scraped_at) AS seen_at, max(a) AS aired FROM r WHERE a IS NOT NULL GROUP BY 1, 2"""

NEW_EPISODE_EVENTS_SQL = "WITH s AS (" + SERIES_PROGRESS_SNAPSHOTS_SQL + """)
SELECT link, crawl_id, seen_at, previous_aired, aired FROM (
  SELECT *, lag(aired) OVER (PARTITION BY link ORDER BY seen_at, crawl_id) AS previous_aired FROM s)
WHERE aired > previous_aired"""
