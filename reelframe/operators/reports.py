"""Aggregate reports over the clean film table.

Every report is a DataFrame -> DataFrame function over clean_films output.
Counts named FilmCount count rows with a title (count(FilmName)): untitled rows
form their groups but add nothing.  Each report is one hash aggregation with a
map-side partial step, so a key that holds a large share of the rows (the 8.0
rating, a featured film's genres) is combined before the shuffle.

The ten "sorted reports" feed the search indices and previews; their order is
count (or value) first, then the grouping key, so that ties are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.cleaning import NOT_AVAILABLE
from reelframe.operators.clean import CLEAN_FILMS_SQL

COUNT = "FilmCount"


def _titled() -> F.Column:
    return F.count("FilmName").alias(COUNT)


def each_item(df: DataFrame, column: str, *others) -> DataFrame:
    """One row per item of a list column, next to ``others``.

    The outer form, with missing items dropped afterwards, keeps Spark from
    adding a "list not empty" filter that would build every list twice.
    """
    return df.select(F.explode_outer(column).alias(column), *others).filter(F.col(column).isNotNull())


def yearly_film_counts(clean: DataFrame) -> DataFrame:
    """Titled film records per release year; the null year is one group."""
    return (clean.groupBy("ReleaseYear").agg(_titled())
            .orderBy(F.desc(COUNT), F.asc_nulls_first("ReleaseYear")))


def genre_film_counts(clean: DataFrame) -> DataFrame:
    """Titled film records per genre, once per list entry (repeats count)."""
    return (each_item(clean, "Genres", "FilmName")
            .groupBy("Genres").agg(_titled())
            .orderBy(F.desc(COUNT), F.asc("Genres")))


def type_film_counts(clean: DataFrame) -> DataFrame:
    """Titled film records that are series (1) against single films (0)."""
    return clean.groupBy("IsMovies").agg(_titled()).orderBy(F.desc(COUNT), F.asc("IsMovies"))


def actor_film_counts(clean: DataFrame) -> DataFrame:
    """Titled film records per actor entry, leaving out the exact 'N/A' placeholder."""
    return (each_item(clean, "Actors", "FilmName")
            .filter(F.col("Actors") != F.lit(NOT_AVAILABLE))
            .groupBy("Actors").agg(_titled())
            .orderBy(F.desc(COUNT), F.asc("Actors")))


def rating_film_counts(clean: DataFrame) -> DataFrame:
    """Titled film records per exact 32-bit rating; null and NaN are one group each."""
    return clean.groupBy("Rating").agg(_titled()).orderBy(F.desc(COUNT), F.asc_nulls_first("Rating"))


def episode_distribution(clean: DataFrame, width: int = 10) -> DataFrame:
    """Histogram of episode totals in bins of ``width``, labelled by lower edge."""
    bin_col = (F.floor(F.col("EpisodeCount") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (clean.select(bin_col.alias("EpisodeBin"), "FilmName")
            .groupBy("EpisodeBin").agg(_titled())
            .orderBy(F.asc_nulls_first("EpisodeBin")))


def most_episodes_per_year(clean: DataFrame) -> DataFrame:
    """Largest episode total per year and the smallest title that has it.

    One aggregation: the minimum of (count is null, -count, title is null,
    title) picks the longest film, ties to the smallest title, and partial
    aggregation keeps it skew-proof.
    """
    ec = F.col("EpisodeCount")
    best = F.min(F.struct(ec.isNull().alias("n0"), (-ec.cast("bigint")).alias("neg"),
                          F.col("FilmName").isNull().alias("n1"), F.col("FilmName").alias("t")))
    return (clean.groupBy("ReleaseYear")
            .agg(F.max(ec).alias("MaxEpisodes"), best.alias("_best"))
            .select("ReleaseYear", "MaxEpisodes", F.col("_best.t").alias("FilmWithMostEpisodes"))
            .orderBy(F.asc_nulls_first("ReleaseYear")))


def average_film_per_genre(clean: DataFrame) -> DataFrame:
    """Titled occurrences of a genre over the distinct years in which that genre appears."""
    avg = F.try_divide(F.count("FilmName"), F.count_distinct("ReleaseYear")).cast("double")
    return (each_item(clean, "Genres", "FilmName", "ReleaseYear")
            .groupBy("Genres").agg(avg.alias("AvgFilmsPerYear"))
            .orderBy(F.desc_nulls_last("AvgFilmsPerYear"), F.asc("Genres")))


def actor_pair_strings(actors: F.Column) -> F.Column:
    """'A & B' for every pair of cast positions i < j, in billing order."""
    return F.flatten(F.transform(
        actors,
        lambda x, i: F.transform(F.slice(actors, i + 2, F.size(actors)),
                                 lambda y: F.concat(x, F.lit(" & "), y))))


def actor_pair(clean: DataFrame, unordered: bool = False) -> DataFrame:
    """Occurrences of each ordered pair of cast positions, titled or not.

    By default pairs follow billing order, so 'A & B' and 'B & A' differ and
    a name repeated in a cast pairs with itself.  With ``unordered`` each cast
    is first reduced to its distinct names in code-point order, so a pair is
    counted once per cast whatever the billing.
    """
    cast = F.col("Actors")
    if unordered:
        cast = F.array_sort(F.array_distinct(cast))
    return (clean.select(F.explode(actor_pair_strings(cast)).alias("ActorPairs"))
            .groupBy("ActorPairs").agg(F.count(F.lit(1)).alias("Appearances"))
            .orderBy(F.desc("Appearances"), F.asc("ActorPairs")))


def director_genre_diversity(clean: DataFrame) -> DataFrame:
    """Distinct genre strings per director (placeholders and null are directors too)."""
    return (each_item(clean, "Genres", "Director")
            .groupBy("Director").agg(F.count_distinct("Genres").alias("GenreDiversity"))
            .orderBy(F.desc("GenreDiversity"), F.asc_nulls_first("Director")))


# The ten sorted reports, in the order the batch job computes and exports them.
SORTED_REPORTS = {
    "yearly_film_counts": yearly_film_counts,
    "genre_film_counts": genre_film_counts,
    "type_film_counts": type_film_counts,
    "actor_film_counts": actor_film_counts,
    "rating_film_counts": rating_film_counts,
    "episode_distribution": episode_distribution,
    "most_episodes_per_year": most_episodes_per_year,
    "average_film_per_genre": average_film_per_genre,
    "actor_pair": actor_pair,
    "director_genre_diversity": director_genre_diversity,
}


# ---------------------------------------------------------------------------
# Further reports over the clean table


def genre_year_counts(clean: DataFrame) -> DataFrame:
    """Titled genre occurrences per (genre, release year)."""
    return (each_item(clean, "Genres", "ReleaseYear", "FilmName")
            .groupBy("Genres", "ReleaseYear").agg(_titled()))


def kind_year_counts(clean: DataFrame) -> DataFrame:
    """Titled records per (release year, series flag)."""
    return clean.groupBy("ReleaseYear", "IsMovies").agg(_titled())


def condition_counts(clean: DataFrame) -> DataFrame:
    """Titled records per (series flag, lifecycle condition)."""
    return clean.groupBy("IsMovies", "Condition").agg(_titled())


def director_film_counts(clean: DataFrame) -> DataFrame:
    """Titled records per exact director string."""
    return (clean.groupBy("Director").agg(_titled())
            .orderBy(F.desc(COUNT), F.asc_nulls_first("Director")))


def actor_career_span(clean: DataFrame) -> DataFrame:
    """First and last known release year and titled record count per actor."""
    return (clean.select(F.explode(F.array_distinct("Actors")).alias("Actors"), "ReleaseYear", "FilmName")
            .filter(F.col("Actors") != F.lit(NOT_AVAILABLE))
            .groupBy("Actors")
            .agg(F.min("ReleaseYear").alias("first_year"), F.max("ReleaseYear").alias("last_year"),
                 F.count("FilmName").alias("films")))


def rating_stats_per_genre(clean: DataFrame) -> DataFrame:
    """Count, mean, lowest and highest known rating per genre occurrence."""
    r = F.when(~F.isnan("Rating"), F.col("Rating"))
    return (each_item(clean, "Genres", r.alias("r"))
            .groupBy("Genres")
            .agg(F.count("r").alias("rated"), F.avg(F.col("r").cast("double")).alias("avg_rating"),
                 F.min("r").alias("min_rating"), F.max("r").alias("max_rating")))


def yearly_genre_share(clean: DataFrame) -> DataFrame:
    """Each genre's share of the genre occurrences of its release year.

    The window runs over the aggregated (year, genre) rows, at most one row
    per genre in a year, never over raw records.
    """
    occ = (each_item(clean, "Genres", "ReleaseYear").filter(F.col("ReleaseYear").isNotNull())
           .groupBy("ReleaseYear", "Genres").agg(F.count(F.lit(1)).alias("occurrences")))
    total = F.sum("occurrences").over(Window.partitionBy("ReleaseYear"))
    return occ.withColumn("share", (F.col("occurrences") / total).cast("double"))


def top_actors_per_genre(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k actors with the most titled records per genre, ties at the cut kept.

    Ranks come from a per-genre histogram of counts (one row per distinct
    count), so no genre's actors ever have to meet in one window partition.
    """
    pairs = (clean.filter(F.col("FilmName").isNotNull())
             .select(F.explode(F.array_distinct("Genres")).alias("Genres"), "Actors")
             .select("Genres", F.explode(F.array_distinct("Actors")).alias("Actors"))
             .filter(F.col("Actors") != F.lit(NOT_AVAILABLE))
             .groupBy("Genres", "Actors").agg(F.count(F.lit(1)).alias("films")))
    ranked = rank_by_histogram(pairs, ["Genres"], "films", k, "actor_rank")
    return ranked.select("Genres", "Actors", "films", "actor_rank")


def rank_by_histogram(df: DataFrame, group: list[str], value: str, k: int, rank_name: str) -> DataFrame:
    """Rows whose competition rank (1 + rows with a strictly larger value) is <= k.

    The rank is computed on the histogram of values per group, which has one
    row per distinct value; the kept (group, value) cut-offs are then joined
    back.  Adaptive execution broadcasts the cut-off table when its measured
    size allows, so the join is a map-side lookup in the common case.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy(F.desc(value))
    larger = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (hist.withColumn(rank_name, (larger + 1).cast("int"))
           .filter(F.col(rank_name) <= k).drop("_n"))
    return df.join(cut, [*group, value], "inner")


def director_career_span(clean: DataFrame) -> DataFrame:
    """First and last known release year and titled record count per director string."""
    return (clean.filter(F.col("Director").isNotNull())
            .groupBy("Director")
            .agg(F.min("ReleaseYear").alias("first_year"), F.max("ReleaseYear").alias("last_year"),
                 F.count("FilmName").alias("films")))


def genre_rating_trend(clean: DataFrame) -> DataFrame:
    """Known ratings per (genre occurrence, release year): how many and their mean.

    Rows without a year are left out; a genre repeated in one list counts
    once per entry, as in the other genre reports.
    """
    r = F.when(~F.isnan("Rating"), F.col("Rating"))
    return (each_item(clean, "Genres", "ReleaseYear", r.alias("r")).filter(F.col("ReleaseYear").isNotNull())
            .groupBy("Genres", "ReleaseYear")
            .agg(F.count("r").alias("rated"), F.avg(F.col("r").cast("double")).alias("avg_rating")))


def cleaning_quality_summary(clean: DataFrame) -> DataFrame:
    """Non-null count of every clean column next to the total row count."""
    from reelframe.operators.clean import CLEAN_COLUMNS

    aggs = [F.count(F.col(c)).alias(c) for c in CLEAN_COLUMNS] + [F.count(F.lit(1)).alias("_total")]
    wide = clean.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null"))
                                for c in CLEAN_COLUMNS]))
    return (wide.select(stack.alias("s"), F.col("_total").alias("total"))
            .select("s.column_name", "s.non_null", "total"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same reports, used by the tests as independent
# checks.  They read a view named film_records.

_CLEAN = "WITH clean AS (" + CLEAN_FILMS_SQL + ")\n"

YEARLY_FILM_COUNTS_SQL = _CLEAN + """
SELECT ReleaseYear, count(FilmName) AS FilmCount FROM clean GROUP BY ReleaseYear
ORDER BY FilmCount DESC, ReleaseYear ASC NULLS FIRST"""

GENRE_FILM_COUNTS_SQL = _CLEAN + """
SELECT g AS Genres, count(FilmName) AS FilmCount
FROM (SELECT unnest(Genres) AS g, FilmName FROM clean) GROUP BY g
ORDER BY FilmCount DESC, Genres"""

TYPE_FILM_COUNTS_SQL = _CLEAN + """
SELECT IsMovies, count(FilmName) AS FilmCount FROM clean GROUP BY IsMovies
ORDER BY FilmCount DESC, IsMovies"""

ACTOR_FILM_COUNTS_SQL = _CLEAN + """
SELECT a AS Actors, count(FilmName) AS FilmCount
FROM (SELECT unnest(Actors) AS a, FilmName FROM clean) WHERE a <> 'N/A' GROUP BY a
ORDER BY FilmCount DESC, Actors"""

RATING_FILM_COUNTS_SQL = _CLEAN + """
SELECT Rating, count(FilmName) AS FilmCount FROM clean GROUP BY Rating
ORDER BY FilmCount DESC, Rating ASC NULLS FIRST"""

EPISODE_DISTRIBUTION_SQL = _CLEAN + """
SELECT CAST(floor(EpisodeCount / 10) * 10 AS BIGINT) AS EpisodeBin, count(FilmName) AS FilmCount
FROM clean GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

MOST_EPISODES_PER_YEAR_SQL = _CLEAN + """
, m AS (SELECT ReleaseYear, max(EpisodeCount) AS mx FROM clean GROUP BY ReleaseYear)
SELECT m.ReleaseYear, m.mx AS MaxEpisodes,
  (SELECT min(c.FilmName) FROM clean c
    WHERE c.ReleaseYear IS NOT DISTINCT FROM m.ReleaseYear
      AND (c.EpisodeCount = m.mx OR m.mx IS NULL)) AS FilmWithMostEpisodes
FROM m ORDER BY m.ReleaseYear ASC NULLS FIRST"""

AVERAGE_FILM_PER_GENRE_SQL = _CLEAN + """
SELECT g AS Genres,
  CAST(count(FilmName) AS DOUBLE) / nullif(count(DISTINCT ReleaseYear), 0) AS AvgFilmsPerYear
FROM (SELECT unnest(Genres) AS g, FilmName, ReleaseYear FROM clean) GROUP BY g
ORDER BY AvgFilmsPerYear DESC NULLS LAST, Genres"""

ACTOR_PAIR_SQL = _CLEAN + """
, t AS (SELECT row_number() OVER () AS rid, Actors FROM clean WHERE Actors IS NOT NULL),
e AS (SELECT rid, unnest(Actors) AS x, unnest(range(len(Actors))) AS i FROM t)
SELECT e1.x || ' & ' || e2.x AS ActorPairs, count(*) AS Appearances
FROM e e1 JOIN e e2 ON e1.rid = e2.rid AND e1.i < e2.i
GROUP BY 1 ORDER BY Appearances DESC, ActorPairs"""

DIRECTOR_GENRE_DIVERSITY_SQL = _CLEAN + """
SELECT Director, count(DISTINCT g) AS GenreDiversity
FROM (SELECT Director, unnest(Genres) AS g FROM clean) GROUP BY Director
ORDER BY GenreDiversity DESC, Director ASC NULLS FIRST"""

GENRE_YEAR_COUNTS_SQL = _CLEAN + """
SELECT g AS Genres, ReleaseYear, count(FilmName) AS FilmCount
FROM (SELECT unnest(Genres) AS g, ReleaseYear, FilmName FROM clean) GROUP BY g, ReleaseYear"""

KIND_YEAR_COUNTS_SQL = _CLEAN + """
SELECT ReleaseYear, IsMovies, count(FilmName) AS FilmCount FROM clean GROUP BY ReleaseYear, IsMovies"""

DIRECTOR_FILM_COUNTS_SQL = _CLEAN + """
SELECT Director, count(FilmName) AS FilmCount FROM clean GROUP BY Director
ORDER BY FilmCount DESC, Director ASC NULLS FIRST"""

ACTOR_CAREER_SPAN_SQL = _CLEAN + """
SELECT a AS Actors, min(ReleaseYear) AS first_year, max(ReleaseYear) AS last_year,
       count(FilmName) AS films
FROM (SELECT unnest(list_distinct(Actors)) AS a, ReleaseYear, FilmName FROM clean)
WHERE a <> 'N/A' GROUP BY a"""

RATING_STATS_PER_GENRE_SQL = _CLEAN + """
SELECT g AS Genres, count(r) AS rated, avg(CAST(r AS DOUBLE)) AS avg_rating,
       min(r) AS min_rating, max(r) AS max_rating
FROM (SELECT unnest(Genres) AS g, CASE WHEN NOT isnan(Rating) THEN Rating END AS r FROM clean)
GROUP BY g"""

YEARLY_GENRE_SHARE_SQL = _CLEAN + """
, o AS (SELECT ReleaseYear, g AS Genres, count(*) AS occurrences
        FROM (SELECT ReleaseYear, unnest(Genres) AS g FROM clean WHERE ReleaseYear IS NOT NULL)
        GROUP BY 1, 2)
SELECT ReleaseYear, Genres, occurrences,
       CAST(occurrences AS DOUBLE) / sum(occurrences) OVER (PARTITION BY ReleaseYear) AS share
FROM o"""

TOP_ACTORS_PER_GENRE_SQL = _CLEAN + """
, r AS (SELECT row_number() OVER () AS rid, list_distinct(Genres) AS gs, list_distinct(Actors) AS acs
        FROM clean WHERE FilmName IS NOT NULL),
g AS (SELECT rid, unnest(gs) AS g FROM r),
a AS (SELECT rid, unnest(acs) AS a FROM r),
p AS (SELECT g.g AS Genres, a.a AS Actors, count(*) AS films
      FROM g JOIN a ON g.rid = a.rid WHERE a.a <> 'N/A' GROUP BY 1, 2)
SELECT Genres, Actors, films, CAST(actor_rank AS INTEGER) AS actor_rank FROM (
  SELECT *, rank() OVER (PARTITION BY Genres ORDER BY films DESC) AS actor_rank FROM p)
WHERE actor_rank <= 10"""

DIRECTOR_CAREER_SPAN_SQL = _CLEAN + """
SELECT Director, min(ReleaseYear) AS first_year, max(ReleaseYear) AS last_year, count(FilmName) AS films
FROM clean WHERE Director IS NOT NULL GROUP BY Director"""

GENRE_RATING_TREND_SQL = _CLEAN + """
SELECT g AS Genres, ReleaseYear, count(r) AS rated, avg(CAST(r AS DOUBLE)) AS avg_rating
FROM (SELECT unnest(Genres) AS g, ReleaseYear, CASE WHEN NOT isnan(Rating) THEN Rating END AS r
      FROM clean WHERE ReleaseYear IS NOT NULL)
GROUP BY 1, 2"""

CLEANING_QUALITY_SUMMARY_SQL = _CLEAN + """
SELECT column_name, non_null, total FROM (
  SELECT count(*) AS total,
    count(FilmName) AS FilmName, count(LinkFilm) AS LinkFilm, count(IsMovies) AS IsMovies,
    count(ReleaseYear) AS ReleaseYear, count(Status) AS Status, count(EpisodeCount) AS EpisodeCount,
    count(Condition) AS Condition, count(Genres) AS Genres, count(Director) AS Director,
    count(Actors) AS Actors, count(Rating) AS Rating FROM clean)
UNPIVOT (non_null FOR column_name IN (FilmName, LinkFilm, IsMovies, ReleaseYear, Status,
         EpisodeCount, Condition, Genres, Director, Actors, Rating))"""
