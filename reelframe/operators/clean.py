"""The cleaning projection: raw film records (all text) to typed clean film rows.

One narrow select, no shuffle.  Every report, export and history table reads
its output.  Raw columns use the short aliases

    name, link, kind, year_text, progress, episodes, state, genres,
    director, actors, rating

and the clean columns keep the names the search indices and dashboards use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions import cleaning as C
from reelframe.functions.text import WHITESPACE_SQL

RAW_COLUMNS = ["name", "link", "kind", "year_text", "progress", "episodes", "state",
               "genres", "director", "actors", "rating"]

CLEAN_COLUMNS = ["FilmName", "LinkFilm", "IsMovies", "ReleaseYear", "Status", "EpisodeCount",
                 "Condition", "Genres", "Director", "Actors", "Rating"]

# Raw fields that each clean column is made from.
RAW_FIELDS_OF = {
    "FilmName": ["name"], "LinkFilm": ["link"], "IsMovies": ["kind"], "ReleaseYear": ["year_text"], "Status": ["progress", "episodes"],
    "EpisodeCount": ["episodes"], "Condition": ["state"], "Genres": ["genres"], "Director": ["director"], "Actors": ["actors"],
    "Rating": ["rating"],
}

# Columns compared between two versions of the same film.
TRACKED_COLUMNS = ["FilmName", "IsMovies", "ReleaseYear", "Status", "EpisodeCount",
                   "Condition", "Genres", "Director", "Actors", "Rating"]


def clean_columns(labels: Mapping[str, str] | None = None) -> list:
    """The eleven clean columns as expressions over the raw aliases."""
    c = F.col
    return [
        c("name").alias("FilmName"),
        c("link").alias("LinkFilm"),
        C.series_flag(c("kind")).alias("IsMovies"),
        C.release_year(c("year_text")).alias("ReleaseYear"),
        C.aired_episode(c("progress"), c("episodes")).alias("Status"),
        C.episode_count(c("episodes")).alias("EpisodeCount"),
        C.condition_label(c("state"), labels).alias("Condition"),
        C.genre_list(c("genres")).alias("Genres"),
        C.director_name(c("director")).alias("Director"),
        C.actor_list(c("actors")).alias("Actors"),
        C.rating_value(c("rating")).alias("Rating"),
    ]


def clean_films(raw: DataFrame, keep: Sequence[str] = ("record_id",),
                labels: Mapping[str, str] | DataFrame | None = None,
                persist: bool = False) -> DataFrame:
    """Clean every raw row, duplicates included; ``keep`` columns pass through first.

    ``labels`` overrides the built-in state dictionary with another one or with
    a dictionary table.  ``persist`` keeps the result in memory and on
    disk for a pipeline that reads it many times; the caller unpersists it.
    """
    keep = [k for k in keep if k in raw.columns]
    if isinstance(labels, DataFrame):
        out = clean_films_with_label_table(raw, labels, keep)
    else:
        out = raw.select(*keep, *clean_columns(labels))
    if persist:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return out


def with_state_label(raw: DataFrame, labels_table: DataFrame) -> DataFrame:
    """``raw`` plus ``_label``: the dictionary's label for the exact state text, or the unknown one.

    A left join; adaptive execution broadcasts the dictionary when its
    measured size allows.
    """
    labels = labels_table.groupBy(F.col("state_text").alias("_state_text")).agg(F.max("label").alias("_label"))
    return (raw.join(labels, raw["state"] == labels["_state_text"], "left").drop("_state_text")
            .withColumn("_label", F.coalesce("_label", F.lit(C.UNKNOWN_CONDITION))))


def clean_films_with_label_table(raw: DataFrame, labels_table: DataFrame,
                                 keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Clean with the condition taken from a dictionary table of any size."""
    cols = clean_columns()
    cols[CLEAN_COLUMNS.index("Condition")] = F.col("_label").alias("Condition")
    keep = [k for k in keep if k in raw.columns]
    return with_state_label(raw, labels_table).select(*keep, *cols)


# DuckDB statement of the cleaning, used by the tests as an independent check.
# It reads a view named film_records and yields the clean columns plus the
# record's own identifying and time columns.
_WS = WHITESPACE_SQL
CLEAN_FILMS_SQL = f"""
SELECT record_id, crawl_id, listing_url, scraped_at, ingested_at,
  name AS FilmName,
  link AS LinkFilm,
  CASE WHEN kind = 'Phim bộ' THEN 1 ELSE 0 END AS IsMovies,
  TRY_CAST(regexp_extract(year_text, '[0-9]{{4}}') AS INTEGER) AS ReleaseYear,
  CASE WHEN TRY_CAST(regexp_extract(progress, '[0-9]+') AS INTEGER) <
            coalesce(CASE WHEN regexp_full_match(trim(episodes, '{_WS}'), '[+-]?[0-9]+')
                          THEN TRY_CAST(trim(episodes, '{_WS}') AS BIGINT) END, 0)
       THEN TRY_CAST(regexp_extract(progress, '[0-9]+') AS INTEGER) END AS Status,
  TRY_CAST(regexp_extract(episodes, '[0-9]+') AS INTEGER) AS EpisodeCount,
  CASE state WHEN 'Đang chiếu' THEN 'Ongoing' WHEN 'Hoàn thành' THEN 'Completed'
             WHEN 'Đang cập nhật' THEN 'Updating' ELSE 'Unknown' END AS Condition,
  list_transform(string_split(genres, ','), lambda e: trim(e, '{_WS}')) AS Genres,
  CASE WHEN director = 'Đang cập nhật' THEN 'Updating' ELSE trim(director, '{_WS}') END AS Director,
  CASE WHEN actors = 'Đang cập nhật' THEN NULL
       ELSE list_transform(string_split(actors, ','), lambda e: trim(e, '{_WS}')) END AS Actors,
  CASE WHEN regexp_full_match(trim(rating, '{_WS}'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(CAST(trim(rating, '{_WS}') AS DOUBLE) AS FLOAT)
       WHEN lower(trim(rating, '{_WS}')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS FLOAT) END AS Rating
FROM film_records
"""

CLEAN_FILMS_OUTPUT_SQL = ("SELECT record_id, FilmName, LinkFilm, IsMovies, ReleaseYear, Status, EpisodeCount, "
                          "Condition, Genres, Director, Actors, Rating FROM (" + CLEAN_FILMS_SQL + ")")
