"""Runnable report jobs: each reads the stored tables from a folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)`` and builds one lazy plan:
scan film_records (only the columns it needs reach the Parquet reader),
clean, aggregate.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import cleaning as C
from reelframe.operators import clean as clean_ops
from reelframe.operators import reports as R
from reelframe.operators.previews import report_previews as report_previews_of
from reelframe.sources.tables import STATE_LABELS, film_records, read_table

_CLEAN_SQL = clean_ops.CLEAN_FILMS_SQL


def _per_record_sql(column: str) -> str:
    return f"SELECT DISTINCT record_id, {column} FROM ({_CLEAN_SQL})"


# DuckDB statements of the per-record rules, used by the tests as independent
# checks; they read a view named film_records.
SERIES_FLAG_SQL = _per_record_sql("IsMovies")
RELEASE_YEAR_SQL = _per_record_sql("ReleaseYear")
AIRED_EPISODE_SQL = _per_record_sql("Status")
EPISODE_COUNT_SQL = _per_record_sql("EpisodeCount")
CONDITION_LABEL_SQL = _per_record_sql("Condition")
GENRE_LIST_SQL = _per_record_sql("Genres")
DIRECTOR_NAME_SQL = _per_record_sql("Director")
ACTOR_LIST_SQL = _per_record_sql("Actors")
RATING_VALUE_SQL = _per_record_sql("Rating")
CONDITION_COUNTS_SQL = (f"SELECT IsMovies, Condition, count(FilmName) AS FilmCount FROM ({_CLEAN_SQL}) "
                        "GROUP BY IsMovies, Condition")


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film record cleaned, duplicates kept, record_id passed through."""
    return clean_ops.clean_films(film_records(spark, tables_dir))


def clean_table_with_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean film records with the condition read through the stored state dictionary."""
    labels = read_table(spark, tables_dir, STATE_LABELS)
    return clean_ops.clean_films_with_label_table(film_records(spark, tables_dir), labels)


# -- one clean value per distinct record -----------------------------------------


def _per_record(spark: SparkSession, tables_dir: str, out: str, expr: F.Column, *cols: str) -> DataFrame:
    # Copies of a record are identical, so deduplicating on record_id over the
    # few columns a rule reads keeps the shuffle narrow.
    raw = film_records(spark, tables_dir).select("record_id", *cols).dropDuplicates(["record_id"])
    return raw.select("record_id", expr.alias(out))


def series_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, "IsMovies", C.series_flag(F.col("kind")), "kind")


def release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, "ReleaseYear", C.release_year(F.col("year_text")), "year_text")


def aired_episode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, "Status",
                       C.aired_episode(F.col("progress"), F.col("episodes")), "progress", "episodes")


def episode_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, "EpisodeCount", C.episode_count(F.col("episodes")), "episodes")


def condition_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = film_records(spark, tables_dir).select("record_id", "state").dropDuplicates(["record_id"])
    return clean_ops.with_state_label(raw, read_table(spark, tables_dir, STATE_LABELS)).select("record_id", F.col("_label").alias("Condition"))


def genre_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, "Genres", C.genre_list(F.col("genres")), "genres")


def director_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, "Director", C.director_name(F.col("director")), "director")


def actor_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, "Actors", C.actor_list(F.col("actors")), "actors")


def rating_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, "Rating", C.rating_value(F.col("rating")), "rating")


# -- reports over every record ---------------------------------------------------


def yearly_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_film_counts(clean_table(spark, tables_dir))


def genre_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.genre_film_counts(clean_table(spark, tables_dir))


def type_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.type_film_counts(clean_table(spark, tables_dir))


def actor_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.actor_film_counts(clean_table(spark, tables_dir))


def rating_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_film_counts(clean_table(spark, tables_dir))


def episode_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.episode_distribution(clean_table(spark, tables_dir))


def most_episodes_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.most_episodes_per_year(clean_table(spark, tables_dir))


def average_film_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.average_film_per_genre(clean_table(spark, tables_dir))


def actor_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.actor_pair(clean_table(spark, tables_dir))


def director_genre_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.director_genre_diversity(clean_table(spark, tables_dir))


def report_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_previews_of(clean_table(spark, tables_dir))


def genre_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.genre_year_counts(clean_table(spark, tables_dir))


def kind_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.kind_year_counts(clean_table(spark, tables_dir))


def condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.condition_counts(clean_table_with_labels(spark, tables_dir))


def director_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.director_film_counts(clean_table(spark, tables_dir))


def top_actors_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_actors_per_genre(clean_table(spark, tables_dir))


def actor_career_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.actor_career_span(clean_table(spark, tables_dir))


def rating_stats_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_stats_per_genre(clean_table(spark, tables_dir))


def yearly_genre_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_genre_share(clean_table(spark, tables_dir))


def director_career_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.director_career_span(clean_table(spark, tables_dir))


def genre_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.genre_rating_trend(clean_table(spark, tables_dir))


def cleaning_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cleaning_quality_summary(clean_table(spark, tables_dir))
