"""Runnable jobs on the current catalogue, its history and the co-star graph."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import catalogue as CAT
from reelframe.operators import graph as G
from reelframe.operators import names as N
from reelframe.operators import similar as SIM
from reelframe.operators.clean import with_state_label
from reelframe.session import cut_lineage
from reelframe.sources.tables import STATE_LABELS, film_records, read_table

MID_2024 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
START_2025 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATE_LABELS)


def _new_table(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex}"


def catalogue_upsert_by_link(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the stored records into the catalogue ``table`` (a new one if none is named) and return it."""
    merged = CAT.upsert_catalogue(film_records(spark, tables_dir), table or _new_table("catalogue"))
    return merged.select(*CAT.CATALOGUE_COLUMNS)


def catalogue_best_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.catalogue_best_known(film_records(spark, tables_dir))


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SIM.similar_films(CAT.current_catalogue(film_records(spark, tables_dir), columns=["Genres", "Actors", "Director"]))


def catalogue_star_schema(spark: SparkSession, tables_dir: str, prefix: str = "catalogue_") -> DataFrame:
    return N.write_star_schema(CAT.current_catalogue(film_records(spark, tables_dir)), prefix)


def title_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.title_suggestions(CAT.current_catalogue(film_records(spark, tables_dir), columns=["FilmName", "ReleaseYear"]))


def current_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.current_condition_counts(film_records(spark, tables_dir), _labels(spark, tables_dir))


def longest_series_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.longest_series_top_k(film_records(spark, tables_dir))


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.genre_cooccurrence(film_records(spark, tables_dir))


def director_actor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.director_actor_links(film_records(spark, tables_dir))


def costar_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.costar_edges(film_records(spark, tables_dir))


def actor_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.actor_degree(film_records(spark, tables_dir))


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    # The casts feed both the node and the edge list of every iteration:
    # compute them once.
    casts = cut_lineage(CAT.current_casts(film_records(spark, tables_dir)))
    nodes = casts.select(F.explode("cast").alias("id")).distinct()
    return nodes, CAT.costar_edges_from_casts(casts)


def actor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    casts = cut_lineage(CAT.current_casts(film_records(spark, tables_dir)))
    nodes = casts.select(F.explode("cast").alias("id")).distinct()
    # Linking every actor to the first of the cast connects the same actors as all pairs do.
    edges = (casts.select(F.get("cast", 0).alias("actor_a"), F.explode("cast").alias("actor_b"))
             .filter("actor_a <> actor_b").distinct())
    labels = G.connected_components(nodes, G.undirected(edges))
    return labels.select(F.col("id").alias("actor"), F.col("label").alias("component"))


def actor_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    ranks = G.pagerank(nodes, G.undirected(edges, weight="films"))
    return ranks.select(F.col("id").alias("actor"), "pagerank")


def film_history_scd2(spark: SparkSession, tables_dir: str, table: str | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Bring the history ``table`` up to date with records landed from ``since`` on (all without it) and return it.

    Without a table's name, a new history is made.
    """
    raw = film_records(spark, tables_dir)
    new = raw if since is None else raw.filter(F.col("ingested_at") >= F.lit(since))
    return CAT.upsert_history(new, raw, table or _new_table("film_history")).select(*CAT.HISTORY_COLUMNS)


def catalogue_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.catalogue_snapshot_diff(film_records(spark, tables_dir), MID_2024, START_2025,
                                       _labels(spark, tables_dir))


def completion_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.completion_transitions(_with_condition(spark, tables_dir))


def _with_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = film_records(spark, tables_dir).select("link", "scraped_at", "state")
    return with_state_label(raw, _labels(spark, tables_dir)).select("link", "scraped_at", F.col("_label").alias("Condition"))


def series_progress_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.series_progress_snapshots(film_records(spark, tables_dir)).select(
        "link", "crawl_id", "seen_at", "aired")


def new_episode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.new_episode_events(CAT.series_progress_snapshots(film_records(spark, tables_dir)))
