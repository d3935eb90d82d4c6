"""Exact search for the largest inner products, by vector length.

A product is the cosine times both lengths, so a long vector can score high at
a small angle only if its length allows it.  Candidates are sorted by
length, longest first, and cut into buckets of similar length; buckets form
shelves, the unit that travels.  A first look at the longest bucket gives every
query a score that its result surely reaches.  For each bucket that score,
divided by the query's and the bucket's length, is the cosine a candidate needs:

* above 1, the query skips the bucket (whole shelves are not even sent to it);
* high, candidates are chosen by coordinate: on the query's largest coordinates
  a vector at so small an angle must lie within a narrow range;
* otherwise they are chosen by length: the candidates long enough, which come first.

Whatever is left is verified with exact integer products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import vectors as V
from reelframe.session import cut_lineage

# Vectors in a bucket, queries in a block, and vectors in a shelf.
BUCKET_ROWS, BLOCK_ROWS, SHELF_ROWS = 4096, 1024, 1 << 18
# From this needed cosine on, candidates are chosen by coordinate, on so many of the query's largest coordinates.
STEEP, FOCUS = 0.9, 3
# Bounds are loosened by this much, far more than floating-point numbers are off.
SLACK = 1e-9
# Below every score.
NONE = -(1 << 62)


class Block(NamedTuple):
    """Vectors packed into one row: their ids, lengths and components, and for queries the score they surely reach."""

    ids: np.ndarray
    lengths: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, ids: bytes, lengths: bytes, vectors: bytes, bounds: bytes) -> Block:
        ids = np.frombuffer(ids, np.int64)
        return cls(ids, np.frombuffer(lengths), np.frombuffer(vectors, np.int32).reshape(len(ids), -1), np.frombuffer(bounds, np.int64))


BLOCK = "ids binary, lengths binary, vectors binary, bounds binary"


def _lengths(scale: int):
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in V.slices(batches, BUCKET_ROWS):
            matrix = V.integers(batch.column(1), scale)
            yield pa.record_batch([batch.column(0), pa.array(np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1))), V.packed(matrix)],
                                  ["vec_id", "length", "vector"])

    return lengths


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack candidates, sorted by length, into buckets; the first of each is its longest."""
    for batch in V.slices(batches, BUCKET_ROWS):
        shelf, ids, lengths, vectors = batch.columns
        lengths = np.asarray(lengths)
        yield pa.record_batch([shelf[:1], pa.array([lengths[0]]), *_packed(ids, lengths, V.unpacked(vectors), np.zeros(0, np.int64))],
                              ["shelf", "longest", "ids", "lengths", "vectors", "bounds"])


def _packed(ids, lengths, vectors, bounds) -> list[pa.Array]:
    return [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (np.asarray(ids), lengths, vectors, bounds)]


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; missing components are zeros."""
    width = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :width], candidates[:, :width]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * width
    kind = np.float64 if largest < 2**53 else np.int64
    return (queries.astype(kind) @ candidates.astype(kind).T).astype(np.int64)


def best_in_bucket(queries: Block, bucket: Block, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, candidate row, score) of each query's ``k`` best candidates in a bucket that reach the query's bound."""
    reach = queries.lengths * bucket.lengths[0]
    cosine = np.where(queries.bounds == NONE, -np.inf, queries.bounds / np.maximum(reach, 1e-300))
    # A vector of zeros scores 0 with every candidate.
    cosine[reach == 0] = -np.inf
    scores = np.full((len(queries.ids), len(bucket.ids)), NONE)
    steep = (cosine >= STEEP) & (cosine <= 1 + SLACK)
    if steep.any():
        unit = bucket.vectors / np.maximum(bucket.lengths, 1e-300)[:, None]
        for q in np.flatnonzero(steep):
            near = _near_coordinates(queries.vectors[q] / queries.lengths[q], cosine[q] - SLACK, unit)
            scores[q, near] = products(queries.vectors[q:q + 1], bucket.vectors[near])[0]
    flat = np.flatnonzero(cosine < STEEP)
    if len(flat):
        needed = np.where(cosine[flat] > 0, (cosine[flat] - SLACK) * bucket.lengths[0], 0)
        enough = np.searchsorted(-bucket.lengths, -needed, "right").max()
        scores[flat, :enough] = products(queries.vectors[flat], bucket.vectors[:enough])
    scores[(scores < queries.bounds[:, None]) | (queries.ids[:, None] == bucket.ids)] = NONE
    if scores.shape[1] > k:
        scores[scores < -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]] = NONE
    row, at = np.nonzero(scores != NONE)
    order = np.lexsort((bucket.ids[at], -scores[row, at], row))
    row, at = row[order], at[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], at[first], scores[row[first], at[first]]


def _near_coordinates(query: np.ndarray, cosine: float, unit: np.ndarray) -> np.ndarray:
    """Rows of ``unit`` vectors whose largest query coordinates allow the cosine.

    The angles from an axis to the query and to the candidate differ by the
    angle between those two at most.
    """
    angle = np.arccos(min(cosine, 1))
    near = np.ones(len(unit), bool)
    width = min(len(query), unit.shape[1])
    for axis in np.argsort(-np.abs(query[:width]))[:FOCUS]:
        own = np.arccos(np.clip(query[axis], -1, 1))
        near &= (unit[:, axis] >= np.cos(min(own + angle, np.pi)) - SLACK) & (unit[:, axis] <= np.cos(max(own - angle, 0)) + SLACK)
    return np.flatnonzero(near)


def _bounded(longest: Block | None, k: int):
    """Add to every query the score of its k-th best candidate in the longest bucket, and the length that a better one needs."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in V.slices(batches, BLOCK_ROWS):
            ids, lengths = (np.asarray(c) for c in batch.columns[:2])
            bounds = np.full(len(ids), NONE)
            if longest is not None:
                row, _, score = best_in_bucket(Block(ids, lengths, V.unpacked(batch.column(2)), bounds), longest, k)
                full = np.flatnonzero(np.bincount(row, minlength=len(ids)) == k)
                bounds[full] = score[np.searchsorted(row, full, "right") - 1]
            needed = np.where(bounds > 0, bounds / np.maximum(lengths, 1e-300) * (1 - SLACK), 0)
            yield pa.record_batch([*batch.columns, pa.array(bounds), pa.array(needed)], ["vec_id", "length", "vector", "bound", "needed"])

    return bounded


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack queries, sorted by the length they need, into blocks."""
    for batch in V.slices(batches, BLOCK_ROWS):
        ids, lengths, vectors, bounds, needed = batch.columns
        yield pa.record_batch([needed[:1], *_packed(ids, np.asarray(lengths), V.unpacked(vectors), np.asarray(bounds))],
                              ["needed", "q_ids", "q_lengths", "q_vectors", "q_bounds"])


def _searched(k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in V.slices(batches, 1):
            parts = [c[0].as_py() for c in batch.columns]
            queries, bucket = Block.read(*parts[:4]), Block.read(*parts[4:])
            row, at, score = best_in_bucket(queries, bucket, k)
            yield pa.record_batch([queries.ids[row], bucket.ids[at], score], ["query_id", "vec_id", "score"])

    return searched


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for every query, ties to the smaller id.

    Both frames have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer
    than ``k`` rows where there are fewer candidates, none for empty tables.
    Candidates are all rows but those with the query's own id.  Rows without an
    id, and vectors that are null or hold null or non-finite components, take no
    part.  Vectors of different length are compared as if the shorter one ended in
    zeros.  Equal vectors tie.  An id on several candidate rows takes a rank for
    each; an id on several query rows asks once, with the greatest vector.
    """
    order = [F.desc("length"), F.asc("vec_id")]
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    rows = vectors.count()
    shelves = 1 + max(rows // SHELF_ROWS, min(cores, rows // BUCKET_ROWS))
    known = V.usable(vectors.select(F.col("vec_id").cast("long"), "embedding")).filter("vec_id IS NOT NULL")
    shape = "vec_id long, length double, vector binary"
    buckets = cut_lineage(
        known.mapInArrow(_lengths(scale), shape).repartitionByRange(shelves, *order).sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("shelf"), "vec_id", "length", "vector")
        .mapInArrow(_buckets, f"shelf int, longest double, {BLOCK}"))
    head = buckets.orderBy(F.desc("longest")).select("ids", "lengths", "vectors", "bounds").first()
    asked = (V.usable(queries.select(F.col("vec_id").cast("long"), "embedding")).filter("vec_id IS NOT NULL")
             .groupBy("vec_id").agg(F.max("embedding").alias("embedding")))
    blocks = (asked.mapInArrow(_lengths(scale), shape)
              .mapInArrow(_bounded(head and Block.read(*head), k), f"{shape}, bound long, needed double")
              .repartitionByRange("needed", "vec_id").sortWithinPartitions("needed", "vec_id")
              .mapInArrow(_blocks, "needed double, q_ids binary, q_lengths binary, q_vectors binary, q_bounds binary"))
    # One small entry for each shelf of up to 262,144 vectors.
    reach = buckets.groupBy("shelf").agg(F.max("longest").alias("longest")).agg(F.collect_list(F.struct("shelf", "longest")).alias("shelves"))
    sent = (blocks.join(F.broadcast(reach))
            .withColumn("to", F.explode(F.filter("shelves", lambda s: s["longest"] >= F.col("needed")))).drop("shelves"))
    tiles = (sent.join(buckets, (F.col("to.shelf") == F.col("shelf")) & (F.col("longest") >= F.col("needed")))
             .select("q_ids", "q_lengths", "q_vectors", "q_bounds", "ids", "lengths", "vectors", "bounds"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.mapInArrow(_searched(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stored vectors that score highest for every fiftieth one."""
    vectors = V.stored_vectors(spark, tables_dir)
    return largest_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


ship_by_value(__name__)
