"""Cluster vectors around centroids, with distances read from small tables.

Components are integers, and a slice of vectors holds each of them in few
different values.  Once, every slice is stored as the values that occur in each
dimension and, for every vector, the number of its value.  A round then
tabulates the squared difference between each occurring value and each centroid,
dimension by dimension, and a vector's distances are a sum of rows looked up
in these tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import vectors as V
from reelframe.session import cut_lineage

# Vectors in a slice: their distances to all centroids stay in the processor's cache.
SLICE_ROWS = 2048


def _numbered(scale: int):
    """Store a slice as ids, the values that occur in each dimension, and the number of every vector's value there."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in V.slices(batches, SLICE_ROWS):
            found = [np.unique(column, return_inverse=True) for column in V.integers(batch.column(1), scale).T]
            yield pa.record_batch([pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0)),
                                   pa.array([[values.tobytes() for values, _ in found]], pa.list_(pa.binary())),
                                   pa.array([[at.astype(np.uint16).tobytes() for _, at in found]], pa.list_(pa.binary()))],
                                  ["ids", "occurring", "numbers"])

    return numbered


def _read(row: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """(occurring values, every vector's value number) for each dimension."""
    return [(np.frombuffer(values, np.int32).astype(np.int64), np.frombuffer(at, np.uint16))
            for values, at in zip(row.column("occurring")[0].as_py(), row.column("numbers")[0].as_py())]


def nearest(dimensions: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector, ties to the smaller number, and its squared distance."""
    distances = np.zeros((len(dimensions[0][1]), len(centroids)), np.int64)
    for (values, at), component in zip(dimensions, centroids.T):
        distances += ((values[:, None] - component) ** 2)[at]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _sums(centroids: np.ndarray):
    """Number and sum of the vectors nearest to each centroid, over all slices of a task."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        total = np.zeros((1 + width, k), np.int64)
        for row in V.slices(batches, 1):
            dimensions = _read(row)
            cluster, _ = nearest(dimensions, centroids)
            total[0] += np.bincount(cluster, minlength=k)
            for i, (values, at) in enumerate(dimensions, 1):
                # Sums of 2,048 values of up to 2**24 are exact in floating point.
                total[i] += np.bincount(cluster, weights=values[at], minlength=k).astype(np.int64)
        yield pa.record_batch([np.arange(k), *total], ["cluster", "n", *(f"s{i}" for i in range(width))])

    return sums


def _assigned(centroids: np.ndarray):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in V.slices(batches, 1):
            cluster, distance = nearest(_read(row), centroids)
            yield pa.record_batch([row.column("ids").flatten(), cluster.astype(np.int32), distance], ["vec_id", "cluster", "distance"])

    return assigned


def clustered(vectors: DataFrame, start: DataFrame, components: int = 64, rounds: int = 5, scale: int = 256) -> tuple[DataFrame, list[list[int]]]:
    """Every vector's cluster and squared distance to its centroid, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; ``start`` holds, in order, the
    ``embedding`` of each first centroid, few enough for one machine.  In each
    round every vector goes to the nearest centroid (ties to the smaller number)
    and every centroid that has vectors moves to the rounded-down mean of
    theirs.  Vectors that are null, hold null or non-finite components or do not
    have exactly ``components`` of them are left out.  Repeated rows each count.
    Without vectors or first centroids the result is empty.
    """
    known = V.usable(vectors.select("vec_id", "embedding"), components)
    out = StructType([known.schema["vec_id"]]).add("cluster", IntegerType()).add("distance", LongType())
    first = [r["embedding"] for r in V.usable(start.select("embedding"), components).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], out), []
    centroids = V.integers(pa.array(first, pa.list_(pa.float64())), scale).astype(np.int64)
    ids = known.schema["vec_id"].dataType.simpleString()
    slices = cut_lineage(known.mapInArrow(_numbered(scale), f"ids array<{ids}>, occurring array<binary>, numbers array<binary>"))
    columns = ["n", *(f"s{i}" for i in range(components))]
    for _ in range(rounds):
        # One row a centroid comes back.
        sums = slices.mapInArrow(_sums(centroids), "cluster long, " + ", ".join(f"{c} long" for c in columns))
        centroids = centroids.copy()
        for cluster, n, *total in sums.groupBy("cluster").agg(*(F.sum(c) for c in columns)).filter("`sum(n)` > 0").collect():
            centroids[cluster] = [s // n for s in total]
    return slices.mapInArrow(_assigned(centroids), out), centroids.tolist()


def by_hash(vectors: DataFrame, k: int, seed: int, components: int) -> DataFrame:
    """``k`` usable vectors picked by the hash of seed and id, the same ones on every run; ties to the smaller vector."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return V.usable(vectors, components).orderBy(F.asc_nulls_last(digest), "embedding").limit(k)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the stored vectors, with the inertia of each cluster and of all."""
    vectors = V.stored_vectors(spark, tables_dir)
    found, centroids = clustered(vectors, by_hash(vectors, k=40, seed=2, components=64))
    found = cut_lineage(found)
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)],
                                    "number int, centroid_sha256 string")
    # One row a centroid.
    inertia = found.groupBy(F.col("cluster").alias("number")).agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    clusters = inertia.join(digests, "number").join(total)
    return (found.join(F.broadcast(clusters), F.col("cluster") == F.col("number"))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


ship_by_value(__name__)
