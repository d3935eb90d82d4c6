"""Search, compression and clustering of vectors against plain computations over all of them."""

from __future__ import annotations

import hashlib
import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelframe.llm import product_search as PS
from reelframe.llm import vector_clusters as VC
from reelframe.llm import vector_codes as VQ
from reelframe.llm import vectors as V

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups of similar ones of different length, many equal ones, ties, and rows that can't take part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 64))
    matrix = centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 64)) * rng.choice([0.02, 0.5, 1], (1500, 1))
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True) * rng.choice([0.3, 1, 1, 6], (1500, 1))
    matrix[300:800] = matrix[300]
    matrix[900] = 0
    out = [(int(i) * 5, [float(x) for x in v], int(i) % 3 if i % 7 else None) for i, v in enumerate(matrix)]
    odd = [(7, None, 1), (8, [float("nan")] * 64, 1), (9, [None] + [1.0] * 63, 2), (11, [float("inf")] * 64, None)]
    return out + odd


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def whole_numbers(rows, scale):
    kept = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    matrix = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * scale).astype(np.int64)
    return np.array([r[0] for r in kept]), matrix, [r[2] for r in kept]


def test_search_finds_the_largest_products(spark, vectors, rows):
    got = sorted(map(tuple, PS.largest_products(vectors, vectors.filter("vec_id % 50 = 0")).collect()))
    ids, matrix, _ = whole_numbers(rows, 256)
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(ids[q], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert got == sorted(expected)


def test_search_prunes_by_length_and_coordinate():
    """Every way of choosing candidates gives the scores of the full product."""
    rng = np.random.default_rng(1)
    matrix = rng.integers(-200, 200, (300, 16)) * rng.choice([1, 1, 8], (300, 1))
    matrix[50:60] = rng.integers(-4000, 4000, 16) + rng.integers(-2, 3, (10, 16))
    lengths = np.linalg.norm(matrix, axis=1)
    order = np.argsort(-lengths)
    bucket = PS.Block(order.astype(np.int64), lengths[order], matrix[order].astype(np.int32), np.zeros(0, np.int64))
    everything = matrix @ matrix.T
    np.fill_diagonal(everything, PS.NONE)
    bounds = np.sort(everything, axis=1)[:, -3]
    queries = PS.Block(np.arange(300), lengths, matrix.astype(np.int32), bounds)
    cosine = bounds / lengths / lengths.max()
    assert (cosine >= PS.STEEP).any() and (cosine < PS.STEEP).any()
    row, at, score = PS.best_in_bucket(queries, bucket, 3)
    assert (everything[row, order[at]] == score).all()
    assert sorted(zip(row, score)) == sorted((q, s) for q in range(300) for s in np.sort(everything[q])[-3:])


def test_search_with_few_rows(spark, vectors):
    few = vectors.filter("vec_id IN (0, 5, 7, 10)")
    found = PS.largest_products(few, few.filter("vec_id = 0")).collect()
    assert [(r["query_id"], r["rank"]) for r in found] == [(0, 1), (0, 2)]
    assert PS.largest_products(vectors.limit(0), vectors).collect() == []
    assert PS.largest_products(vectors, vectors.limit(0)).collect() == []


def test_cover_tree_assigns_like_a_full_comparison():
    rng = np.random.default_rng(2)
    for n, spread in ((1, 5), (400, 3), (3000, 2000)):
        points = rng.integers(-spread, spread, (n, 8)) + rng.choice([0, 10_000], (n, 1))
        tree = VQ.CoverTree.build(points)
        assert sorted(tree.order) == list(range(n)) and (tree.radius >= 0).all()
        for first, end, centre, radius in zip(tree.start, tree.end, tree.centre, tree.radius):
            assert ((tree.points[first:end] - centre) ** 2).sum(axis=1).max() <= radius**2 + 1e-6
        entries = points[rng.integers(0, n, 6)]
        squares = ((points[:, None] - entries) ** 2).sum(axis=2)
        code, error = tree.codes(entries)
        assert (code == squares.argmin(axis=1)).all() and (error == squares.min(axis=1)).all()
        sums = tree.sums(entries)
        assert (sums[:, 0] == np.bincount(code, minlength=6)).all()
        assert all((sums[e, 1:] == points[code == e].sum(axis=0)).all() for e in range(6))


def lloyd(matrix, centroids, rounds):
    """Rounds of assigning and averaging over whole arrays."""
    assign = lambda: ((matrix[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = assign().argmin(axis=1)
        centroids = np.array([matrix[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else old
                              for c, old in enumerate(centroids)])
    return centroids, assign().argmin(axis=1), assign().min(axis=1)


def test_codes_equal_plain_rounds(spark, vectors, rows):
    codes, codebooks = VQ.compressed(vectors, keep=["label"])
    ids, matrix, labels = whole_numbers(rows, 4096)
    order = np.argsort(ids)
    plain = [lloyd(part, part[order[:16]], 6) for part in np.split(matrix, 8, axis=1)]
    assert codebooks == [entries.tolist() for entries, _, _ in plain]
    code = ["".join(f"{part[1][i]:02x}" for part in plain) for i in range(len(ids))]
    expected = sorted(zip(ids, code, sum(part[2] for part in plain)))
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == expected
    assert {r["vec_id"]: r["label"] for r in codes.collect()} == dict(zip(ids, labels))


def test_clusters_equal_plain_rounds(spark, vectors, rows):
    found, centroids = VC.clustered(vectors, VC.by_hash(vectors, k=40, seed=2, components=64))
    ids, matrix, _ = whole_numbers(rows, 256)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    expected, cluster, distance = lloyd(matrix, matrix[order[:40]], 5)
    assert centroids == expected.tolist()
    assert sorted(map(tuple, found.collect())) == sorted(zip(ids, cluster, distance))


def test_stored_vectors(spark, tmp_path, vectors, rows):
    """The queries over a stored table: sums over labels and clusters, and digests."""
    vectors.withColumn("text", F.lit("x")).write.parquet(f"{tmp_path}/embeddings.parquet")
    usable = whole_numbers(rows, 256)[0]
    codes = VQ.vector_codes(spark, str(tmp_path)).toPandas()
    assert sorted(codes["vec_id"]) == sorted(usable) and codes["codebooks_sha256"].nunique() == 1
    sums = codes.groupby("label", dropna=False)["error"].transform("sum")
    assert (codes["label_error"] == sums).all()
    clusters = VC.vector_clusters(spark, str(tmp_path)).toPandas()
    assert (clusters["cluster_inertia"] == clusters.groupby("cluster")["distance"].transform("sum")).all()
    assert (clusters["inertia"] == clusters["distance"].sum()).all() and len(clusters) == len(usable)
    assert PS.vector_neighbours(spark, str(tmp_path)).count() == 5 * (usable % 50 == 0).sum()


def test_tables_without_usable_vectors(spark, tmp_path, vectors):
    vectors.filter("vec_id = 7").write.parquet(f"{tmp_path}/embeddings.parquet")
    for query, columns in ((PS.vector_neighbours, 4), (VQ.vector_codes, 6), (VC.vector_clusters, 6)):
        result = query(spark, str(tmp_path))
        assert result.collect() == [] and len(result.columns) == columns


def test_vectors_of_different_length():
    mixed = pa.array([[1.5], [], [-0.1, 2.0]], pa.list_(pa.float32()))
    assert V.integers(mixed, 2).tolist() == [[3, 0], [0, 0], [-1, 4]]
    assert V.unpacked(pa.array([b"\x01\0\0\0", b""])).tolist() == [[1], [0]]


def test_python_functions_run_where_the_package_is_missing(tmp_path):
    """Workers load the functions from what Spark sends them, without importing this package."""
    from pyspark import cloudpickle

    code = "import importlib.util, pickle, sys; assert importlib.util.find_spec('reelframe') is None; pickle.load(sys.stdin.buffer)"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    sent = cloudpickle.dumps([PS._searched(5), VQ._trees(8, 1), VC._numbered(1)])
    subprocess.run([sys.executable, "-c", code], input=sent, cwd=tmp_path, env=env, check=True)
