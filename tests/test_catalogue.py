"""Current catalogue, history and co-star graph."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same_rows

from reelframe.operators import catalogue as CAT
from reelframe.operators import graph as G
from reelframe.plans import catalogue as P

SQL_CHECKS = [
    ("catalogue_upsert_by_link", CAT.CATALOGUE_UPSERT_BY_LINK_SQL),
    ("current_condition_counts", CAT.CURRENT_CONDITION_COUNTS_SQL),
    ("longest_series_top_k", CAT.LONGEST_SERIES_TOP_K_SQL),
    ("genre_cooccurrence", CAT.GENRE_COOCCURRENCE_SQL),
    ("director_actor_links", CAT.DIRECTOR_ACTOR_LINKS_SQL),
    ("costar_edges", CAT.COSTAR_EDGES_SQL),
    ("actor_degree", CAT.ACTOR_DEGREE_SQL),
    ("film_history_scd2", CAT.FILM_HISTORY_SCD2_SQL),
    ("catalogue_snapshot_diff", CAT.CATALOGUE_SNAPSHOT_DIFF_SQL),
    ("completion_transitions", CAT.COMPLETION_TRANSITIONS_SQL),
    ("series_progress_snapshots", CAT.SERIES_PROGRESS_SNAPSHOTS_SQL),
    ("new_episode_events", CAT.NEW_EPISODE_EVENTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKS, ids=[n for n, _ in SQL_CHECKS])
def test_matches_sql(spark, duck, tables_dir, name, sql):
    assert_same_rows(getattr(P, name)(spark, tables_dir), duck, sql)


def test_history_with_small_buckets_is_unchanged(spark, duck, tables_dir):
    # One-minute buckets split every link's records across many sub-groups.
    raw = spark.read.parquet(f"{tables_dir}/film_records.parquet")
    hist = CAT.film_history(raw, bucket_seconds=60).select(*CAT.HISTORY_COLUMNS)
    assert_same_rows(hist, duck, CAT.FILM_HISTORY_SCD2_SQL)


def _edges(spark, tables_dir):
    return [(r.actor_a, r.actor_b, r.films) for r in P.costar_edges(spark, tables_dir).collect()]


def test_actor_components_union_find(spark, tables_dir):
    got = {r.actor: r.component for r in P.actor_components(spark, tables_dir).collect()}
    parent = {a: a for a in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in _edges(spark, tables_dir):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in got:
        groups.setdefault(find(a), []).append(a)
    for members in groups.values():
        smallest = min(members)
        assert all(got[m] == smallest for m in members)
    degree = {r.actor for r in P.actor_degree(spark, tables_dir).collect()}
    assert set(got) == degree


def test_actor_pagerank_power_iteration(spark, tables_dir):
    got = {r.actor: r.pagerank for r in P.actor_pagerank(spark, tables_dir).collect()}
    nodes = sorted(got)
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, f in _edges(spark, tables_dir):
        w[idx[a], idx[b]] += f
        w[idx[b], idx[a]] += f
    out = w.sum(axis=1)
    dangling = out == 0
    trans = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    p = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = 0.15 / n + 0.85 * (p @ trans + p[dangling].sum() / n)
        if np.abs(new - p).max() < 1e-15:
            p = new
            break
        p = new
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for a in nodes:
        assert got[a] == pytest.approx(p[idx[a]], rel=1e-4)


def test_pagerank_needs_few_rounds(spark, monkeypatch):
    """A path, a star and a node without edges against the linear equations; every round writes the ranks once."""
    pairs = [(i, i + 1, 1 + i % 3) for i in range(40)] + [(50, i, 2) for i in range(51, 70)]
    names = sorted({x for a, b, _ in pairs for x in (a, b)} | {99})
    w = np.zeros((len(names), len(names)))
    for a, b, f in pairs:
        w[names.index(a), names.index(b)] = w[names.index(b), names.index(a)] = f
    out, n = w.sum(axis=1), len(names)
    flow = np.where(out[:, None] > 0, w / np.maximum(out, 1)[:, None], 1 / n).T
    expected = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    writes, cut = [], G.cut_lineage
    monkeypatch.setattr(G, "cut_lineage", lambda df: writes.append(1) or cut(df))
    edges = G.undirected(spark.createDataFrame(pairs, "actor_a long, actor_b long, films long"), weight="films")
    got = {r.id: r.pagerank for r in G.pagerank(spark.createDataFrame([(x,) for x in names], "id long"), edges).collect()}
    assert [got[x] for x in names] == pytest.approx(expected, rel=1e-5)
    assert len(writes) <= 35
