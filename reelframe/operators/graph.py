"""Co-star graph algorithms as iterative DataFrame jobs.

Each iteration is a join of the edge list with the current per-node values
and a grouped aggregation; the per-node table is checkpointed to the shared
checkpoint folder so lineage never grows across iterations and a lost
executor only costs the current iteration.  Convergence checks bring one
scalar row to the driver, never the graph.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.session import cut_lineage


def undirected(edges: DataFrame, a: str = "actor_a", b: str = "actor_b", weight: str | None = None) -> DataFrame:
    """Both directions of every edge as (src, dst[, w])."""
    extra = [F.col(weight).alias("w")] if weight else []
    return (edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra)
            .unionByName(edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src``, ``dst`` in both
    directions.  Each round takes the minimum label over a node's neighbours
    and then jumps labels to their own labels (pointer jumping), which halves
    long chains every round.  Labels only ever get smaller, so the rounds end;
    they go on until none changes.
    """
    edges = cut_lineage(edges)
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")))
    while True:
        nbr = (edges.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
               .groupBy("src").agg(F.min("nl").alias("m")))
        hooked = (labels.join(nbr.withColumnRenamed("src", "id"), "id", "left")
                  .select("id", F.col("label").alias("old"), F.least("label", F.coalesce("m", "label")).alias("label")))
        x, y = hooked.alias("x"), hooked.select("id", "label").alias("y")
        jumped = (x.join(y, F.col("x.label") == F.col("y.id"))
                  .select(F.col("x.id").alias("id"), F.least("x.label", "y.label").alias("label"), "old"))
        labels = cut_lineage(jumped.select("id", "label", (F.col("label") != F.col("old")).alias("moved")))
        if labels.filter("moved").isEmpty():
            return labels.select("id", "label")


def _laid_out(df: DataFrame, key: str) -> DataFrame:
    """``df`` checkpointed in hash partitions of ``key``, so that joins on it do not move its rows again.

    Spark remembers the layout only of plans that it does not adapt while they run.
    """
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return cut_lineage(df.repartition(int(conf.get("spark.sql.shuffle.partitions")), key))
    finally:
        conf.set("spark.sql.adaptive.enabled", before)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Weighted PageRank with the mass of edgeless nodes spread evenly.

    p(v) = (1 - d)/N + d * (sum_u p(u) w(u,v) / W(u) + D/N), where W(u) is
    u's total edge weight and D the total rank of nodes without edges.
    ``edges`` has src, dst, w in both directions, with the same weight.

    Edgeless nodes receive no inflow, so their rank, and with it D, has a
    closed form.  The others are found by Chebyshev's iteration, which in
    such a symmetric graph needs about a third of the rounds of plain
    repetition.  Nodes go by number in the rounds, and only their ranks and
    inflows move.  Rounds end when no rank changes by ``tolerance`` or more, relatively.
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("wsum"))
    named = cut_lineage(nodes.join(out_w.withColumnRenamed("src", "id"), "id", "left")
                        .select("id", F.monotonically_increasing_id().alias("no"), "wsum"))
    n, linked, weight = named.agg(F.count(F.lit(1)), F.count("wsum"), F.sum("wsum")).first()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("pagerank"))
    # The rank of an edgeless node is also what every node has before any inflow.
    least = (1.0 - damping) / (n - damping * (n - linked))
    share = cut_lineage(edges.join(named.select(F.col("id").alias("src"), F.col("no").alias("a"), "wsum"), "src")
                        .join(named.select(F.col("id").alias("dst"), F.col("no").alias("b")), "dst")
                        .select("a", "b", (F.col("w") / F.col("wsum")).alias("f")))
    share = _laid_out(share, "a")
    # A walk without jumps is at each node in proportion to its weight: a close first guess.
    left = 1.0 - least * (n - linked)
    rank = named.filter("wsum IS NOT NULL").select("no", (F.col("wsum") * F.lit(left / (weight or 1))).alias("p"), F.lit(0.0).alias("before"))
    omega = 1.0
    for i in itertools.count(1):
        inflow = (share.join(rank.select(F.col("no").alias("a"), "p"), "a")
                  .groupBy("b").agg(F.sum(F.col("p") * F.col("f")).alias("s")).withColumnRenamed("b", "no"))
        step = F.lit(least) + F.lit(damping) * F.coalesce("s", F.lit(0.0)) - F.col("before")
        rank = cut_lineage(rank.join(inflow, "no", "left")
                           .select("no", (F.lit(omega) * step + F.col("before")).alias("p"), F.col("p").alias("before")))
        omega = 1 / (1 - damping ** 2 * omega / (2 if i == 1 else 4))
        change = rank.agg(F.max(F.abs(F.col("p") - F.col("before")) / F.abs("p"))).first()[0]
        if change is None or change < tolerance:
            break
    return named.join(rank, "no", "left").select("id", F.coalesce("p", F.lit(least)).alias("pagerank"))
