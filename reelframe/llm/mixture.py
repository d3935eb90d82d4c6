"""Mix the sources of a corpus to target weights.

The words of each source, text after text, are packed into blocks of fixed
length.  Output shards have a fixed number of slots; how many slots of a shard
each source fills is drawn from a multinomial distribution, given the totals
that the targets ask for.  A source's draws walk through its blocks in a
pseudorandom order, pass after pass, so no block is used twice before all are
used once.  Slots and blocks meet in a join on (source, block).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import text as T

WEIGHTS = [3.0, 1.0, 2.0]
# Texts of one source that are numbered together: so many at most on average, with so many words.
BUCKET_ROWS, BUCKET_WORDS = 100_000, 2_000_000
# Groups of shards that the driver divides the draws among; tasks divide them further.
SHARD_GROUPS = 512


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, the excess is shared anew by weight."""
    caps, targets = [most * s for s in sizes], [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s], min(total, sum(caps := [most * s for s in sizes]))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if weights[i] * unit > caps[i]]
        for i in over or open_:
            targets[i] = caps[i] if over else weights[i] * unit
        left -= sum(caps[i] for i in over)
        open_ = [i for i in open_ if i not in over] if over else []
    return targets


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom permutation of 0 .. size - 1: a Feistel network, walked until inside."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        high, low = out[outside] >> half[outside], out[outside] & mask[outside]
        for step in range(4):
            high, low = low, high ^ (T.mix(low + seed[outside] + np.uint64(step * 0x9E3779B9)) & mask[outside])
        out[outside] = (high << half[outside]) | low
        outside[outside] = out[outside] >= size[outside].astype(np.uint64)
    return out.astype(np.int64)


def _divide(counts: np.ndarray, slots: list[int], rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Multinomial counts per part, given that all parts together use up ``counts``."""
    left = counts.copy()
    for n in slots:
        part = rng.multivariate_hypergeometric(left, n, method="marginals")
        left -= part
        yield part


def _slots(blocks: list[int], shard_slots: int, seed: int):
    """Expand groups of shards into slots: (shard, slot, source_no, block)."""

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = np.array(blocks, np.int64)
        for frame in frames:
            for group in frame.itertuples():
                counts, first = np.array(group.counts, np.int64), np.array(group.first, np.int64)
                rng, total = np.random.default_rng([seed, 1, group.shard]), int(counts.sum())
                parts = [min(shard_slots, total - at) for at in range(0, total, shard_slots)]
                for k, part in enumerate(_divide(counts, parts, rng)):
                    source = np.repeat(np.arange(len(part)), part)
                    draw_no = np.arange(len(source)) - np.repeat(np.cumsum(part) - part, part) + first[source]
                    first += part
                    block = permuted(draw_no % size[source], size[source], source.astype(np.uint64) * np.uint64(977) + np.uint64(seed))
                    yield pd.DataFrame({"shard": group.shard + k, "slot": rng.permutation(len(source)), "source_no": source, "block": block})

    return draw


class Mixture:
    """The plan of one mix: numbered sources with their targets, every text's place, and the slots.

    ``docs`` has ``doc_id``, ``text`` and ``source``; one row per source
    reaches the driver.  Sources are taken in code point order, null last, and
    ``weights`` repeat over them.  The same input gives the same mix.
    """

    def __init__(self, docs: DataFrame, weights: list[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                 block_words: int = 128, shard_slots: int = 4096, seed: int = 11):
        docs = docs.select("doc_id", "text", "source")
        spark, self.block_words = docs.sparkSession, block_words
        size = F.coalesce(F.regexp_count("text", F.lit(T.WORD)), F.lit(0)).cast("long")
        totals = (docs.select("source", size.alias("size")).groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
                  .orderBy(F.col("source").asc_nulls_last()).collect())
        sizes = [r["size"] for r in totals]
        targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
        blocks = [-(-s // block_words) for s in sizes]
        draws = np.array([min(round(t * b / s), int(most * b)) if s else 0 for t, b, s in zip(targets, blocks, sizes)], np.int64)
        self.sources = spark.createDataFrame(
            [(i, r["source"], r["size"], t, 1 + max(r["rows"] // BUCKET_ROWS, r["size"] // BUCKET_WORDS)) for i, (r, t) in enumerate(zip(totals, targets))],
            "source_no int, name string, source_size long, target double, buckets long")

        shards = -(-int(draws.sum()) // shard_slots)
        cuts = sorted({shards * g // SHARD_GROUPS for g in range(SHARD_GROUPS + 1)})
        sums = [min(b * shard_slots, int(draws.sum())) - a * shard_slots for a, b in zip(cuts, cuts[1:])]
        groups, first = [], np.zeros(len(draws), np.int64)
        for at, part in zip(cuts, _divide(draws, sums, np.random.default_rng([seed, 0]))):
            groups.append((at, part.tolist(), first.tolist()))
            first = first + part
        # Slots grow with the corpus though they start from a few rows, which Spark takes for their size: joins with them
        # ask for a merge, so that they are never broadcast.
        self.slots = (spark.createDataFrame(groups, "shard long, counts array<long>, first array<long>").repartition(max(1, len(groups)))
                      .mapInPandas(_slots(blocks, shard_slots, seed), "shard long, slot long, source_no int, block long"))

        # Where each text begins in its source: within a bucket of texts, plus the buckets before.
        rows = (docs.withColumn("size", size)
                .join(F.broadcast(self.sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
                .withColumn("order", F.xxhash64("doc_id", "text")).withColumn("bucket", F.pmod("order", "buckets")))
        sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
        before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.select("source_no", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"))
        inside = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        self.texts = (rows.withColumn("begin", F.sum("size").over(inside) - F.col("size")).join(sums, ["source_no", "bucket"])
                      .withColumn("begin", F.col("begin") + F.col("skipped")).drop("skipped", "bucket", "buckets", "order"))

    def _pieces(self) -> tuple[Column, Column, Column]:
        """Blocks that a text touches, and its first word and number of words in ``block``."""
        n, begin, end = self.block_words, F.col("begin"), F.col("begin") + F.col("size")
        blocks = F.sequence(F.floor(begin / n), F.floor((end - 1) / n))
        low, high = F.greatest(begin, F.col("block") * n), F.least(end, (F.col("block") + 1) * n)
        return blocks, low - begin, high - low

    def words_taken(self) -> DataFrame:
        """Every text with ``size``, ``source_size``, ``target`` and ``taken``: how many of its words the mix has, repeats counted."""
        blocks, _, length = self._pieces()
        texts = self.texts.select("doc_id", "size", "source_size", "target", "source_no", "begin")
        times = self.slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
        taken = (texts.filter("size > 0").withColumn("block", F.explode(blocks)).withColumn("n", length)
                 .join(times.hint("merge"), ["source_no", "block"], "left")
                 .groupBy(*texts.columns).agg(F.coalesce(F.sum(F.col("n") * F.col("times")), F.lit(0)).alias("taken")))
        return taken.unionByName(texts.filter("size = 0").withColumn("taken", F.lit(0).cast("long"))).drop("source_no", "begin")

    def blocks(self) -> DataFrame:
        """The mix itself: (shard, slot, source, doc_ids, text), one block of words a row, with the ids of its texts in order."""
        n, begin, end = self.block_words, F.col("begin"), F.col("begin") + F.col("size")
        blocks, _, _ = self._pieces()

        def piece(words: Column, block: Column) -> Column:
            low, high = F.greatest(begin, block * n), F.least(end, (block + 1) * n)
            return F.struct(block.alias("block"), F.array_join(F.slice(words, (low - begin + 1).cast("int"), (high - low).cast("int")), " ").alias("piece"))

        # The outer array holds one list of words, so that a text is cut into words once and not for every block.
        words = F.array(F.regexp_extract_all("text", F.lit(T.WORD), F.lit(0)))
        pieces = F.flatten(F.transform(words, lambda w: F.transform(blocks, lambda b: piece(w, b))))
        packed = (self.texts.filter("size > 0").select("source_no", "source", "doc_id", "begin", F.inline(pieces))
                  .groupBy("source_no", "block").agg(F.first("source").alias("source"),
                                                     F.array_sort(F.collect_list(F.struct("begin", "doc_id", "piece"))).alias("pieces"))
                  .select("source_no", "block", "source", F.col("pieces.doc_id").alias("doc_ids"), F.array_join("pieces.piece", " ").alias("text")))
        return packed.join(self.slots.hint("merge"), ["source_no", "block"]).select("shard", "slot", "source", "doc_ids", "text")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of the corpus's sources, weighing 3, 1, 2 and so on, takes each document's words."""
    docs = T.documents(spark, tables_dir).select("doc_id", "text", "source")
    return Mixture(docs).words_taken().select("doc_id", "size", "source_size", "target", "taken")


ship_by_value(__name__)
