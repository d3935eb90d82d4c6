"""Group near-duplicate texts by joining MinHash signatures coordinate by coordinate.

Texts with the same shingle set are one class from the start, so any number of
exact copies costs one row.  Each class is posted under its signature's
(coordinate, value) pairs.  Two sets of the wanted similarity agree in at
least ``matches`` coordinates (but for a chance of about one in a million), so
it is enough to post a class under its rarest pairs, all but ``matches - 1``
of them: very frequent pairs are skipped, and pairs held by one class only are
never posted.  Candidates are confirmed on their full shingle sets.

A large family of near copies is linked through one centre per posting list
first; afterwards only lists that still hold several groups are looked at
again, and there only classes of different groups are compared: pair by pair
in short lists, and in long ones block by block inside the tasks, where only
true links come out.  That finds the same groups as comparing all pairs,
without ever listing them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import text as T
from reelframe.operators.graph import connected_components, undirected
from reelframe.session import cut_lineage

# Narrow side tables of ids (16 bytes a row) up to this many rows may be broadcast.
BROADCAST_ROWS = 1_000_000
# A posting list is short if so many pairs of its classes at most are left to compare.
SHORT_LIST_PAIRS = 4096
# Classes of one family that a task compares with as many others at a time.
BLOCK_CLASSES = 1024


def least_matches(permutations: int, similarity: float, miss: float = 2e-6) -> int:
    """Coordinates in which sets of this similarity agree at least, but for a chance of ``miss``."""
    p = np.cumsum(np.append(0.0, np.log(np.arange(1, permutations + 1))))
    k = np.arange(permutations + 1)
    chance = np.exp(p[-1] - p - p[::-1] + k * np.log(similarity) + (permutations - k) * np.log1p(-similarity))
    return max(1, int(np.searchsorted(np.cumsum(chance), miss)))


def _sets(width: int, permutations: int, full: bool):
    """Per text its shingle set (``full``), or the set's size, 128-bit digest and signature."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.steps(batch):
                members, sizes = T.shingles(*T.words(data, offsets), width)
                ends = np.append(0, np.cumsum(sizes))
                ids = rows.column("doc_id")
                if full:
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(members.view(np.int64)))], ["doc_id", "members"])
                    continue
                digests = []
                for salt in (0x632BE59BD9B4E019, 0xA0761D6478BD642F):
                    sums = np.append(np.uint64(0), np.cumsum(T.mix(members ^ np.uint64(salt))))
                    digests.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                signature = T.minhashes(members, sizes, permutations, seed=7).view(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * permutations, pa.int32()), pa.array(signature.ravel()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes.astype(np.int64)), *digests, lists],
                                                 ["doc_id", "n_shingles", "digest_a", "digest_b", "signature"])

    return read


def _full_sets(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, members): the whole shingle sets of the stored ``ids``."""
    return (docs.join(T.broadcast_if_small(ids, BROADCAST_ROWS), "doc_id", "left_semi")
            .mapInArrow(_sets(width, 0, True), "doc_id long, members array<long>"))


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those (a, b) pairs of ids whose full shingle sets have the wanted similarity."""
    sets = _full_sets(cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), docs, width)
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("members").alias("set_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("members").alias("set_a")), "a"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _compare_blocks(percent: int):
    """Links between the classes of two blocks of one family, by their full sets."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            sets = right["members"].combine_chunks()
            shingles, at = np.unique(sets.flatten().to_numpy(), return_inverse=True)
            sizes = np.diff(sets.offsets.to_numpy())
            begin, ids, groups = np.cumsum(sizes) - sizes, right["id"].to_numpy(), right["group"].to_numpy()
            for row in left.to_pylist():
                own = np.array(row["members"], np.int64)
                place = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                has = np.zeros(len(shingles), np.int64)
                has[place[shingles[place] == own]] = 1
                common = np.add.reduceat(has[at], begin)
                near = (100 * common >= percent * (sizes + len(own) - common)) & (groups != row["group"])
                found += [(min(row["id"], i), max(row["id"], i)) for i in ids[near].tolist()]
        return pa.table([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return compare


def family_links(families: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between different groups of each family.

    ``families`` has ``centre``, ``id`` and ``group``.  Classes outside a
    family's largest group are compared with all of the family, in pairs of
    blocks, so that no task holds more than two blocks.
    """
    sizes = families.groupBy("centre", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("centre").agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_CLASSES).cast("int")
    sets = _full_sets(cut_lineage(families.select(F.col("id").alias("doc_id")).distinct()), docs, width)
    rows = (families.join(largest.select("centre", F.col("most.group").alias("largest"), blocks.alias("blocks")), "centre")
            .join(sets.withColumnRenamed("doc_id", "id"), "id").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    columns = [F.col(c).alias(c) for c in ("centre", "x", "y", "id", "group", "members")]  # new columns for each side
    left = rows.filter("group != largest").withColumn("x", F.col("own")).withColumn("y", other).select(*columns)
    right = rows.withColumn("y", F.col("own")).withColumn("x", other).select(*columns)
    keys = ["centre", "x", "y"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(_compare_blocks(percent), "a long, b long").distinct()


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, group): the smallest id that links lead to, for every node."""
    linked = connected_components(links.select(F.explode(F.array("a", "b")).alias("id")).distinct(), undirected(links, "a", "b"))
    return nodes.join(linked, "id", "left").select("id", F.coalesce("label", "id").alias("group"))


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, group) after further links (a, b) between their members."""
    group_of = [groups.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}")) for end in ("a", "b")]
    between = cut_lineage(links.join(group_of[0], "a").join(group_of[1], "b").filter("group_a != group_b")
                          .select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
    if between.isEmpty():
        return groups
    names = linked_groups(between.select(F.explode(F.array("a", "b")).alias("id")).distinct(), between)
    return (groups.join(names.select(F.col("id").alias("group"), F.col("group").alias("merged")), "group", "left")
            .select("id", F.coalesce("merged", "group").alias("group")))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, permutations: int = 64) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (integer ``doc_id``, ``text``).

    Texts whose sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more are linked; ``component_id`` is the
    smallest ``doc_id`` that links lead to.  A text of fewer words is one
    shingle; a text without words, or null, is a group of its own.  Rows that
    repeat a ``doc_id`` should have the same text: the id's group is then the
    same for each.  A null id is treated as the smallest integer.
    """
    lowest = -(1 << 63)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"), "text")
    rows = cut_lineage(texts.mapInArrow(
        _sets(width, permutations, False),
        "doc_id long, n_shingles long, digest_a long, digest_b long, signature array<int>"))
    classes = cut_lineage(rows.filter("n_shingles > 0").groupBy("digest_a", "digest_b").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")))

    # Sets so small that one differing shingle is too much are linked by equality alone.
    matches = least_matches(permutations, percent / 100)
    comparable = classes.filter(100 * F.col("n") >= percent * (F.col("n") + 1))
    posted = (comparable.select("id", "n", F.posexplode("signature").alias("k", "value"))
              .select("id", "n", (F.col("k").cast("long") * (1 << 32) + F.col("value")).alias("pair")))
    shared = posted.groupBy("pair").agg(F.count("*").alias("held")).filter("held > 1")
    prefix = F.array_sort(F.collect_list(F.struct("held", "pair")))
    room = permutations - matches + 1 - (permutations - F.size("pairs"))
    postings = cut_lineage(
        posted.join(shared, "pair").groupBy("id", "n").agg(prefix.alias("pairs")).filter(room > 0)
        .select("id", "n", F.explode(F.slice("pairs", F.lit(1), room)).alias("p")).select("id", "n", F.col("p.pair").alias("pair")))

    near = (100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
    centres = postings.groupBy("pair").agg(F.min(F.struct("id", "n")).alias("c")).select("pair", F.col("c.id").alias("a"), F.col("c.n").alias("m"))
    stars = cut_lineage(postings.join(centres, "pair").filter(near & (F.col("id") > F.col("a")))
                        .select("a", F.col("id").alias("b")).distinct())
    links = cut_lineage(confirmed_pairs(stars, texts, width, percent))
    nodes = postings.select("id").distinct()
    groups = cut_lineage(linked_groups(nodes, links))

    # Lists that still hold several groups: each group but the largest against all others.
    members = postings.join(groups, "id")
    sizes = members.groupBy("pair", "group").agg(F.count("*").alias("size"))
    mixed = (sizes.groupBy("pair").agg(F.max(F.struct("size", "group")).alias("most"), F.sum("size").alias("size"), F.count("*").alias("groups"))
             .filter("groups > 1").select("pair", F.col("most.group").alias("largest"),
                                          ((F.col("size") - F.col("most.size")) * F.col("size") <= SHORT_LIST_PAIRS).alias("short")))
    members = cut_lineage(members.join(mixed, "pair"))
    families = cut_lineage(members.filter("NOT short").join(centres.select("pair", F.col("a").alias("centre")), "pair")
                           .select("centre", "id", "group").distinct())
    members = members.filter("short")
    fewer = members.filter("group != largest").select("pair", F.col("id").alias("x"), F.col("n").alias("m"), F.col("group").alias("other"))
    rest = (members.join(fewer, "pair").filter(near & (F.col("group") != F.col("other")))
            .select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct()
            .join(stars, ["a", "b"], "left_anti"))
    signatures = comparable.select("id", "signature")
    agree = F.size(F.filter(F.zip_with("s", "signature", lambda s, t: s == t), lambda same: same))
    likely = cut_lineage(
        rest.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("s")), "a")
        .join(signatures.select(F.col("id").alias("b"), "signature"), "b").filter(agree >= matches).select("a", "b"))
    more = cut_lineage(confirmed_pairs(likely, texts, width, percent).unionByName(family_links(families, texts, width, percent)))
    groups = merged_groups(groups, more)

    component = (classes.join(groups, "id", "left")
                 .select("digest_a", "digest_b", F.coalesce("group", "id").alias("component_id")))
    out = rows.join(component, ["digest_a", "digest_b"], "left")
    found = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", found.alias("component_id"), (found == F.col("doc_id")).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: three-word shingles, similarity 0.85 or more; the smallest id is kept."""
    return near_duplicate_groups(T.documents(spark, tables_dir).select("doc_id", "text"), width=3, percent=85)


ship_by_value(__name__)
