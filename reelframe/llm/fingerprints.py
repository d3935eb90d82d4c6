"""MinHash fingerprints of texts: compare them, and join their bands to find similar texts.

A fingerprint holds, for each of many universal hash functions, the smallest
hash of a text's five-word shingles.  The share of equal places estimates the
Jaccard similarity of two texts' shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import text as T
from reelframe.llm.near_duplicates import confirmed_pairs, family_links, linked_groups
from reelframe.session import cut_lineage

SHINGLE_WORDS = 5
PLACES = 128


def fingerprints_of(texts: pa.Array) -> np.ndarray:
    """One row of ``PLACES`` 16-bit values per text."""
    parts = [T.minhashes(*T.shingles(*T.words(data, offsets), SHINGLE_WORDS), PLACES, seed=3).astype(">u2")
             for _, data, offsets in T.steps(pa.RecordBatch.from_arrays([texts], ["text"]))]
    return np.concatenate(parts) if parts else np.zeros((0, PLACES), ">u2")


def _written(fingerprints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in fingerprints]


def fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``fingerprint``, four hexadecimal digits a place; null is an empty text, and all empty texts are alike."""
    docs = docs.drop("fingerprint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_written(fingerprints_of(batch.column("text"))), pa.string())],
                                             [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(add, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "fingerprint string"]))


def widest_band(percent: int, miss: float = 1e-6) -> int:
    """Most places a band may have so that texts of this similarity share one at least, but for a chance of ``miss``."""
    missed = lambda places: (1 - (percent / 100) ** places) ** (PLACES // places)
    return max((places for places in range(1, PLACES + 1) if missed(places) <= miss), default=1)


def similar_texts(docs: DataFrame, percent: int = 80, band_places: int | None = None) -> DataFrame:
    """(a, b): ids, a the smaller, of texts with a Jaccard similarity of ``percent`` hundredths or more.

    Fingerprints are cut into bands of ``band_places``, by default as wide as
    ``widest_band`` allows.  Texts with an equal band meet at the band's
    smallest id and are verified there on their full shingle sets.  Those of a
    band that are still in different groups are then compared with each other.
    So links lead from each text to all that are similar to it, while a large
    family of copies costs about one pair a member, not all pairs.
    """
    band_places = band_places or widest_band(percent)
    digits = 4 * band_places
    band = F.transform(F.sequence(F.lit(0), F.lit(PLACES // band_places - 1)),
                       lambda k: F.xxhash64(k, F.substring("fingerprint", k * digits + 1, F.lit(digits))))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    rows = cut_lineage(fingerprint(texts.filter(F.regexp_like("text", F.lit(T.WORD))))
                       .select("doc_id", F.sha2("text", 256).alias("content"), "fingerprint"))
    # Equal texts are linked at once, and only the first of them is compared with others.
    firsts = rows.groupBy("content").agg(F.min("doc_id").alias("a"), F.first("fingerprint").alias("fingerprint"))
    equal = rows.select("doc_id", "content").join(firsts.select("content", "a"), "content").filter("a < doc_id").select("a", F.col("doc_id").alias("b"))
    bands = firsts.select(F.col("a").alias("id"), F.explode(band).alias("band"))
    centres = bands.groupBy("band").agg(F.min("id").alias("centre"))
    met = cut_lineage(bands.join(centres, "band").filter("centre < id").select("centre", "id").distinct())
    links = cut_lineage(confirmed_pairs(met.select(F.col("centre").alias("a"), F.col("id").alias("b")), texts, SHINGLE_WORDS, percent))
    groups = linked_groups(met.select("id").distinct(), links)
    families = cut_lineage(met.join(groups, "id"))
    mixed = families.groupBy("centre").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("centre")
    more = family_links(families.join(mixed, "centre"), texts, SHINGLE_WORDS, percent)
    return equal.unionByName(links).unionByName(more).distinct()


def _compare(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Compare each text but the last with the next one, and with itself after half of the next has replaced its second half."""
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
    own, changed = fingerprints_of(pa.array(texts, pa.string())), fingerprints_of(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()), pa.array(edited, pa.string()),
         pa.array(_written(own[:-1]), pa.string()), pa.array(_written(changed), pa.string()),
         pa.array((own[:-1] == changed).mean(axis=1)), pa.array((own[:-1] == own[1:]).mean(axis=1))],
        ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


_COMPARED = ("doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next row's; the rows that are there as another part's neighbour (``after``) get no result."""
    ids, texts, after = [], [], []
    for batch in batches:
        for step, _, _ in T.steps(batch):
            ids, texts = ids + step.column("doc_id").to_pylist(), texts + step.column("text").to_pylist()
            after += step.column("after").to_pylist()
            yield _compare(ids, texts).filter(pa.array([not a for a in after[:-1]], pa.bool_()))
            ids, texts, after = ids[-1:], texts[-1:], after[-1:]


def compare_with_next(docs: DataFrame, part_bytes: int = 16 << 20) -> DataFrame:
    """Fingerprint every text and its edited form, in descending order of (``doc_id``, ``text``); the first follows the last.

    The edited form has its last half replaced by the start of the next text.
    Quantiles of the ids cut the corpus into parts of about ``part_bytes``,
    and each text moves once, to its part.  The first text of a part also goes
    to the end of the part before it.  Spark sorts the parts and tasks read
    them as a stream, so a part with very long texts needs no more memory.  A
    null text is empty, a null id comes last; a single text is its own neighbour.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = T.parts_for(docs, part_bytes=part_bytes)
    cuts = sorted(set(texts.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 100 * n)).first()[0] or []))
    # Binary search for the number of cuts below an id.
    bounds, top = F.lit(cuts or [0]).cast("array<long>"), len(cuts).bit_length()
    part = F.aggregate(F.lit([1 << k for k in reversed(range(top))] or [0]), F.lit(0),
                       lambda at, step: F.when((step > 0) & (F.get(bounds, at + step - 1) < F.col("doc_id")), at + step).otherwise(at))
    texts = texts.withColumn("part", part)
    # Per part the id that it begins with, and the part that comes before it.
    first, before = [None] * (len(cuts) + 1), [0] * (len(cuts) + 1)
    filled = sorted(texts.groupBy("part").agg(F.max("doc_id")).collect())
    for (at, begin), (above, _) in zip(filled, filled[1:] + filled[:1]):
        first[at], before[at] = begin, above
    begins = F.col("doc_id").eqNullSafe(F.get(F.lit(first).cast("array<long>"), F.col("part")))
    own = F.struct(F.col("part"), F.lit(False).alias("after"))
    neighbour = F.struct(F.get(F.lit(before), F.col("part")).alias("part"), F.lit(True).alias("after"))
    return (texts.select("doc_id", "text", F.inline(F.when(begins, F.array(own, neighbour)).otherwise(F.array(own))))
            .repartition("part").sortWithinPartitions("part", "after", F.desc_nulls_last("doc_id"), F.desc("text"))
            .mapInArrow(_in_order, _COMPARED))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document before and after half of it was replaced, and how alike they still are."""
    return compare_with_next(T.documents(spark, tables_dir)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


ship_by_value(__name__)
