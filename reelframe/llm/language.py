"""Tell the language of a text with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter trigram's vector binds
its letters' vectors, each permuted by its place; a text's vector bundles
(sums) those of its trigrams, and a language's prototype bundles its texts.
The prototype with the highest cosine names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import text as T

DIMENSIONS = 1024
UNKNOWN = "und"
# Cells of one matrix of trigram counts.
COUNT_CELLS = 4 << 20
# Different trigrams whose vectors are in memory at once.
SLICE_GRAMS = 8192
# Up to so many possible trigrams are numbered through a table, more by sorting.
TABLE_CELLS = 4 << 20


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each code point, the same in every task; 0 stands for everything between words."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = T.mix(T.mix(letters.astype(np.uint64) + np.uint64(1))[:, None] + words)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


class Trigrams:
    """The different trigrams of some texts; their vectors are made a slice at a time."""

    def __init__(self, letters: np.ndarray, codes: np.ndarray):
        self.letters, self.codes = letters, codes

    def __len__(self) -> int:
        return len(self.codes)

    def vectors(self, low: int, high: int) -> np.ndarray:
        n, codes = len(self.letters), self.codes[low:high]
        used, at = np.unique(np.concatenate([codes // (n * n), codes // n % n, codes % n]), return_inverse=True)
        first, middle, last = np.split(at, 3)
        letters = letter_vectors(self.letters[used])
        return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[middle] * letters[last]


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, Trigrams, np.ndarray]:
    """Letter trigrams of the texts: (text index, trigram index) of each, the different ones, letters per text."""
    joined = " ".join(["", *texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    present = np.flatnonzero(np.bincount(points))
    folded = np.array([ord(chr(p).lower()[0]) if chr(p).isalpha() else 0 for p in present])
    letters, place = np.unique(np.append(0, folded), return_inverse=True)
    table = np.zeros(present[-1] + 1, np.int64)
    table[present] = place[1:]
    at, n = table[points], len(letters)
    # A trigram has a letter in the middle, and belongs to the text of that letter.
    middle = np.flatnonzero(at[1:-1]) + 1
    code = (at[middle - 1] * n + at[middle]) * n + at[middle + 1]
    owner = owner[middle - 1]
    if n ** 3 <= TABLE_CELLS:
        there = np.zeros(n ** 3, bool)
        there[code] = True
        grams, index = np.flatnonzero(there), (np.cumsum(there) - 1)[code]
    else:
        grams, index = np.unique(code, return_inverse=True)
    return owner, index, Trigrams(letters, grams), np.bincount(owner, minlength=len(texts))


def bundle(groups: np.ndarray, n_groups: int, index: np.ndarray, grams: Trigrams) -> np.ndarray:
    """Sum of the trigram vectors of each group, through matrices of vectors and of counts of bounded size."""
    out = np.zeros((n_groups, DIMENSIONS), np.float32)
    if (groups[1:] < groups[:-1]).any():
        order = np.argsort(groups, kind="stable")
        groups, index = groups[order], index[order]
    for first in range(0, len(grams), SLICE_GRAMS):
        vectors = grams.vectors(first, first + SLICE_GRAMS)
        here = slice(None) if len(grams) <= SLICE_GRAMS else (index >= first) & (index < first + SLICE_GRAMS)
        owner, gram, step = groups[here], index[here] - first, max(1, COUNT_CELLS // len(vectors))
        for low in range(0, n_groups, step):
            high = min(low + step, n_groups)
            a, b = np.searchsorted(owner, [low, high])
            counts = np.bincount((owner[a:b] - low) * len(vectors) + gram[a:b], minlength=(high - low) * len(vectors))
            out[low:high] += counts.reshape(high - low, -1).astype(np.float32) @ vectors
    return out


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's part of each language's bundle."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, _, _ in T.steps(batch):
            names, group = np.unique(np.array(rows.column("lang").to_pylist(), object), return_inverse=True)
            owner, index, grams, _ = trigrams([t or "" for t in rows.column("text").to_pylist()])
            for name, vector in zip(names, bundle(group[owner], len(names), index, grams)):
                sums[name] = sums.get(name, 0) + np.rint(vector).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))],
                                     ["lang", "vector"])


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each non-null ``lang`` of ``docs``: one vector a language, summed over all its texts."""
    parts = docs.filter("lang IS NOT NULL").select("lang", "text").mapInArrow(_learn, "lang string, vector array<long>")
    rows = (parts.select("lang", F.posexplode("vector").alias("k", "v")).groupBy("lang", "k").agg(F.sum("v").alias("v"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("k", "v"))).alias("vector")).select("lang", "vector.v").collect())
    return {r["lang"]: np.array(r["v"], float) for r in sorted(rows, key=lambda r: r["lang"])}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``lang_score`` (cosine, 0 to 1); an earlier column of either name is replaced.

    ``und`` with score 0 stands for a text that is null or has no letter, and
    for every text when no language was learned.  Ties go to the first
    language by name.
    """
    docs = docs.drop("lang_pred", "lang_score")
    known = [k for k, v in prototypes.items() if v.any()]
    matrix = np.array([prototypes[k] / np.linalg.norm(prototypes[k]) for k in known], np.float32)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in T.steps(batch):
                owner, index, grams, letters = trigrams([t or "" for t in rows.column("text").to_pylist()])
                names, scores = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
                if known:
                    vectors = bundle(owner, len(letters), index, grams)
                    cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                    best, has = cosines.argmax(axis=1), letters > 0
                    names[has] = np.array(known, object)[best[has]]
                    scores[has] = np.clip(cosines.max(axis=1), 0, 1)[has]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 [*rows.schema.names, "lang_pred", "lang_score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(tell, ", ".join([*fields, "lang_pred string", "lang_score double"]))


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose ``text`` a language can be told at all: those with a letter."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([any(map(str.isalpha, t or "")) for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the corpus's own language marks."""
    docs = T.documents(spark, tables_dir)
    held_out: Column = T.fold("doc_id") % 4 == 2
    prototypes = learn_prototypes(docs.filter(~F.coalesce(held_out, F.lit(False))))
    return identify_language(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


ship_by_value(__name__)
