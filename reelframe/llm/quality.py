"""Score the quality of texts with a Bradley-Terry model learned from preference pairs.

Every good example is preferred to every bad one.  The model gives each text a
strength, a weighted sum of its features, and the chance that one text is
preferred to another is the logistic function of their difference.  The
strength at the quantile that splits the examples as their labels do becomes
the threshold.  Many examples are dealt into parts; tasks learn from one part
each, and the mean of their models is the model of all examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import text as T

# About so many labelled texts are learned from together, and so many preference pairs drawn among them.
PART_EXAMPLES = 20_000
PAIRS = 60_000
# Of the rarer label, a part has about so many examples at least.
LEAST_EXAMPLES = 50
# A text whose score is at least this counts as good.
THRESHOLD = 0.3

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'", b"!?", b"|", b"#$%&*+=<>^~@_\\/{}[]()\"`", b"\n"]
_CLASS = np.zeros(256, np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _i + 1


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of shape features per text: character classes, repetition, word and line lengths."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(owner * 8 + _CLASS[data], minlength=8 * n).reshape(n, 8)[:, 1:]
    hashes, counts = T.words(data, offsets)
    many = np.maximum(counts, 1)
    word_owner = np.repeat(np.arange(n), counts)
    again = np.bincount(word_owner[1:][(hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1])], minlength=n) if len(hashes) else np.zeros(n)
    single, triple = (T.shingles(hashes, counts, w)[1] / many for w in (1, 3))
    shares = np.column_stack([kinds / size[:, None], again / many, 1 - single, np.clip(1 - triple - 2 / many, 0, 1)])
    lengths = np.column_stack([np.log1p(counts), size / many / 10])
    # Square roots and steps let a weighted sum tell "none" from "a little".
    return np.column_stack([shares, np.sqrt(shares), shares > 0.002, shares > 0.02, lengths, lengths ** 2]).astype(np.float64)


class PairwiseModel:
    """Bradley-Terry strengths from feature rows: logistic regression, without a constant, on differences within pairs."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3, seed: int = 5):
        self.centre = rows.mean(axis=0) if len(rows) else 0.0
        self.scale = np.maximum(rows.std(axis=0), 1e-6) if len(rows) else 1.0
        x, rng = (rows - self.centre) / self.scale, np.random.default_rng(seed)
        good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        self.weights, self.cut, self.slope = np.zeros(rows.shape[1]), 0.0, 1.0
        self.only = float(len(bad) == 0)
        if not len(good) or not len(bad):
            return
        gap = x[rng.choice(good, pairs)] - x[rng.choice(bad, pairs)]
        for _ in range(25):  # Newton steps on the penalised logistic loss
            p = 1 / (1 + np.exp(np.clip(gap @ self.weights, -30, 30)))
            gradient = gap.T @ p / pairs - penalty * self.weights
            hessian = (gap * (p * (1 - p))[:, None]).T @ gap / pairs + penalty * np.eye(len(self.weights))
            move = np.linalg.solve(hessian, gradient)
            self.weights += move
            if np.abs(move).max() < 1e-6:
                break
        strength = x @ self.weights
        self.cut = float(np.quantile(strength, len(bad) / len(labels)))
        self.slope = 2 / max(float(strength.std()), 1e-6)

    def linear(self) -> tuple[np.ndarray, float]:
        """Factors of the features and a constant whose sum is the log odds of a good text, those of ``THRESHOLD`` at the cut."""
        if not self.weights.any():
            return self.weights, 30.0 if self.only else -30.0
        factors = self.slope * self.weights / self.scale
        return factors, float(np.log(THRESHOLD / (1 - THRESHOLD)) - self.slope * self.cut - factors @ self.centre)


class QualityModel:
    """Scores from 0 to 1 by a weighted sum of the features.  With labels of one kind only, all texts score that kind."""

    def __init__(self, factors: np.ndarray, constant: float):
        self.factors, self.constant = factors, constant

    def score(self, rows: np.ndarray) -> np.ndarray:
        if not self.factors.any():
            return np.full(len(rows), float(self.constant > 0))
        return 1 / (1 + np.exp(-np.clip(rows @ self.factors + self.constant, -30, 30)))


def _learn_part(part: pa.Table) -> pa.Table:
    part = part.sort_by("doc_id")
    x = part.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
    factors, constant = PairwiseModel(x, part.column("label").to_numpy()).linear()
    return pa.table({"n": [len(part)], "factors": [factors.tolist()], "constant": [constant]})


def learn_quality(examples: DataFrame, part_examples: int = PART_EXAMPLES) -> QualityModel:
    """Learn from all rows of ``text`` and 0/1 ``label``; one model for each part of them is all that reaches the driver."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.steps(batch):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), pa.array(features(data, offsets).tolist())],
                                                 ["doc_id", "label", "x"])

    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    parts = max(1, min(sum(counts.values()) // part_examples, min(counts.values(), default=0) // LEAST_EXAMPLES))
    learned = (examples.select("doc_id", "label", "text").mapInArrow(read, "doc_id long, label int, x array<double>")
               .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
               .applyInArrow(_learn_part, "n long, factors array<double>, constant double").collect())
    if not learned:
        return QualityModel(np.zeros(1), 30.0)
    learned, n = sorted(learned), [r["n"] for r in sorted(learned)]
    return QualityModel(np.average([r["factors"] for r in learned], axis=0, weights=n), float(np.average([r["constant"] for r in learned], weights=n)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` plus ``quality_score``; null is scored as an empty text, an earlier column of that name is replaced."""
    docs = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.steps(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(features(data, offsets)))],
                                                 [*rows.schema.names, "quality_score"])

    return docs.mapInArrow(score, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "quality_score double"]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, held_out = T.documents(spark, tables_dir).select("doc_id", "text"), F.coalesce(T.fold("doc_id") % 5 == 0, F.lit(False))
    model = learn_quality(T.labelled_examples(docs, T.label_table(spark, tables_dir), "quality", ~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))


ship_by_value(__name__)
