"""Score the toxicity of texts by their nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors: over the words
that tell toxic examples from others, or over all words if a text has no
telling one.  Examples lie in an inverted index, where words that very many
examples have come last.  Each block of examples knows its largest weight per
such word, which bounds what these words can add to the cosines of its
examples, so that examples that stay too far away are skipped.  Neighbours vote
with their cosines, and the vote is calibrated on the examples themselves, each
scored without itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import text as T

# At most so many labelled texts are learned from.
MOST_EXAMPLES = 20_000
NEIGHBOURS = 15
BLOCK = 64
# Words that more than this share of the examples have are frequent.
FREQUENT = 0.25
THRESHOLD = 0.3
# A word is telling if chance alone would make it this toxic in fewer than exp(-8) of all words (a Chernoff bound).
LEAST_SURPRISE = 8.0


def word_counts(hashes: np.ndarray, owner: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, times) for each word of the ascending ``vocabulary`` that a text has, text by text."""
    size = len(vocabulary)
    if not size:
        return (np.zeros(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
    known = vocabulary[place] == hashes
    cells, times = np.unique(owner[known] * size + place[known], return_counts=True)
    return cells // size, cells % size, times


class Neighbours:
    """Block-max inverted index over the unit TF-IDF vectors of examples.

    ``owner``, ``word`` and ``times`` say how often which example has which
    word of the vocabulary.
    """

    def __init__(self, vocabulary: np.ndarray, ids: np.ndarray, labels: np.ndarray, owner: np.ndarray, word: np.ndarray, times: np.ndarray):
        n, self.vocabulary = len(ids), vocabulary
        held = np.bincount(word, minlength=len(vocabulary))
        self.idf = np.log((1 + n) / np.maximum(held, 1)).astype(np.float32)
        weight = np.log1p(times).astype(np.float32) * self.idf[word]
        norm = np.sqrt(np.bincount(owner, weight * weight, minlength=n)).astype(np.float32)
        weight /= np.maximum(norm, 1e-9)[owner]
        frequent = held > n * FREQUENT
        # Examples on which frequent words weigh about the same share a block, which keeps the bounds tight.
        order = np.lexsort((ids, np.bincount(owner, weight * weight * frequent[word], minlength=n)))
        # The members of a block are ``blocks`` numbers apart, so that numpy compares whole rows of blocks at a time.
        self.blocks, number = -(-n // BLOCK), np.empty(n, np.int64)
        number[order] = np.arange(n) % BLOCK * self.blocks + np.arange(n) // BLOCK
        self.ids, self.labels = np.full(self.blocks * BLOCK, -1, np.int64), np.zeros(self.blocks * BLOCK)
        self.ids[number], self.labels[number] = ids, labels
        # Frequent words have a column of weights each, and their largest weight in each block; the others have postings.
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        self.columns = np.zeros((self.blocks * BLOCK, int(frequent.sum())), np.float32)
        often = frequent[word]
        self.columns[number[owner[often]], self.column[word[often]]] = weight[often]
        self.highest = self.columns.reshape(BLOCK, self.blocks, self.columns.shape[1]).max(axis=0)
        word, example, weight = word[~often], number[owner[~often]], weight[~often]
        order = np.argsort(word * len(self.ids) + example)
        self.example, self.weight = example[order].astype(np.min_scalar_type(len(self.ids))), weight[order]
        self.starts = np.append(0, np.cumsum(np.where(frequent, 0, held)))

    @classmethod
    def of(cls, attributes: dict) -> Neighbours:
        """The index with these attributes, as ``vars`` gives them."""
        index = cls.__new__(cls)
        vars(index).update(attributes)
        return index

    def nearest(self, words: np.ndarray, times: np.ndarray, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(cosines, example numbers) of the examples nearest to a text, descending, equal ones by id; never the id ``without``."""
        if not self.blocks:
            return np.zeros(0), np.zeros(0, np.int64)
        weights = np.log1p(times) * self.idf[words]
        weights /= max(np.linalg.norm(weights), 1e-9)
        column = self.column[words]
        often, rare = column >= 0, words[column < 0]
        starts, ends = self.starts[rare], self.starts[rare + 1]
        stretches = [slice(*ends) for ends in zip(starts.tolist(), ends.tolist())] or [slice(0, 0)]
        cosines = np.bincount(np.concatenate([self.example[s] for s in stretches]),
                              np.concatenate([self.weight[s] for s in stretches]) * np.repeat(weights[~often], ends - starts),
                              minlength=self.blocks * BLOCK).astype(float, copy=False)
        if without is not None:
            cosines[self.ids == without] = -np.inf
        # So near are the nearest without their frequent words; these matter only where they may lift an example that far.
        blocks = cosines.reshape(BLOCK, self.blocks)
        least = _least(cosines[cosines >= _least(blocks.max(axis=0))])
        column, weights = column[often], weights[often]
        near = np.flatnonzero(blocks >= least - self.highest[:, column] @ weights - 1e-6)
        cosines = cosines[near]
        if len(column):
            cosines += (self.columns[near][:, column] * weights).sum(axis=1)
        kept = (cosines > 0) & (cosines >= _least(cosines))
        near, cosines = near[kept], cosines[kept]
        order = np.lexsort((self.ids[near], -cosines))[:NEIGHBOURS]
        return cosines[order], near[order]


def _least(values: np.ndarray) -> float:
    """The least of the ``NEIGHBOURS`` largest values; 0 if there are fewer or it is negative."""
    return max(np.partition(values, -NEIGHBOURS)[-NEIGHBOURS], 0.0) if len(values) >= NEIGHBOURS else 0.0


class ToxicityModel:
    """An index over telling words, one over all words, and the chance of label 1 by tenths of the vote in each.

    The indexes are broadcast once, as plain arrays, for all jobs that use the model.
    """

    def __init__(self, spark: SparkSession, telling: Neighbours, every: Neighbours):
        self.stored = spark.sparkContext.broadcast([vars(telling), vars(every)])
        self.calibrate(np.zeros((2, 10)), np.zeros((2, 10)))

    @property
    def indexes(self) -> list[Neighbours]:
        return [Neighbours.of(attributes) for attributes in self.stored.value]

    def calibrate(self, total: np.ndarray, toxic: np.ndarray) -> None:
        """Learn from how many examples had a vote in each tenth, and how many of them are toxic; chances never fall."""
        self.chance = np.maximum.accumulate((toxic + 2 * (np.arange(10) + 0.5) / 10) / (total + 2), axis=1)

    def votes(self, data: np.ndarray, offsets: np.ndarray, without: list | None = None) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
        """Per text the index used, the neighbours' vote (0 without any), and the ids of the three nearest."""
        hashes, counts = T.words(data, offsets, T.PUNCTUATION)
        owner, n = np.repeat(np.arange(len(counts)), counts), len(counts)
        used, votes, evidence = np.ones(n, np.int64), np.zeros(n), [[] for _ in range(n)]
        for k, index in enumerate(self.indexes):
            texts, words, times = word_counts(hashes, owner, index.vocabulary)
            starts = np.flatnonzero(np.diff(texts, prepend=-1))
            for low, high in zip(starts, np.append(starts[1:], len(texts))):
                text = texts[low]
                cosines, near = index.nearest(words[low:high], times[low:high], without and without[text])
                used[text], evidence[text] = k, index.ids[near[:3]].tolist()
                votes[text] = cosines @ index.labels[near] / max(cosines.sum(), 1e-9)
            silent = np.ones(n, bool)
            silent[texts] = False
            hashes, owner = hashes[silent[owner]], owner[silent[owner]]
        return used, votes, evidence

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Scores, and the ids of the three nearest examples as evidence."""
        used, votes, evidence = self.votes(data, offsets)
        # Between two tenths the chance rises evenly.
        scores = [np.interp(votes, (np.arange(10) + 0.5) / 10, chance) for chance in self.chance]
        return np.clip(np.where(used == 0, *scores), 0, 1), evidence


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each example's distinct words and how often it has them."""
    for batch in batches:
        for rows, data, offsets in T.steps(batch):
            hashes, counts = T.words(data, offsets, T.PUNCTUATION)
            vocabulary = np.unique(hashes)
            texts, words, times = word_counts(hashes, np.repeat(np.arange(len(counts)), counts), vocabulary)
            ends = pa.array(np.searchsorted(texts, np.arange(len(counts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("label"), pa.ListArray.from_arrays(ends, pa.array(vocabulary[words].view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["doc_id", "label", "words", "times"])


def learn_toxicity(examples: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and 0/1 ``label``.

    The examples' distinct words come to the driver and go to every task, so
    pass a bounded number of examples.  Examples that all have one label have
    no neighbours to tell apart: every text then scores about their label.
    """
    examples = examples.select("doc_id", "label", "text")
    table = examples.mapInArrow(_example_words, "doc_id long, label int, words array<long>, times array<int>").toArrow()
    ids, labels = table["doc_id"].to_numpy(), table["label"].to_numpy().astype(float)
    toxic, total = labels.sum(), len(labels)
    if not 0 < toxic < total:
        table, ids, labels = table.slice(0, 0), ids[:0], labels[:0]
    owner = np.repeat(np.arange(len(ids)), np.array(table["words"].combine_chunks().value_lengths(), np.int64))
    hashes = table["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
    times = table["times"].combine_chunks().flatten().to_numpy()
    vocabulary = np.unique(hashes)
    word = np.searchsorted(vocabulary, hashes)
    del table, hashes

    n, bad = np.bincount(word, minlength=len(vocabulary)), np.bincount(word, labels[owner], minlength=len(vocabulary))
    rate, good = toxic / max(total, 1), n - bad
    surprise = bad * np.log(np.maximum(bad, 1) / (n * rate)) + good * np.log(np.maximum(good, 1) / (n * (1 - rate))) if len(n) else n
    telling = (bad > n * rate) & (surprise >= LEAST_SURPRISE)
    kept = telling[word]
    of_telling = owner[kept], (np.cumsum(telling) - 1)[word[kept]], times[kept]
    model = ToxicityModel(examples.sparkSession, Neighbours(vocabulary[telling], ids, labels, *of_telling),
                          Neighbours(vocabulary, ids, labels, owner, word, times))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.steps(batch):
                used, votes, _ = model.votes(data, offsets, rows.column("doc_id").to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.minimum((votes * 10).astype(int), 9)), rows.column("label")],
                                                 ["used", "tenth", "label"])

    counts = np.zeros((2, 2, 10))
    for r in (examples.mapInArrow(vote, "used long, tenth long, label int").groupBy("used", "tenth")
              .agg(F.count("*").alias("total"), F.sum("label").alias("toxic")).collect()):
        counts[:, r["used"], r["tenth"]] = r["total"], r["toxic"]
    model.calibrate(*counts)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` plus ``toxicity`` and ``toxicity_evidence`` (ids of near examples); null is an empty text.

    A text without any word of the examples scores as one whose neighbours are
    all harmless.  Earlier columns of these names are replaced.
    """
    docs = docs.drop("toxicity", "toxicity_evidence")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.steps(batch):
                scores, evidence = model.score(data, offsets)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                                                 [*rows.schema.names, "toxicity", "toxicity_evidence"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(score, ", ".join([*fields, "toxicity double", "toxicity_evidence array<long>"]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels (20,000 at most), with similar examples as evidence."""
    docs, held_out = T.documents(spark, tables_dir).select("doc_id", "text"), F.coalesce(T.fold("doc_id") % 4 == 2, F.lit(False))
    model = learn_toxicity(T.labelled_examples(docs, T.label_table(spark, tables_dir), "toxic", ~held_out, MOST_EXAMPLES))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), F.col("toxicity_evidence").alias("evidence"))


ship_by_value(__name__)
