"""Score texts with a word bigram model smoothed by deleted interpolation.

A word's probability mixes its share after the word before it, its share in
the whole corpus, and an equal share for every known word.  The mixture
weights depend on how often the word before was seen, and are learned by
expectation-maximisation on held-out counts: each training token is predicted
from the counts without itself.

Nothing is counted row by row.  The corpus is cut into parts of a fixed size;
each part sends its distinct words and bigrams, sorted and packed, to the ranges
of the key space, and gets back the corpus-wide count of each in the same order.
The number of ranges is fixed up to about 100 GB of text, so what is sent grows in
proportion to the corpus; beyond that there are more ranges, so that the keys of
each still fit one task.  A very frequent word costs a part no more than a rare
one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import text as T

END = np.uint64(0x5851F42D4C957F2D)
# Added to each word's count in the plain unigram score.
SMOOTHING = 0.1
# Steps of a probability's logarithm (base 2) that the weights are learned from.
FINENESS = 4
NEVER = 1 << 20
# Ranges that keys are counted in, and parts that one range may hear from before there are more ranges.
RANGES, PARTS_PER_RANGE = 2048, 8
# Most rounds of expectation-maximisation; it stops when no weight moves by 1e-7.
ROUNDS = 200


def _packed(values: np.ndarray) -> bytes:
    """First bytes of all values, then their second bytes and so on: small numbers leave runs of zeros to compress."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class _Tokens:
    """Tokens of one part's texts, each text closed by an end token, and the bigrams they form."""

    def __init__(self, part: pa.Table):
        self.rows, hashes, counts = [], [], []
        for batch in part.to_batches():
            for rows, data, offsets in T.steps(batch):
                found = T.words(data, offsets)
                self.rows.append(rows)
                hashes.append(found[0])
                counts.append(found[1])
        self.sizes = np.concatenate(counts) + 1
        self.last = np.cumsum(self.sizes) - 1
        self.token = np.full(self.sizes.sum(), END)
        inside = np.ones(len(self.token), bool)
        inside[self.last] = False
        self.token[inside] = np.concatenate(hashes)
        self.learn = np.repeat(np.concatenate([r.column("learn").to_numpy(zero_copy_only=False) for r in self.rows]), self.sizes)
        # A text begins after the end token of another one, so to speak.
        before = np.append(END, self.token[:-1])
        self.words, self.word_at = np.unique(self.token, return_inverse=True)
        self.before_at = np.append(np.searchsorted(self.words, END), self.word_at[:-1])
        self.pairs, self.pair_at = np.unique(T.mix(before * np.uint64(0xD6E8FEB86659FD93) + self.token), return_inverse=True)


def _bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin among sorted keys, and the end."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _send(buckets: int):
    def send(part: pa.Table) -> pa.Table:
        tokens, number, out = _Tokens(part), part["part"][0].as_py(), []
        for kind, keys, at in ((1, tokens.words, tokens.word_at), (2, tokens.pairs, tokens.pair_at)):
            counts = np.bincount(at, weights=tokens.learn, minlength=len(keys)).astype(np.uint32)
            cuts = _bounds(keys, buckets)
            for b, (low, high) in enumerate(zip(cuts, cuts[1:])):
                steps = np.diff(keys[low:high], prepend=np.uint64(0))
                out.append((number, kind, b, _packed(steps), _packed(counts[low:high])))
        return pa.table([pa.array(c) for c in zip(*out)], ["part", "kind", "bucket", "keys", "counts"]).cast(
            pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return send


def _total(bucket: pa.Table) -> pa.Table:
    """Add up one bucket's counts and return to each part the totals of its keys."""
    keys = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in bucket["keys"].to_pylist()]
    counts = np.concatenate([_unpacked(c, np.uint32) for c in bucket["counts"].to_pylist()])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=counts).astype(np.uint64)
    ends = np.cumsum([len(k) for k in keys])
    sent = [_packed(totals[at[e - len(k):e]]) for e, k in zip(ends, keys)]
    n = len(keys)
    return pa.table([bucket["part"], bucket["kind"], bucket["bucket"], pa.array(sent, pa.binary()),
                     pa.array([int(totals.sum())] * n, pa.int64()), pa.array([int((totals > 0).sum())] * n, pa.int64())],
                    ["part", "kind", "bucket", "totals", "tokens", "distinct"])


class _Counts:
    """Corpus-wide counts of a part's words and bigrams, from what the buckets returned."""

    def __init__(self, returned: pa.Table):
        rows = returned.filter(pa.compute.greater(returned["kind"], 0)).sort_by([("kind", "ascending"), ("bucket", "ascending")]).to_pylist()
        self.word, self.pair = (np.concatenate([_unpacked(r["totals"], np.uint64) for r in rows if r["kind"] == kind]).astype(float)
                                for kind in (1, 2))
        self.tokens = sum(r["tokens"] for r in rows if r["kind"] == 1)
        self.distinct = sum(r["distinct"] for r in rows if r["kind"] == 1)


def context_bucket(seen: np.ndarray) -> np.ndarray:
    """Contexts seen 0, 1, 2-3, 4-7 ... times share their mixture weights."""
    return np.ceil(np.log2(np.maximum(seen, 0) + 1)).astype(np.int64)


def _held_out(part: pa.Table, returned: pa.Table) -> pa.Table:
    """Count training tokens by context bucket and by their two shares, each predicted without itself."""
    tokens, counts = _Tokens(part), _Counts(returned)
    learn = tokens.learn.astype(bool)
    seen = counts.word[tokens.before_at][learn] - 1
    pair, word = counts.pair[tokens.pair_at][learn] - 1, counts.word[tokens.word_at][learn] - 1
    step = lambda share: np.where(share > 0, np.rint(-FINENESS * np.log2(np.maximum(share, 1e-300))), NEVER).astype(np.int64)
    cells = pd.DataFrame({"bucket": context_bucket(seen), "pair": step(pair / np.maximum(seen, 1)), "word": step(word / max(counts.tokens - 1, 1))})
    cells = cells.groupby(["bucket", "pair", "word"]).size().reset_index(name="n")
    return pa.Table.from_pandas(cells.assign(distinct=counts.distinct), preserve_index=False)


def learn_weights(cells: pd.DataFrame) -> pd.DataFrame:
    """Expectation-maximisation: weights of (pair share, word share, equal share) for each context bucket."""
    share = lambda steps: np.where(steps == NEVER, 0.0, 2.0 ** (-steps / FINENESS))
    out = []
    for bucket, rows in cells.groupby("bucket"):
        shares = np.column_stack([share(rows["pair"].to_numpy()), share(rows["word"].to_numpy()), 1 / (rows["distinct"].to_numpy() + 1.0)])
        weights, n = np.full(3, 1 / 3), rows["n"].to_numpy(float)
        for _ in range(ROUNDS):
            parts = shares * weights
            new = (parts * (n / parts.sum(axis=1))[:, None]).sum(axis=0) / n.sum()
            done, weights = np.abs(new - weights).max() < 1e-7, new
            if done:
                break
        out.append((int(bucket), *weights))
    return pd.DataFrame(out, columns=["bucket", "of_pair", "of_word", "equal"])


def _score(part: pa.Table, returned: pa.Table) -> pa.Table:
    tokens, counts = _Tokens(part), _Counts(returned)
    learned = next(r["weights"] for r in returned.to_pylist() if r["kind"] == 0) or []
    # A bucket without held-out tokens takes the nearest smaller one's weights; the equal share never vanishes.
    table = np.zeros((66, 3))
    table[:] = [0.0, 0.5, 0.5]
    for w in sorted(learned, key=lambda w: w["bucket"]):
        table[w["bucket"]:] = [w["of_pair"], w["of_word"], w["equal"]]
    table = (table + [0, 0, 1e-6]) / (1 + 1e-6)
    word, seen = counts.word[tokens.word_at], counts.word[tokens.before_at]
    weights = table[context_bucket(seen)]
    missing = seen == 0
    weights[missing] = weights[missing] * [0, 1, 1] / weights[missing][:, 1:].sum(axis=1, keepdims=True)
    chance = (weights[:, 0] * counts.pair[tokens.pair_at] / np.maximum(seen, 1) + weights[:, 1] * word / max(counts.tokens, 1)
              + weights[:, 2] / (counts.distinct + 1))
    plain = np.log10((word + SMOOTHING) / (counts.tokens + SMOOTHING * (counts.distinct + 1)))
    first = tokens.last - tokens.sizes + 1
    ids = pa.concat_arrays([r.column("doc_id") for r in tokens.rows])
    n = len(ids)
    return pa.table([ids, pa.array(~tokens.learn[first].astype(bool)), pa.array(tokens.sizes.astype(np.int64)),
                     pa.array(np.add.reduceat((word > 0).astype(np.int64), first)), pa.array(np.full(n, counts.tokens, np.int64)),
                     pa.array(np.add.reduceat(plain, first)), pa.array(np.add.reduceat(np.log10(chance), first))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, learn: Column, part_bytes: int = 6 << 20) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``), learned from the rows where ``learn`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (unigrams, 0.1 added to each count) and ``score`` (the mixture).  A null
    text is empty and has its end token only; a null ``learn`` is false.
    """
    spark = docs.sparkSession
    parts = max(T.parts_for(docs, part_bytes=part_bytes), spark.sparkContext.defaultParallelism)
    texts = docs.select(F.pmod(F.xxhash64("text", "doc_id"), F.lit(parts)).cast("int").alias("part"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    by_part = texts.groupBy("part")
    totals = (by_part.applyInArrow(_send(max(RANGES, parts // PARTS_PER_RANGE)), "part int, kind int, bucket int, keys binary, counts binary")
              .groupBy("kind", "bucket").applyInArrow(_total, "part int, kind int, bucket int, totals binary, tokens long, distinct long"))
    cells = (by_part.cogroup(totals.groupBy("part")).applyInArrow(_held_out, "bucket long, pair long, word long, n long, distinct long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"), F.max("distinct").alias("distinct")))
    # Cells are bounded by the fineness of the steps, weights by the number of context buckets.
    weights = (cells.groupBy("bucket").applyInPandas(learn_weights, "bucket int, of_pair double, of_word double, equal double")
               .agg(F.collect_list(F.struct("bucket", "of_pair", "of_word", "equal")).alias("weights")))
    to_all = spark.range(parts).select(F.col("id").cast("int").alias("part"), F.lit(0).alias("kind")).join(F.broadcast(weights))
    returned = totals.unionByName(to_all, allowMissingColumns=True)
    return (by_part.cogroup(returned.groupBy("part")).applyInArrow(
        _score_part, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def _score_part(part: pa.Table, returned: pa.Table) -> pa.Table:
    """A part number without texts has nothing to score."""
    if part.num_rows:
        return _score(part, returned)
    return pa.table({"doc_id": pa.array([], pa.int64()), "held_out": pa.array([], pa.bool_()),
                     **{c: pa.array([], pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")},
                     **{c: pa.array([], pa.float64()) for c in ("base_score", "score")}})


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a bigram model learned from nine tenths of the corpus."""
    return score_texts(T.documents(spark, tables_dir).select("doc_id", "text"), T.fold("doc_id") % 10 != 0)


ship_by_value(__name__)
