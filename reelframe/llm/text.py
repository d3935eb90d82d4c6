"""Texts as byte arrays: what the corpus operators share.

Inside a task a whole Arrow batch of texts is one array of bytes, so words,
shingles and byte windows are found and hashed by a few numpy passes instead
of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value

# Bytes of text that one vectorised step works on; a longer text is a step of its own.
STEP_BYTES = 1 << 20

# A word is a run of bytes other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Everything in ASCII but letters and digits, for words without their punctuation.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(i).isalnum() for i in range(128)]

# The byte values and the odd base of the polynomial hash, and the base's inverse modulo 2**64.
_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored corpus: one row per document."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def parts_for(docs: DataFrame, text: str = "text", part_bytes: int = 16 << 20) -> int:
    """How many parts of about ``part_bytes`` the texts fill; at least one."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + total // part_bytes


def fold(column) -> "F.Column":
    """CRC-32 of an id's decimal text, for splitting rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def steps(batch: pa.RecordBatch, text: str = "text", step_bytes: int = STEP_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into steps: (rows, the bytes of their texts end to end, n + 1 offsets). Null is empty."""
    at = batch.schema.get_field_index(text)
    column = pc.fill_null(batch.column(at), "").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + step_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the tables are kept for a task's next steps."""
    if len(_POWERS.get(base, ())) <= n:
        out = np.full(n + (n >> 3) + 1, base, np.uint64)
        out[:1] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:n]


class RollingHash:
    """Polynomial hashes of any stretch of a byte array, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE, n), out=self.prefix[1:])
        self.unshift = powers(_INVERSE, n + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.unshift[starts])

    def every(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position on."""
        n = len(self.prefix) - width
        return (self.prefix[width:] - self.prefix[:n]) * self.unshift[:n] if n > 0 else np.zeros(0, np.uint64)


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z lower-cased) in order, and how many words each text has."""
    space = separators[data]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = True
    after[offsets[1:][full] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return RollingHash(_LOWER[data]).between(starts, ends), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words per text: their hashes text by text (ascending), and how many each has.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    weights = powers(0xD6E8FEB86659FD93, width)
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled[:n - k] += hashes[k:] * weights[k]
    owner = np.repeat(np.arange(len(counts)), counts)
    room = ends[owner] - np.arange(n)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.array([np.bitwise_xor.reduce(hashes[starts[i]:ends[i]] * weights[:counts[i]]) + np.uint64(counts[i])
                      for i in short], np.uint64)
    keep = room >= width
    owner, rolled = np.concatenate([owner[keep], short]), mix(np.concatenate([rolled[keep], whole]))
    order = np.lexsort((rolled, owner))
    owner, rolled = owner[order], rolled[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (rolled[1:] != rolled[:-1])
    return rolled[first], np.bincount(owner[first], minlength=len(counts))


def minhashes(sets: np.ndarray, sizes: np.ndarray, permutations: int, seed: int) -> np.ndarray:
    """Smallest value of each set under each of many universal hash functions: (texts, permutations), 32 bits each.

    The functions are h(x) = (a * x + b) modulo 2**64, upper half, a odd.  An
    empty set has the largest value everywhere.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 1 << 63, permutations, dtype=np.uint64)
    out = np.full((len(sizes), permutations), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(sizes)
    if len(full):
        ends = np.cumsum(sizes[full])
        # Whole sets, about 32,000 members at a time, stay in the processor's cache.
        cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(1 << 15, ends[-1], 1 << 15)) + 1, [len(full)]]))
        for low, high in zip(cuts[:-1], cuts[1:]):
            begin = ends[low] - sizes[full[low]]
            members = sets[begin:ends[high - 1]]
            at = ends[low:high] - sizes[full[low:high]] - begin
            for k in range(permutations):
                out[full[low:high], k] = np.minimum.reduceat(((members * a[k] + b[k]) >> np.uint64(32)).astype(np.uint32), at)
    return out


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, learn: "F.Column", most: int | None = None) -> DataFrame:
    """(doc_id, text, label) of the labelled rows where ``learn`` holds; of ``most`` of them, picked by a hash of the id, if given."""
    chosen = labels.filter(learn & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    if most is None:
        chosen = broadcast_if_small(chosen, 2_000_000)
    else:
        chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and toxicity marks of some documents."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def broadcast_if_small(side: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored, narrow ``side`` for broadcasting when it has at most ``max_rows`` rows; else Spark shuffles it."""
    return F.broadcast(side) if len(side.limit(max_rows + 1).select(F.lit(1)).groupBy().count().filter(F.col("count") <= max_rows).take(1)) else side


def keyed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with two never-null hash columns, ``key_a`` and ``key_b``, that tell (id, text) pairs apart.

    Rows that repeat an id with another text stay apart; exact repeats share a
    key, and so whatever is found for one of them.
    """
    return docs.withColumns({"key_a": F.xxhash64(text, doc_id), "key_b": F.xxhash64(doc_id)})


KEYS = ["key_a", "key_b"]


def shielded(docs: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but ``keep`` renamed, so that none clashes with a working column, and the way back."""
    names = {c: c if c in keep else f"extra_{i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())),
            lambda out: out.select(*(F.col(n).alias(c) for c, n in names.items())))


ship_by_value(__name__)
