"""Remove passages that stand more than once in a corpus, found by sorting suffixes.

A passage counts as repeated when ``width`` bytes of it also start anywhere
else, in another text or the same one.  The suffixes of all texts are sorted
without ever moving a suffix for each byte:

1. Each suffix is led by its anchor, the smallest-hashing 32-byte token in its
   first ``width`` bytes.  Equal passages have equal anchors, and neighbouring
   suffixes mostly share one, so a run of about a hundred suffixes travels as
   one row with the bytes they cover.  Anchors that occur once cannot lead a
   repeated passage and are dropped first, by a count.
2. Spark samples splitters and range-partitions the runs by anchor, then by
   text, so that a very frequent passage fills several buckets.
3. Each bucket sorts its suffixes by multikey sorting (token by token, only
   those that still tie) and marks the ones that have an equal neighbour.
4. Suffixes led by a bucket's first or last anchor may have their equals in
   another bucket: each bucket reports one of each kind, and these are
   compared across the boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import text as T

GRAM = 32
# A run is cut here, so that one row stays small in a text of one repeated letter.
LONGEST_RUN = 4096


def _runs(data: np.ndarray, offsets: np.ndarray, width: int):
    """Runs of passage starts with one anchor: (text index, first start, number of starts, anchor, anchor is there twice)."""
    none = np.zeros(0, np.int64)
    if len(data) < width:
        return none, none, none, none, none.astype(bool)
    grams = T.RollingHash(data).every(GRAM)
    span, reach, low = width - GRAM + 1, 1, grams
    while reach * 2 <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < span:
        low = np.minimum(low[:reach - span], low[span - reach:])
    change = np.zeros(len(low) + 1, np.int32)
    long = np.diff(offsets) >= width
    change[offsets[:-1][long]] = 1
    change[offsets[1:][long] - width + 1] -= 1
    inside = np.cumsum(change[:-1]) > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (low[1:] != low[:-1]) | (np.arange(1, len(low)) % LONGEST_RUN == 0)
    first = np.flatnonzero(new)
    stops = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    count, anchor = stops - first, low[first]
    # Two equal passages within one run: then some suffix of the run, not its last, begins with the anchor itself.
    leads = low == grams[:len(low)]
    leads[stops - 1] = False
    twice = np.zeros(len(first), bool)
    twice[np.searchsorted(first, np.flatnonzero(leads & inside), "right") - 1] = True
    return np.searchsorted(offsets, first, "right") - 1, first, count, anchor.view(np.int64), twice


def _anchors(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.steps(batch):
                owner, _, _, anchor, twice = _runs(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), *(rows.column(k).take(pa.array(owner)) for k in T.KEYS), pa.array(1 + twice.astype(np.int32))],
                    ["anchor", *T.KEYS, "times"])

    return find


def _suffix_runs(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.steps(batch):
                wanted = rows.column("anchors")
                lists = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
                wanted = T.mix(wanted.flatten().to_numpy().view(np.uint64) + lists.astype(np.uint64))
                owner, first, count, anchor, _ = _runs(data, offsets, width)
                keep = np.isin(T.mix(anchor.view(np.uint64) + owner.astype(np.uint64)), wanted)
                owner, first, count, anchor = owner[keep], first[keep], count[keep], anchor[keep]
                sizes = count + width - 1
                ends = np.cumsum(sizes)
                covered = data[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
                covered = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(covered)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), *(rows.column(k).take(pa.array(owner)) for k in T.KEYS),
                     pa.array((first - offsets[owner]).astype(np.int64)), covered],
                    ["anchor", *T.KEYS, "start", "covered"])

    return cut


def _ties(tokens: list[np.ndarray]) -> np.ndarray:
    """Multikey sorting: class of each suffix among those equal in all tokens, or -1 where nothing equals it."""
    classes = np.full(len(tokens[0]), -1, np.int64)
    live, group = np.arange(len(tokens[0])), None
    for token in tokens:
        key = token[live]
        order = np.argsort(key) if group is None else np.lexsort((key, group))
        live, key = live[order], key[order]
        new = np.ones(len(live), bool)
        new[1:] = key[1:] != key[:-1]
        if group is not None:
            new[1:] |= np.diff(group[order]) != 0
        alone = new & np.append(new[1:], True)
        group = np.cumsum(new)[~alone]
        live = live[~alone]
    classes[live] = group
    return classes


def _repeats(width: int):
    """Sort one bucket's suffixes; runs arrive ordered by anchor, whole anchors are taken at a time."""

    def compare(table: pa.Table, edges: set) -> pa.RecordBatch:
        rows = table.combine_chunks().to_batches()[0]
        covered = rows.column("covered").cast(pa.large_binary())
        _, offsets, data = covered.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(covered) + 1, covered.offset * 8)
        data, offsets = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
        counts = np.diff(offsets) - width + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(owner)) + (offsets[:-1] - (np.cumsum(counts) - counts))[owner]
        half = width // 2
        token = T.RollingHash(data).every(half)
        tokens = [token[at], token[at + width - half]]
        classes = _ties(tokens)
        found = classes >= 0
        start = rows.column("start").to_numpy()[owner] + (at - offsets[owner])
        # Neighbouring repeated starts of one run are one row.
        new = found.copy()
        new[1:] &= ~found[:-1] | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        last = np.flatnonzero(found & np.append(~found[1:] | (owner[1:] != owner[:-1]), True)) if len(found) else first
        out = [(owner[first], start[first], last - first + 1, np.ones(len(first), bool),
                T.mix(T.mix(rows.column(T.KEYS[0]).to_numpy().view(np.uint64)[owner[first]]) + start[first].astype(np.uint64)), start[first])]
        # One suffix of each kind that other buckets may hold too.
        edge = np.flatnonzero(np.isin(rows.column("anchor").to_numpy(), list(edges))[owner])
        kinds, single = np.unique(classes[edge], return_index=True)
        pick = np.concatenate([edge[classes[edge] < 0], edge[single[kinds >= 0]]])
        out.append((owner[pick], start[pick], np.ones(len(pick), np.int64), np.zeros(len(pick), bool), tokens[0][pick], tokens[1][pick]))
        owner, start, count, sure, a, b = (np.concatenate([x.view(np.int64) if x.dtype == np.uint64 else x for x in xs]) for xs in zip(*out))
        return pa.RecordBatch.from_arrays(
            [*(rows.column(k).take(pa.array(owner)) for k in T.KEYS), *map(pa.array, (start, count, sure, a, b))],
            [*T.KEYS, "start", "count", "sure", "token_a", "token_b"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, edges = None, set()
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("anchor").to_numpy()
            edges = edges or {keys[0]}
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held is not None and held.column("anchor")[0].as_py() != keys[0]):
                whole = [pa.Table.from_batches([batch.slice(0, cut)])] if cut else []
                yield compare(pa.concat_tables(([held] if held is not None else []) + whole), edges)
                held = None
            rest = pa.Table.from_batches([batch.slice(cut)])
            held = rest if held is None else pa.concat_tables([held, rest])
        if held is not None:
            yield compare(held, edges | {held.column("anchor")[0].as_py()})

    return sort


def _strip(width: int):
    """Cut the repeated bytes out of each text."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.steps(batch):
                starts, counts = rows.column("starts"), rows.column("counts")
                spans, kept = [], []
                for i in range(len(starts)):
                    whole, cuts = data[offsets[i]:offsets[i + 1]], []
                    if starts[i].is_valid:
                        s = starts[i].values.to_numpy()
                        order = np.argsort(s)
                        s, e = s[order], np.maximum.accumulate((s + counts[i].values.to_numpy() + width - 1)[order])
                        first = np.flatnonzero(np.append(True, s[1:] > e[:-1]))
                        cuts = list(zip(s[first].tolist(), e[np.append(first[1:] - 1, len(e) - 1)].tolist()))
                    edges = [0, *(x for c in cuts for x in c), len(whole)]
                    kept.append(b"".join(whole[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                    spans.append([{"start": a, "end": b} for a, b in cuts])
                drop = {*T.KEYS, "starts", "counts"}
                names = [n for n in rows.schema.names if n not in drop]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(n) for n in names),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                    [*names, "repeated_spans", "kept_bytes"])

    return strip


def remove_repeated_passages(docs: DataFrame, width: int = 200) -> DataFrame:
    """Each row of ``docs`` (with ``doc_id`` and ``text``) plus its repeated byte ranges and the bytes that are left.

    ``repeated_spans`` lists the maximal ranges [start, end) of the UTF-8 text
    covered by ``width``-byte strings that also start elsewhere, and
    ``kept_bytes`` is the text without them (a range can end inside a
    character, so it is binary).  Passages are judged on the input: all
    copies of a passage go.  Null texts are empty; a text shorter than
    ``width`` is kept whole; rows that repeat each other remove each other;
    other columns pass through, except ones named like the two results or
    ``key_a``, ``key_b``, ``starts`` and ``counts``, which are dropped.
    """
    docs = docs.drop("repeated_spans", "kept_bytes", *T.KEYS, "starts", "counts")
    rows = T.keyed(docs)
    anchors = rows.select(*T.KEYS, "text").mapInArrow(_anchors(width), "anchor long, key_a long, key_b long, times int")
    shared = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).filter("times > 1").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy(*T.KEYS).agg(F.collect_set("anchor").alias("anchors"))
    suffixes = rows.join(wanted, T.KEYS).mapInArrow(
        _suffix_runs(width), "anchor long, key_a long, key_b long, start long, covered binary")
    buckets = suffixes.repartitionByRange("anchor", "key_a").sortWithinPartitions("anchor")
    found = buckets.mapInArrow(
        _repeats(width), "key_a long, key_b long, start long, count long, sure boolean, token_a long, token_b long")
    # Suffixes reported by two buckets or more are equal across a boundary.
    spans = (found.groupBy("token_a", "token_b")
             .agg(F.collect_list(F.struct(*T.KEYS, "start", "count")).alias("same"), F.max("sure").alias("sure"))
             .filter(F.col("sure") | (F.size("same") > 1)).select(F.explode("same").alias("s")).select("s.*")
             .groupBy(*T.KEYS).agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        "repeated_spans array<struct<start: bigint, end: bigint>>", "kept_bytes binary"])
    return rows.join(spans, T.KEYS, "left").mapInArrow(_strip(width), schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 200 bytes or more that stand elsewhere too are cut out.

    ``n_removed`` of ``n_bytes`` bytes go, in ``n_spans`` runs; the hash is
    of the bytes that stay.
    """
    cut = remove_repeated_passages(T.documents(spark, tables_dir).select("doc_id", "text"))
    removed = F.aggregate("repeated_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept_bytes") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


ship_by_value(__name__)
