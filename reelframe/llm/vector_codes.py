"""Compress vectors into short codes with codebooks learned over cover trees.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook.  Codebooks are learned by Lloyd's
rounds, but a round does not compare every part with every entry.  Each task
once arranges its parts in a cover tree: a node holds the parts within a radius
of one of them, its children hold them within half that radius or less, and
running sums give the total of any node.  If a node's centre is nearer to one
entry than to all others by more than twice the radius, every part under it is
too, and the whole node is added at once.  Only the other nodes descend, and
parts are compared one by one only in leaves that stay ambiguous.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from reelframe.functions.shipping import ship_by_value
from reelframe.llm import vectors as V
from reelframe.llm.text import broadcast_if_small
from reelframe.session import cut_lineage

# Vectors whose parts share a tree, and parts up to which a node is not split.
TREE_ROWS, LEAF_ROWS = 8192, 16


class CoverTree(NamedTuple):
    """Points in tree order and the nodes over them, each a stretch of that order.

    ``first`` and ``children`` give a node's children, which are numbered in a row; a leaf has none.
    """

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Split every node around points picked farthest first, until all are within half the node's radius of one."""
        n = len(points)
        order = np.arange(n)
        start, end, centre = [np.array([0])], [np.array([n])], [np.array([0])]
        radius = [np.sqrt(_squares(points, points[:1]).max(initial=0, keepdims=True))]
        first, children = [np.zeros(1, int)], [np.zeros(1, int)]
        while len(split := np.flatnonzero((radius[-1] > 0) & (end[-1] - start[-1] > LEAF_ROWS))):
            begin, size = start[-1][split], (end[-1] - start[-1])[split]
            node = np.repeat(np.arange(len(split)), size)
            at = np.arange(len(node)) + np.repeat(begin - np.cumsum(size) + size, size)
            member = order[at]
            owner, centres, gap = _net(points[member], node, points[centre[-1][split]], radius[-1][split] / 2)
            by = np.lexsort((owner, node))
            order[at] = member[by]
            node, owner, gap = node[by], owner[by], gap[by]
            new = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            # A later point of the net is a row of this level, the first one the centre of the node above.
            centre.append(np.where(owner[new] == 0, centre[-1][split][node[new]], member[centres[node[new], owner[new]]]))
            first[-1][split] = sum(map(len, start)) + np.searchsorted(node[new], np.arange(len(split)))
            children[-1][split] = np.bincount(node[new])
            start.append(at[new])
            end.append(start[-1] + np.diff(new, append=len(node)))
            radius.append(np.sqrt(np.maximum.reduceat(gap, new)))
            first.append(np.zeros(len(new), int))
            children.append(np.zeros(len(new), int))
        return cls(order, points[order], *map(np.concatenate, (start, end)), points[np.concatenate(centre)],
                   *map(np.concatenate, (radius, first, children)))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign every point to its nearest entry: (nodes that belong to one entry whole, those entries, rows of the other points)."""
        whole, of, loose, nodes = [], [], [], np.zeros(min(len(self.points), 1), int)
        while len(nodes):
            gap = np.sqrt(_squares(self.centre[nodes][:, None], entries[None]))
            entry = gap.argmin(axis=1)
            near = gap[np.arange(len(nodes)), entry]
            gap[np.arange(len(nodes)), entry] = np.inf
            radius = self.radius[nodes]
            sure = (near + 2 * radius < gap.min(axis=1) * (1 - 1e-9)) | (radius == 0)
            whole.append(nodes[sure])
            of.append(entry[sure])
            nodes = nodes[~sure]
            leaf = self.children[nodes] == 0
            loose.append(_stretches(self.start[nodes[leaf]], self.end[nodes[leaf]] - self.start[nodes[leaf]]))
            nodes = _stretches(self.first[nodes[~leaf]], self.children[nodes[~leaf]])
        return tuple(np.concatenate([np.zeros(0, int), *x]) for x in (whole, of, loose))

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """How many points are nearest to each entry, and their sum: one row an entry."""
        out = np.zeros((len(entries), 1 + self.points.shape[1]), np.int64)
        nodes, entry, loose = self.nearest(entries)
        counted = np.column_stack([np.ones(len(self.points), np.int64), self.points])
        running = np.concatenate([np.zeros((1, counted.shape[1]), np.int64), np.cumsum(counted, axis=0)])
        np.add.at(out, entry, running[self.end[nodes]] - running[self.start[nodes]])
        np.add.at(out, _squares(self.points[loose][:, None], entries[None]).argmin(axis=1), counted[loose])
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every point and its squared distance, in the order the points were given."""
        nodes, entry, loose = self.nearest(entries)
        size = self.end[nodes] - self.start[nodes]
        code = np.zeros(len(self.points), int)
        code[_stretches(self.start[nodes], size)] = np.repeat(entry, size)
        code[loose] = _squares(self.points[loose][:, None], entries[None]).argmin(axis=1)
        out = np.zeros((2, len(code)), np.int64)
        out[:, self.order] = code, _squares(self.points, entries[code])
        return out[0], out[1]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every stretch, end to end."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _net(points: np.ndarray, node: np.ndarray, centre: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pick centres in all nodes at once, each the point farthest from its node's earlier ones, until all are within reach.

    ``node`` is ascending.  Returns each point's centre number, the row of
    each node's centres (the given one is number 0), and the squared distances.
    """
    owner, gap = np.zeros(len(points), int), _squares(points, centre[node])
    live, centres = np.arange(len(points)), [np.zeros(len(centre), int)]
    while True:
        starts = np.flatnonzero(np.diff(node[live], prepend=-1))
        far = np.maximum.reduceat(gap[live], starts) if len(live) else np.zeros(0)
        open_ = np.zeros(len(centre), bool)
        open_[node[live[starts]]] = far > reach[node[live[starts]]] ** 2
        if not open_.any():
            return owner, np.column_stack(centres), gap
        farthest = np.zeros(len(centre), gap.dtype)
        farthest[node[live[starts]]] = far
        live = live[open_[node[live]]]
        top = live[gap[live] == farthest[node[live]]]
        picked, at = np.unique(node[top], return_index=True)
        centres.append(np.zeros(len(centre), int))
        centres[-1][picked] = top[at]
        new = _squares(points[live], points[centres[-1][node[live]]])
        closer = new < gap[live]
        gap[live[closer]], owner[live[closer]] = new[closer], len(centres) - 1


def _trees(parts: int, scale: int):
    """Arrange each position's parts of a slice of vectors in a tree; a row holds the slice's other columns and all its trees."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in V.slices(batches, TREE_ROWS):
            matrix = V.integers(batch.column(batch.num_columns - 1), scale).astype(np.int64)
            made = [[x.astype(x.dtype if x.dtype == float else np.int32).tobytes() for x in CoverTree.build(points)]
                    for points in np.split(matrix, parts, axis=1)]
            rows = pa.StructArray.from_arrays(batch.columns[:-1], batch.schema.names[:-1])
            yield pa.record_batch([pa.ListArray.from_arrays([0, len(rows)], rows), pa.array([made], pa.list_(pa.list_(pa.binary())))],
                                  ["rows", "trees"])

    return trees


def _read(tree: list[bytes], width: int) -> CoverTree:
    order, points, start, end, centre, radius, first, children = tree
    whole = lambda data: np.frombuffer(data, np.int32).astype(np.int64)
    return CoverTree(whole(order), whole(points).reshape(-1, width), whole(start), whole(end), whole(centre).reshape(-1, width),
                     np.frombuffer(radius), whole(first), whole(children))


def _sums(codebooks: np.ndarray):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in V.slices(batches, 1):
            for part, tree in enumerate(batch.column(0)[0].as_py()):
                total[part] += _read(tree, width).sums(codebooks[part])
        part, entry = np.divmod(np.arange(parts * entries), entries)
        yield pa.record_batch([part, entry, *total.reshape(-1, 1 + width).T.copy()], ["part", "entry", "n", *(f"s{i}" for i in range(width))])

    return sums


def _codes(codebooks: np.ndarray):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in V.slices(batches, 1):
            found = [_read(tree, codebooks.shape[2]).codes(codebooks[part]) for part, tree in enumerate(batch.column(1)[0].as_py())]
            code = np.column_stack([c for c, _ in found]).astype(np.uint8)
            rows = batch.column(0).flatten()
            yield pa.record_batch([*rows.flatten(), pa.array([row.tobytes().hex() for row in code]), pa.array(sum(e for _, e in found))],
                                  [*(f.name for f in rows.type), "code", "error"])

    return codes


def compressed(vectors: DataFrame, keep: Sequence[str] = (), parts: int = 8, entries: int = 16, rounds: int = 6,
               scale: int = 4096) -> tuple[DataFrame, list[list[list[int]]]]:
    """Codes of all vectors and the codebooks behind them (by position, then entry).

    ``vectors`` has ``vec_id`` and ``embedding``.  The codes come with ``vec_id``,
    the columns named in ``keep``, ``code`` (two hex digits a part) and
    ``error`` (squared distance between the integer vector and its code).
    Codebooks start as the parts of the vectors with the smallest ids (nulls
    last, ties to the smaller vector), at most 256 and fewer if there are fewer
    vectors.  A part goes to the nearest entry, ties to the lower number.  Null
    vectors, vectors with null or non-finite components, and vectors with another
    number of components than the first one are left out.  Repeated rows each get
    their code and weigh as often as they stand.  An empty table gives no codes
    and no codebooks.  The number of components must be a multiple of ``parts``.
    """
    spark, kept = vectors.sparkSession, ["vec_id", *keep]
    known = V.usable(vectors.select(*kept, "embedding"))
    start = known.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding")
    first = start.first()
    schema = StructType([f for f in known.schema if f.name in kept])
    out = StructType(list(schema.fields)).add("code", StringType()).add("error", LongType())
    if first is None:
        return spark.createDataFrame([], out), []
    components = len(first["embedding"])
    known = V.usable(known, components)
    sample = [r["embedding"] for r in start.filter(F.size("embedding") == components).limit(min(entries, 256)).collect()]
    codebooks = np.stack(np.split(V.integers(pa.array(sample, pa.list_(pa.float64())), scale).astype(np.int64), parts, axis=1))
    trees = cut_lineage(known.select(*kept, "embedding").mapInArrow(
        _trees(parts, scale), StructType().add("rows", ArrayType(schema)).add("trees", ArrayType(ArrayType(BinaryType())))))
    width = components // parts
    columns = ["n", *(f"s{i}" for i in range(width))]
    for _ in range(rounds):
        # At most one row for each position and entry comes back.
        sums = trees.select("trees").mapInArrow(_sums(codebooks), "part long, entry long, " + ", ".join(f"{c} long" for c in columns))
        codebooks = codebooks.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(*(F.sum(c) for c in columns)).filter("`sum(n)` > 0").collect():
            codebooks[part, entry] = [s // n for s in total]
    return trees.mapInArrow(_codes(codebooks), out), codebooks.tolist()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = compressed(V.stored_vectors(spark, tables_dir), keep=["label"])
    codes = cut_lineage(codes)
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for part in codebooks for entry in part for x in entry).encode()).hexdigest()
    return (codes.join(broadcast_if_small(labels, 100_000), F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"))


ship_by_value(__name__)
