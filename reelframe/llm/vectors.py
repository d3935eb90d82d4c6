"""Vectors as integer matrices: what the vector operators share.

A component x counts as the integer floor(scale * x), so that distances and
products are exact and do not depend on the order of additions.  Integers
beyond +-2**24 are set to that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.shipping import ship_by_value

LARGEST = 1 << 24


def stored_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def usable(vectors: DataFrame, components: int | None = None) -> DataFrame:
    """Rows whose ``embedding`` is present and holds finite numbers only, exactly ``components`` of them if given."""
    number = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    right = F.lit(True) if components is None else F.size("embedding") == components
    return vectors.filter(F.col("embedding").isNotNull() & right & number)


def integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row a vector; shorter vectors are filled up with zeros."""
    sizes = np.asarray(pa.compute.list_value_length(vectors))
    flat = np.asarray(vectors.flatten()).astype(np.float64)
    return _rows(np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int32), sizes)


def unpacked(vectors: pa.Array) -> np.ndarray:
    """Vectors that ``packed`` made, as one matrix; shorter ones are filled up with zeros."""
    vectors = vectors.to_pylist()
    return _rows(np.frombuffer(b"".join(vectors), np.int32), np.array([len(v) // 4 for v in vectors], int))


def packed(matrix: np.ndarray) -> pa.Array:
    """Every row of an integer matrix as four bytes a component."""
    return pa.array([row.tobytes() for row in matrix.astype(np.int32)], pa.binary())


def _rows(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``rows`` rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


ship_by_value(__name__)
