"""Ordered neighbours inside very large groups, without one window partition per group.

A film link can hold a large share of all records (a featured film is listed
on every listing page).  A window partitioned by link would put all of that
link's records in one task.  Here every group is split into sub-groups by a
bucket column (for instance the hour of scraping); a window runs inside each
(group, bucket), and a small per-bucket summary, with one row per
(group, bucket), stitches the buckets together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str],
                   value: str, out: str, direction: str = "previous") -> DataFrame:
    """Add ``out``: struct(found, value) of the previous (or next) row within ``group``.

    Rows are ordered by (bucket, *order); the bucket must be non-decreasing in
    that order (for instance a truncation of the first order column).
    """
    group, order = list(group), list(order)
    prev = direction == "previous"
    w = Window.partitionBy(*group, bucket).orderBy(*order)
    local = F.lag(value, 1) if prev else F.lead(value, 1)
    pos = F.row_number().over(w)
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*group, bucket))
    rows = (df.withColumn("_local", local.over(w))
            .withColumn("_edge", (pos == 1) if prev else (pos == cnt)))

    ordkey = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    summary = df.groupBy(*group, bucket).agg((F.max(ordkey) if prev else F.min(ordkey)).alias("_b"))
    wb = Window.partitionBy(*group).orderBy(bucket)
    across = F.lag("_b", 1) if prev else F.lead("_b", 1)
    summary = (summary.withColumn("_nb", across.over(wb))
               .select(*group, bucket, F.struct(F.col("_nb").isNotNull().alias("found"),
                                                F.col("_nb._v").alias("value")).alias("_cross")))

    inside = F.struct(F.lit(True).alias("found"), F.col("_local").alias("value"))
    joined = rows.join(summary, [*group, bucket], "left")
    return (joined.withColumn(out, F.when(F.col("_edge"), F.col("_cross")).otherwise(inside))
            .drop("_local", "_edge", "_cross"))


def with_running_number(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str],
                        out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... in (bucket, *order) order within ``group``."""
    group, order = list(group), list(order)
    w = Window.partitionBy(*group, bucket).orderBy(*order)
    counts = df.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_c"))
    wb = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, bucket, F.coalesce(F.sum("_c").over(wb), F.lit(0)).alias("_off"))
    return (df.withColumn("_rn", F.row_number().over(w))
            .join(offsets, [*group, bucket], "left")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_rn", "_off"))
