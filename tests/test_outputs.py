"""Outputs as catalog tables: replaced whole, merged by partition, never half-written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelframe.sources import outputs


def test_replace_shows_the_newest_copy(spark):
    first = outputs.replace(spark.range(3), "numbers_out")
    assert outputs.replace(spark.range(5), "numbers_out").count() == 5
    assert first.count() == 3  # a reader of the earlier copy is not disturbed
    assert outputs.replace(spark.range(0), "numbers_out").count() == 0 == spark.table("numbers_out").count()


def test_a_failed_write_leaves_the_old_copy(spark):
    outputs.replace(spark.range(3), "steady_out")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        outputs.replace(broken, "steady_out")
    assert spark.table("steady_out").count() == 3


def test_other_tables_are_left_alone(spark):
    spark.range(3).write.saveAsTable("not_an_output")
    with pytest.raises(ValueError, match="something else"):
        outputs.replace(spark.range(5), "not_an_output")
    outputs.replace(spark.range(3), "typed_out")
    with pytest.raises(ValueError, match="something else"):
        outputs.replace(spark.range(5).select(F.col("id").cast("string")), "typed_out")
    assert spark.table("not_an_output").count() == spark.table("typed_out").count() == 3


def test_merge_rewrites_touched_partitions_only(spark):
    def add(rows):
        return lambda stored, _: rows if stored is None else stored.unionByName(rows).groupBy("id").agg(F.max("n").alias("n"))

    files = lambda: {f.rsplit("bucket=", 1)[1].split("/")[0]: f for f in spark.table("merged_out").inputFiles()}
    rows = spark.range(100).select("id", F.lit(1).alias("n"))
    assert outputs.merge(rows, "merged_out", "id", add(rows), buckets=8).count() == 100
    before = files()
    late = spark.createDataFrame([(7, 5), (1000, 5)], "id long, n int")
    for _ in range(2):  # merging the same rows again changes nothing
        merged = outputs.merge(late, "merged_out", "id", add(late), buckets=64)
        assert merged.count() == 101 and merged.agg(F.sum("n")).first()[0] == 99 + 10
    after = files()
    touched = {str(r[0]) for r in late.select(outputs.bucket_of("id", 8)).collect()}
    assert {b for b in before if before[b] != after[b]} == touched & set(before)
