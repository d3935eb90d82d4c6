"""Outputs as tables of Spark's catalog that point at their newest complete copy.

Spark's writer puts every copy into a new folder.  Only when it is complete is the
table's location set to it, so a reader finds the old copy or the new one,
whole, wherever a job stops.  Nothing is deleted: whoever owns the storage expires
folders that no table points at.

A merged table is partitioned by a hash of its key.  A merge reads and rewrites
the partitions its new rows fall into and points the table at the new files;
merging the same rows again after a stop gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"


def new_folder(spark: SparkSession, table: str) -> str:
    """A folder for one copy of a table, under the location of its database."""
    database, _, name = table.rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{home.rstrip('/')}/copies/{name}/{uuid.uuid4().hex}"


def _known(spark: SparkSession, table: str, schema) -> bool:
    """Whether the table exists; an error if it is not one that points at copies or has other columns."""
    if not spark.catalog.tableExists(table):
        return False
    columns = lambda fields: [(f.name, f.dataType.simpleString()) for f in fields]
    if spark.catalog.getTable(table).tableType != "EXTERNAL" or columns(spark.table(table).schema) != columns(schema):
        raise ValueError(f"table {table} exists and holds something else; choose another name")
    return True


def replace(df: DataFrame, table: str, source: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` and let ``table`` show it alone; returns the table."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, table)
    known = _known(spark, table, df.schema)
    df.write.format(source).options(**options).save(folder)
    if known:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.catalog.createTable(table, path=folder, source=source, schema=df.schema, **options)
    return spark.table(table)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge(rows: DataFrame, table: str, key: str, combine: Callable[[DataFrame | None, Column], DataFrame], buckets: int = 64) -> DataFrame:
    """Rewrite the partitions of ``table`` that ``rows`` fall into; returns the table without its partition column.

    ``combine(stored, touched)`` gives the new content of those partitions:
    ``stored`` is what they hold (None for a new table) and ``touched`` tells for a row
    with the key whether it belongs there.  A table keeps the number of
    buckets it began with.
    """
    spark = rows.sparkSession
    stored = spark.table(table) if spark.catalog.tableExists(table) else None
    if stored is not None:
        buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('buckets')").first()["value"])
    bucket = bucket_of(key, buckets)
    # At most one number a bucket.
    numbers = sorted(r[0] for r in rows.select(bucket.alias(BUCKET)).distinct().collect())
    old = None if stored is None else stored.filter(F.col(BUCKET).isin(numbers)).drop(BUCKET)
    new = combine(old, bucket.isin(numbers))
    folder = new_folder(spark, table)
    new.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
    if stored is None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) "
                  f"LOCATION '{folder}-partitions' TBLPROPERTIES ('buckets' = '{buckets}')")
    else:
        _known(spark, table, [*new.schema, stored.schema[BUCKET]])
    have = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    places = {f"{BUCKET}={n}": f"{folder}/{BUCKET}={n}" for n in numbers}
    for name in have & set(places):
        spark.sql(f"ALTER TABLE {table} PARTITION ({name}) SET LOCATION '{places[name]}'")
    if added := [f"PARTITION ({name}) LOCATION '{place}'" for name, place in places.items() if name not in have]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    return spark.table(table).drop(BUCKET)
