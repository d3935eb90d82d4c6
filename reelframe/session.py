"""Session helpers: where iterative jobs cut their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark then deletes a query's shuffle files when the query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, set on the SparkContext.

    Uses the context's checkpoint folder or the session's spark.checkpoint.dir;
    when neither is set, a folder under the session's warehouse directory,
    which on a cluster is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame that reads it back.

    Unlike a local checkpoint, the data survives the loss of an executor.  The
    shuffle files behind it are of no more use then and go at once, so that
    iterative jobs do not fill the executors' disks.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a query reads the setting when it is made
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
