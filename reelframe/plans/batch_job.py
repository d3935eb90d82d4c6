"""The whole catalogue batch job: landed raw JSON to every published output.

Steps, as one run over a landed-JSON table:

1. parse every landed body once (strictly); bodies that are not one JSON
   object go to a quarantine table with their doc_id;
2. keep one copy per (file_name, item_index): a re-landed file replaces its
   earlier copy (latest landed_at, then larger doc_id);
3. read the eleven fixed-schema fields and clean them;
4. write the clean table as Parquet with its file_name and item_index (what the
   job returns and every later step reads), and as JSON Lines;
5. compute the ten sorted reports and write eleven bulk-load folders
   ('recruit' for the clean table, one per report).

Every output is a table of Spark's catalog that a rerun replaces.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.clean import CLEAN_COLUMNS, clean_films
from reelframe.plans.io import index_frames
from reelframe.sources import raw_json as RJ
from reelframe.sources import outputs
from reelframe.sources import sinks as S
from reelframe.sources.tables import landed_json

def latest_copies(parsed: DataFrame) -> DataFrame:
    """One row per (file_name, item_index): the copy with the latest landed_at, then larger doc_id."""
    best = F.max(F.struct("landed_at", "doc_id", "p"))
    return (parsed.groupBy("file_name", "item_index").agg(best.alias("_b"))
            .select("file_name", "item_index", "_b.landed_at", "_b.doc_id", "_b.p"))


def clean_from_landed(parsed: DataFrame) -> DataFrame:
    """Clean rows of the kept copies whose body is one valid JSON object."""
    kept = latest_copies(parsed).filter(F.col("p.valid"))
    raw = kept.select("file_name", "item_index", *RJ.fields_from_parsed())
    return clean_films(raw, keep=("file_name", "item_index"))


def write_outputs(clean: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Write a clean table and everything derived from it; returns the table, ``keys`` first.

    Replaces ``clean`` (the table with its key columns), ``clean_json`` (its
    JSON Lines copy) and ``index_<name>`` (bulk-load text of the table as
    recruit, and of the ten reports), all behind ``prefix``.  The steps after the
    first read the stored table, so nothing is computed twice.
    """
    table = outputs.replace(clean.select(*keys, *CLEAN_COLUMNS), f"{prefix}clean")
    S.sink_json(table, f"{prefix}clean_json")
    recruit = table.select(S.with_document_id(table, keys).alias("doc_id"), S.json_document(table, CLEAN_COLUMNS).alias("doc"))
    S.write_search_indices(index_frames(table, recruit), f"{prefix}index_")
    return table


def run_batch_job(landed: DataFrame, prefix: str) -> DataFrame:
    """Run every step and return the clean table (file_name, item_index, clean columns)."""
    parsed = RJ.parse_landed(landed.select("doc_id", "file_name", "item_index", "landed_at", "body")) \
        .drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs.replace(parsed.filter(~F.col("p.valid")).select("doc_id", "file_name", "item_index"), f"{prefix}quarantine")
        return write_outputs(clean_from_landed(parsed), ["file_name", "item_index"], prefix)
    finally:
        parsed.unpersist()


def catalogue_batch_job(spark: SparkSession, tables_dir: str, prefix: str = "batch_") -> DataFrame:
    return run_batch_job(landed_json(spark, tables_dir), prefix)
