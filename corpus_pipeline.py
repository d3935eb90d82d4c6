"""Turn a raw corpus into training blocks, stage by stage.

``run(spark, tables_dir)`` reads ``documents`` (and ``benchmark`` beside it),
takes them through ``STAGES`` and returns the mixed blocks.  Each stage is a
function of (spark, docs, tables_dir); its result is written as Parquet in the
session's shared checkpoint folder and read again by the next one, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm import contamination, language, mixture, near_duplicates, personal_data
from reelframe.llm import text as T
from reelframe.session import checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    Languages are learned from the documents that carry a mark; if none with a
    letter does, all documents with a letter stay.
    """
    prototypes = language.learn_prototypes(docs)
    docs, restored = T.shielded(docs, ["text"])
    if not any(vector.any() for vector in prototypes.values()):
        return restored(language.with_letters(docs))
    return restored(language.identify_language(docs, prototypes).filter(F.col("lang_pred") != language.UNKNOWN))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group (five-word shingles, similarity 0.8 or more).

    A row that repeats another one's id and text goes as well.
    """
    docs, restored = T.shielded(docs, ["doc_id", "text"])
    groups = near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"))
    gone = groups.filter("NOT kept").select("doc_id").distinct()
    again = Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    return restored(docs.join(gone, "doc_id", "left_anti").withColumn("text_hash", F.xxhash64("text"))
                    .withColumn("copy", F.row_number().over(again)).filter("copy = 1"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    docs, restored = T.shielded(docs, ["doc_id", "text"])
    return restored(contamination.benchmark_hits(docs, contamination.benchmark_items(spark, tables_dir)).filter("n_hit = 0"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets; ``n_chars`` follows the new text."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else clean


def mixed_blocks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' words into blocks and mix the sources to their target weights."""
    return mixture.Mixture(docs.select("doc_id", "text", "source")).blocks()


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmarks),
    ("personal data", without_personal_data),
    ("mixture", mixed_blocks),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each run writes to a new folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = T.documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
