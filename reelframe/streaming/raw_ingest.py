"""Streaming ingest of landed raw JSON into the clean film table.

Bodies are parsed strictly as they land.  Those that are not one JSON object go to
a quarantine folder; of the others, the first copy of every (file_name,
item_index) is cleaned and appended to the clean folder.  Which keys were taken
is kept in the query's state, so a batch costs the same however much was
ingested before, and both folders are written by Spark's file sink: a stop and
a restart lose and repeat no row.

The objects of a file land together, so neighbouring ones share a row of the
state and are looked at in one call of Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from reelframe.functions.shipping import ship_by_value
from reelframe.operators.clean import CLEAN_COLUMNS, clean_films
from reelframe.sources import raw_json as RJ
from reelframe.streaming.film_stream import append_to, start

KEYS = ["doc_id", "file_name", "item_index", "landed_at"]
INGEST_COLUMNS = [*KEYS, *CLEAN_COLUMNS]


# Places of a file that share a row of the state; that row lists at most as many numbers.
BLOCK_PLACES = 256


def _first_copies(key: tuple, chunks: Iterator[pd.DataFrame], taken: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest landed copy (then the smaller doc_id) of every place of a block that was never seen before."""
    def places(rows: pd.DataFrame) -> pd.Series:
        return rows["item_index"].fillna(-1).astype("int64")  # rows without a place have a block of their own

    seen = list(taken.get[0]) if taken.exists else []
    first = None
    for chunk in chunks:
        new = chunk[~places(chunk).isin(seen)]
        first = pd.concat([first, new]).sort_values(["landed_at", "doc_id"]).drop_duplicates("item_index")
    if len(first):
        taken.update((seen + places(first).tolist(),))
        yield first


def ingested_stream(landed: DataFrame) -> DataFrame:
    """Clean rows of newly landed film objects, each (file_name, item_index) once."""
    raw = (RJ.parse_landed(landed).filter("p.valid").select(*KEYS, *RJ.fields_from_parsed())
           .withColumn("block", F.floor(F.col("item_index") / BLOCK_PLACES)))
    first = raw.groupBy("file_name", "block").applyInPandasWithState(_first_copies, raw.schema, "taken array<bigint>", "append", "NoTimeout")
    return clean_films(first, keep=KEYS).select(*INGEST_COLUMNS)


def quarantined_stream(landed: DataFrame) -> DataFrame:
    """Landed bodies that are not exactly one valid JSON object."""
    return RJ.parse_landed(landed).filter("NOT p.valid").select("doc_id", "file_name", "item_index")


def start_raw_ingest(landed: DataFrame, output_dir: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries: clean rows (output_dir/clean) and invalid bodies (output_dir/quarantine)."""
    base = output_dir.rstrip("/")
    return (start(append_to(ingested_stream(landed), f"{base}/clean"), f"{base}/_checkpoint_clean", available_now),
            start(append_to(quarantined_stream(landed), f"{base}/quarantine"), f"{base}/_checkpoint_quarantine", available_now))


ship_by_value(__name__)
