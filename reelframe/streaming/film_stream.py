"""Structured Streaming jobs over raw film records as they land.

The source is a landing folder of Parquet files with the film_records
schema, read in landing order.  Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off; run it continuously, or
with ``availableNow`` to catch up and stop.

Append-only results go through Spark's file sink, which shows each row once.
Results that change are tables that a batch replaces or merges into; doing that
twice for the same batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelframe.functions.cleaning import genre_list
from reelframe.sources import outputs

# How long copies of one record may be apart in landing time.
COPY_HORIZON = "1 day"
# A record is on time for an hourly window when it lands at most this long
# after the window's end.
LATENESS_ALLOWANCE_HOURS = 6


def landing_stream(spark: SparkSession, landing_glob: str, schema: StructType,
                   files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the Parquet files matching ``landing_glob``, oldest first; without a number, all that are there at once."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_glob)


def start(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def append_to(df: DataFrame, folder: str):
    """A writer that adds finished rows to a folder of Parquet files."""
    return df.writeStream.outputMode("append").format("parquet").option("path", folder)


def once(records: DataFrame) -> DataFrame:
    """Each record once: its copies land together (same ingested_at), so what is remembered stays bounded."""
    return records.withWatermark("ingested_at", COPY_HORIZON).dropDuplicates(["record_id", "ingested_at"])


# -- running genre counts ----------------------------------------------------------


def genre_counts_stream(records: DataFrame) -> DataFrame:
    """Running count of distinct records per genre (each record once per genre)."""
    return (once(records).select(F.explode(F.array_distinct(genre_list(F.col("genres")))).alias("Genres"))
            .groupBy("Genres").agg(F.count(F.lit(1)).alias("films")))


def start_genre_counts(records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` at the current counts; there is one row a genre, so every batch replaces it whole."""
    writer = (genre_counts_stream(records).writeStream.outputMode("complete")
              .foreachBatch(lambda df, _: outputs.replace(df, table) and None))
    return start(writer, checkpoint, available_now)


# -- hourly scrape counts with a lateness allowance -----------------------------------


def _on_time() -> F.Column:
    hour_end = F.window("scraped_at", "1 hour").end
    return F.col("ingested_at") <= hour_end + F.expr(f"INTERVAL {LATENESS_ALLOWANCE_HOURS} HOURS")


def hourly_counts_stream(records: DataFrame) -> DataFrame:
    """Distinct on-time records and links per hour of scraping, each hour given out once, when it is complete.

    On time means landed at most six hours after the hour's end.  Whatever landed
    before such a record was scraped before it landed, so a watermark six
    hours behind the latest scrape never drops an on-time record, and an hour
    closes as soon as none can follow.  Records and links are told apart by keyed
    state, not by lists: copies first fall together by record, then records by link.

    A row without record_id is a heartbeat: it counts nowhere, but its
    scraped_at closes the hours before it when no more records come.
    """
    hour = F.window("scraped_at", "1 hour").alias("hour")
    # The condition reads scraped_at so that heartbeats pass the watermark before they are dropped.
    counted = F.when(F.col("scraped_at").isNotNull() & _on_time(), F.col("record_id")).isNotNull()
    per_record = (records.withWatermark("scraped_at", f"{LATENESS_ALLOWANCE_HOURS} hours 1 millisecond").filter(counted)
                  .groupBy(hour, "link", "record_id").agg(F.lit(1).alias("one")))
    per_link = per_record.groupBy("hour", "link").agg(F.count(F.lit(1)).alias("records"))
    return (per_link.groupBy("hour").agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("links"))
            .select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "records", "links"))


def start_hourly_counts(records: DataFrame, output_dir: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries: finished hours (output_dir/hours) and late records (output_dir/late)."""
    base = output_dir.rstrip("/")
    late = once(records.filter(F.col("record_id").isNotNull() & ~_on_time()))
    return (start(append_to(hourly_counts_stream(records), f"{base}/hours"), f"{base}/_checkpoint_hours", available_now),
            start(append_to(late, f"{base}/late"), f"{base}/_checkpoint_late", available_now))


# -- first sighting of every film link ----------------------------------------------


def merge_first_seen(batch: DataFrame, table: str, buckets: int = 16) -> DataFrame:
    """Merge a batch into the table of first sightings: per link the earliest landed record and the earliest scrape."""
    def earliest(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct("first_ingested_at", "first_record_id")).alias("f")
        return (rows.groupBy("link").agg(first, F.min("first_scraped_at").alias("first_scraped_at"))
                .select("link", "f.first_record_id", "f.first_ingested_at", "first_scraped_at"))

    new = batch.select("link", F.col("record_id").alias("first_record_id"), F.col("ingested_at").alias("first_ingested_at"),
                       F.col("scraped_at").alias("first_scraped_at"))
    return outputs.merge(new, table, "link", lambda stored, _: earliest(new if stored is None else stored.unionByName(new)), buckets)


def new_film_events_stream(records: DataFrame) -> DataFrame:
    """One event per link, emitted the first time the link arrives, never again."""
    return records.dropDuplicates(["link"]).select("link", "record_id", "ingested_at", "scraped_at")


def start_first_seen(records: DataFrame, table: str, output_dir: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries: the table of first sightings, and new-film events (output_dir/events)."""
    base = output_dir.rstrip("/")
    links = records.writeStream.foreachBatch(lambda df, _: merge_first_seen(df, table) and None)
    return (start(links, f"{base}/_checkpoint_links", available_now),
            start(append_to(new_film_events_stream(records), f"{base}/events"), f"{base}/_checkpoint_events", available_now))


def await_all(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
