"""Similar films and the best-known catalogue against plain computations."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir, norm_rows
from reelframe.plans import catalogue as P
from reelframe.plans.reports import clean_table


def test_late_records_and_reruns_of_the_stored_tables(spark, tmp_path):
    """Both merged tables, fed as records land: the same as one run over everything, also after a rerun."""
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/film_records.parquet")
    cut = raw.selectExpr("percentile(unix_micros(ingested_at), 0.6)").first()[0]
    since = raw.filter(f"unix_micros(ingested_at) >= {cut}").agg({"ingested_at": "min"}).first()[0]
    early, late, every = (str(tmp_path / name) for name in ("early", "late", "every"))
    raw.filter(f"unix_micros(ingested_at) < {cut}").write.parquet(f"{early}/film_records.parquet")
    raw.filter(f"unix_micros(ingested_at) >= {cut}").write.parquet(f"{late}/film_records.parquet")
    raw.write.parquet(f"{every}/film_records.parquet")
    rows = lambda df: sorted(norm_rows(df.collect()), key=repr)

    for folder in (late, early, late):  # the older records arrive last, then the newer ones again
        merged = P.catalogue_upsert_by_link(spark, folder, "merged_catalogue")
    assert rows(merged) == rows(P.catalogue_upsert_by_link(spark, every))

    P.film_history_scd2(spark, early, "merged_history")
    for _ in range(2):
        history = P.film_history_scd2(spark, every, "merged_history", since)
        assert rows(history) == rows(P.film_history_scd2(spark, every))
