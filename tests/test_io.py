"""Landed JSON parsing, JSON Lines sinks, search documents and the whole batch job."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from conftest import  norm_rows
from pyspark.sql import functions as F
from reelframe.plans import batch_job as B
from reelframe.plans.reports import clean_table
from reelframe.sources import sinks as S


def _lines(spark, table):
    """Text of every line in a table's files."""
    return [r.value for r in spark.read.text(spark.table(table).inputFiles()).collect()]


def _py_value(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _as_float32(rows, df):
    """Round FLOAT columns to 32 bits, as a reader of the 32-bit value would."""
    import numpy as np
    from pyspark.sql.types import FloatType

    idx = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, FloatType)]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = float(np.float32(r[i]))
        out.append(tuple(r))
    return out


def _doc_rows(docs, df):
    columns = df.columns
    out = []
    for d in docs:
        obj = json.loads(d)
        assert list(obj) == list(columns)
        out.append(tuple(obj[c] for c in columns))
    return norm_rows(_as_float32(out, df))


def test_failing_index_does_not_stop_others(spark):
    ok = spark.range(3).select(F.col("id").cast("string").alias("doc_id"), F.lit("{}").alias("doc"))
    bad = ok.select("doc_id", F.raise_error(F.lit("made-up failure for the test")).cast("string").alias("doc"))
    with pytest.raises(RuntimeError, match="bad_index"):
        S.write_search_indices({"first": ok, "bad_index": bad, "last": ok}, "failing_")
    assert spark.table("failing_first").count() == spark.table("failing_last").count() > 0
    assert not spark.catalog.tableExists("failing_bad_index")


def test_batch_job_keeps_latest_copy(spark):
    # Made-up landed rows for the test: one object landed twice, one truncated body.
    rows = [
        (1, "f.json", 0, '{"name": "Old", "type": "Phim bộ", "Đánh giá": "7.0"}', "2024-01-01 00:00:00"),
        (2, "f.json", 0, '{"name": "New", "type": "Phim bộ", "Đánh giá": 8.5}', "2024-01-03 00:00:00"),
        (3, "f.json", 1, '{"name": "Cut', "2024-01-01 00:00:00"),
        (4, "f.json", 2, "{}", "2024-01-01 00:00:00"),
    ]
    landed = spark.createDataFrame(rows, "doc_id long, file_name string, item_index int, body string, ts string") \
        .withColumn("landed_at", F.to_timestamp("ts")).drop("ts")
    got = {r.item_index: r for r in B.run_batch_job(landed, "small_").collect()}
    assert set(got) == {0, 2}
    assert got[0].FilmName == "New" and got[0].IsMovies == 1 and math.isclose(got[0].Rating, 8.5)
    assert got[2].FilmName is None and got[2].IsMovies == 0 and got[2].Condition == "Unknown"


def test_documents_with_id(spark):
    docs = spark.createDataFrame([("1-1", '{"a":1,"b":"x"}'), ("ab", "{}")], "doc_id string, doc string")
    got = [json.loads(r.value) for r in S.documents_with_id(docs).collect()]
    assert got == [{"a": 1, "b": "x", "doc_id": "1-1"}, {"doc_id": "ab"}]


def test_search_engine_load_names_every_failed_index(spark):
    # No connector is installed here, so every index fails and all are named.
    docs = spark.createDataFrame([("1", "{}")], "doc_id string, doc string")
    with pytest.raises(RuntimeError, match="first, second"):
        S.index_into_search_engine({"first": docs, "second": docs}, {"es.nodes": "localhost"})
