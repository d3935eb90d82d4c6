"""The command line replaces a report's table and the batch job's outputs."""

from __future__ import annotations

from conftest import norm_rows

from reelframe.__main__ import main
from reelframe.plans import reports


def test_report_command(spark, tables_dir):
    assert main(["report", "genre_film_counts", "--tables", tables_dir, "--out", "cli_genres"]) == 0
    got = spark.table("cli_genres").collect()
    exp = reports.genre_film_counts(spark, tables_dir).collect()
    assert sorted(norm_rows(got)) == sorted(norm_rows(exp))


def test_batch_job_command(spark, tables_dir):
    assert main(["batch-job", "--tables", tables_dir, "--out", "cli_"]) == 0
    assert all(spark.catalog.tableExists(f"cli_{name}") for name in ("clean", "clean_json", "quarantine", "index_recruit"))
