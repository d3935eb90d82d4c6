"""Command line: run a whole job or one report over a folder of tables.

    spark-submit --py-files reelframe.zip -m reelframe batch-job --tables /data/catalogue --out films_
    python -m reelframe scrape --tables /data/catalogue --out films_
    python -m reelframe report genre_film_counts --tables /data/catalogue --out film_genres

The session comes from SparkSession.builder.getOrCreate(), so the master,
memory and checkpoint folder are whatever spark-submit or the environment set.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelframe.plans import batch_job, catalogue, io, records, reports, scrape
from reelframe.sources import outputs

REPORT_MODULES = (reports, records, catalogue, io, scrape)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelframe", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("batch-job", "scrape"):
        p = sub.add_parser(command)
        p.add_argument("--tables", required=True, help="folder holding the stored tables")
        p.add_argument("--out", required=True, help="what the names of the written tables begin with, for example films.batch_")
    p = sub.add_parser("report")
    p.add_argument("name", help="job name, for example genre_film_counts")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True, help="table that the result replaces")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reelframe {args.command}").getOrCreate()
    if args.command == "batch-job":
        rows = batch_job.catalogue_batch_job(spark, args.tables, args.out).count()
        print(f"clean films: {rows}")
    elif args.command == "scrape":
        rows = scrape.scrape_pages_to_raw_films(spark, args.tables, args.out).count()
        print(f"raw films: {rows}")
    else:
        files = outputs.replace(_report(args.name)(spark, args.tables), args.out).inputFiles()
        print("written:", *files)
    return 0


if __name__ == "__main__":
    sys.exit(main())
