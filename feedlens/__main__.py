"""Command line: run a feedlens job on a data folder.

    spark-submit feedlens/__main__.py batch s3://bucket/feeds
    python -m feedlens question top_category_by_country /data/feeds --show 20
    python -m feedlens job stream_all_feeds /data/feeds --output /data/out/stream_all_feeds

``batch`` runs the daily batch (clean tables and the nine answers); ``question``
and ``job`` run any job by name. With ``--output`` the result is written as
Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from feedlens.plans import batch, columns, delivery, ingest, questions, steps, streams

MODULES = (questions, batch, columns, delivery, ingest, streams, steps)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="feedlens", description="Run a feedlens job on a data folder.")
    parser.add_argument("command", choices=["batch", "question", "job"])
    parser.add_argument("args", nargs="+", help="[job name] data folder")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    opts = parser.parse_args(argv)

    if opts.command == "batch":
        job, data_dir = batch.batch_archive_answers, opts.args[0]
    else:
        if len(opts.args) != 2:
            parser.error("give a job name and a data folder")
        job, data_dir = find_job(opts.args[0]), opts.args[1]

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedlens {job.__name__}").getOrCreate()
    result = job(spark, data_dir)
    if opts.output:
        result.write.mode("errorifexists").parquet(opts.output)
    else:
        result.show(opts.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
