"""Command line: run one job over a folder of input tables.

    python -m basinlake top_oil_producers --source /data/reports --show 10
    spark-submit --py-files basinlake.zip basinlake/__main__.py build_production_warehouse \
        --source /data/reports --target /data/warehouse

Jobs that keep tables write them under ``--target`` (or the configured store);
the job's result is printed, or written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from basinlake.jobs import analytics, archives, bronze, market, production
from basinlake.streaming import market_streams, warehouse_streams

MODULES = [production, analytics, market, bronze, archives, warehouse_streams, market_streams]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="basinlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--source", required=True, help="folder holding the input <table>.parquet files")
    parser.add_argument("--target", help="folder for tables the job keeps (jobs that write tables)")
    parser.add_argument("--output", help="write the job's result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"basinlake {args.job}").getOrCreate()
    fn = jobs[args.job]
    kwargs = {"target": args.target} if args.target and "target" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
