"""Run one warehouse job from the command line.

    spark-submit --py-files layerhouse.zip layerhouse/__main__.py sales_by_country /data/bronze
    python -m layerhouse gold_quality_suite /data/bronze --output /data/reports/gold_suite
    python -m layerhouse refresh_from_landing /landing/2026-03-01 --as-of 2026-03-01

Without ``--output`` the result is shown (up to ``--show`` rows); with it the
result is written as Parquet to that folder (which must not exist yet).  The
session, including ``spark.checkpoint.dir`` and the warehouse folder, comes
from the submit configuration.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from pyspark.sql import SparkSession

from layerhouse.plans import queries


def jobs() -> dict:
    """Every job of ``plans.queries``: public functions taking (spark, source_dir) and maybe ``as_of``."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) in (["spark", "source_dir"], ["spark", "source_dir", "as_of"]):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="layerhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available), metavar="job", help="job name, e.g. sales_by_country")
    parser.add_argument("source_dir", help="folder holding the bronze tables as <table>.parquet, or landing files")
    parser.add_argument("--as-of", type=date.fromisoformat, help="load date (YYYY-MM-DD), for jobs that load silver")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=50, help="rows to show when not writing")
    args = parser.parse_args(argv)

    job = available[args.job]
    if args.as_of and "as_of" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} has no load date")
    spark = SparkSession.builder.appName(f"layerhouse-{args.job}").getOrCreate()
    dated = {"as_of": args.as_of} if args.as_of else {}
    result = job(spark, args.source_dir, **dated)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
