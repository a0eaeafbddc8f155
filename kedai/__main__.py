"""Run one job and write its result: ``python -m kedai JOB --root DIR --out DIR``.

Under ``spark-submit`` the session comes from the cluster configuration;
``--as-of`` sets the reporting date of jobs that take one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from kedai.plans import (
    baskets, calls, costing, demand, inventory, members, operations, outlets, purchasing, reminders, sales, scorecard,
    therapy,
)
from kedai.streaming import aggregates, refills

_MODULES = (inventory, purchasing, costing, demand, scorecard, reminders, therapy, members, baskets, calls, sales,
            outlets, operations, aggregates, refills)


def registry() -> dict:
    """Every ``<name>_job(spark, root, ...)`` of the library, by ``<name>``."""
    jobs = {}
    for module in _MODULES:
        for attr, fn in vars(module).items():
            if (attr.endswith("_job") and not attr.startswith("_") and callable(fn)
                    and fn.__module__ == module.__name__):
                jobs[attr[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    jobs = registry()
    parser = argparse.ArgumentParser(prog="kedai", description="Run one kedai job and write its result.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--root", required=True, help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--as-of", help="reporting date, YYYY-MM-DD")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    if args.as_of and "as_of" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} has no reporting date")
    spark = SparkSession.builder.appName(f"kedai-{args.job}").getOrCreate()
    job = jobs[args.job]
    kwargs = {}
    if args.as_of:
        kwargs["as_of"] = args.as_of
    job(spark, args.root, **kwargs).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
