"""Run one job from the command line.

    python -m rinkframe <job> <root> [--show N] [--write PATH] [--master URL]

``root`` holds the tables as ``<root>/<table>.parquet``.  ``--write`` stores
the result as Parquet at a new path (never over existing output); otherwise
the first ``--show`` rows are printed.  Under ``spark-submit`` the master and
settings come from the submit command.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rinkframe.plans import jobs
from rinkframe.session import RECOMMENDED_CONF
from rinkframe.sources import files


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m rinkframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write", help="write the result as Parquet to this new path")
    parser.add_argument("--master", help="Spark master, when not run under spark-submit")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"rinkframe-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = known[args.job](spark, args.root)
    if args.write:
        files.write_table(result, args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
