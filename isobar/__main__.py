"""Run a job from the command line, for example under ``spark-submit``.

    python -m isobar list
    python -m isobar max_temperature_by_year hdfs:///data/weather --output hdfs:///out/yearly

A job is any function of ``isobar.plans`` that takes ``(spark, tables_dir)``
and returns a DataFrame.
Its result is written as Parquet to ``--output``, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isobar.plans import climate, deliveries, files, observations, pairs, quality, station_folders, stations, temperature_index, yearly_max

_MODULES = (yearly_max, observations, quality, stations, temperature_index, station_folders, pairs, files, deliveries, climate)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job function, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m isobar", description="Run an isobar job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a tables folder")
    spark = SparkSession.builder.appName(f"isobar-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
