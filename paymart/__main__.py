"""Run one job from the command line.

    python -m paymart JOB DATA_DIR [--output PATH] [--format parquet|csv|json] [--show N]

The session comes from the environment (``spark-submit`` settings on a
cluster); without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from paymart import jobs


def available_jobs() -> dict:
    """Public job functions of :mod:`paymart.jobs` taking ``(spark, data_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m paymart", description="Run one payments warehouse job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("data_dir", help="folder holding the extracts, the manifest and the age-band rules")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"paymart-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
