"""Run one job over a folder of clickstream tables.

    python -m shopflow JOB TABLES_DIR [--out PATH] [--format parquet|csv|json]
    spark-submit --py-files shopflow.zip shopflow/__main__.py JOB TABLES_DIR --out PATH

Without ``--out`` the first rows are printed.  ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import archive, batch, streams


def available_jobs() -> dict:
    """Every public job of ``plans`` taking (spark, tables_dir)."""
    jobs = {}
    for module in (archive, batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs.setdefault(name, fn)
    return dict(sorted(jobs.items()))


def write(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow", description="Run a clickstream job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(f"{n}: {(f.__doc__ or '').strip().splitlines()[0] if f.__doc__ else ''}" for n, f in jobs.items()))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"shopflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        write(result, args.out, args.format)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
