"""Run one job and write its result.

    python -m keyflow JOB TABLES_DIR OUTPUT [--format parquet]

JOB is the name of a job function in :mod:`keyflow.plans` or
:mod:`keyflow.streaming` (for example ``account_balances`` or
``word_count_stream``); TABLES_DIR holds one Parquet table per topic or
shared table; OUTPUT receives the result table.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import keyflow.plans
import keyflow.streaming


def jobs() -> dict:
    """Every public function taking ``(spark, tables_dir)`` and nothing else required."""
    found = {}
    for package in (keyflow.plans, keyflow.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if fn.__module__ != module.__name__ or name.startswith("_"):
                    continue
                params = list(inspect.signature(fn).parameters.values())
                required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
                if [p.name for p in params[:2]] == ["spark", "tables_dir"] and not required:
                    found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m keyflow", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args()
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; choose from: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"keyflow-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
