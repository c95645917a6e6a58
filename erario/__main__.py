"""Run one job from the command line (for example under spark-submit).

    python -m erario star.fct_budget_execution <tables_folder> <output_folder>

The job is ``erario.plans.<module>.<function>``; its result is written as
Parquet to ``output_folder``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("analysis", "ingest", "profile", "refresh", "star", "storage", "streams")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="erario", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under erario.plans, e.g. star.top_agencies")
    parser.add_argument("tables", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the job's result (Parquet)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(".")
    if module_name not in PLAN_MODULES or not function_name:
        parser.error(f"job must be one of {', '.join(PLAN_MODULES)} followed by a function name")
    job = getattr(importlib.import_module(f"erario.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"erario {args.job}").getOrCreate()
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
