"""Run one catalogue job and save its result.

    spark-submit --py-files vaglio.zip -m vaglio JOB --source DIR --output DIR [--format parquet]

or, with PySpark installed, ``python -m vaglio JOB --source DIR --output DIR``.
``--list`` prints the job names. The result is written with Spark's writer,
so it is never collected to the driver; an existing ``--output`` is an error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vaglio.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vaglio", description="Run a catalogue job and save its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--source", help="folder holding tracks.parquet, artists.parquet and province_codes.parquet")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"], help="output format")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source or not args.output:
        parser.error("give a known job, --source and --output")

    spark = SparkSession.builder.appName(f"vaglio-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
