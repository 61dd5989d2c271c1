"""Run one job from the command line and write its result.

    python -m arrears interest_report /data/ledger /data/out/report --as-of 2024-12-31
    spark-submit --py-files arrears.zip arrears/__main__.py booking_interest_totals /data/ledger /data/out/totals

The ledger folder holds the three Parquet tables; the result is written to
OUTPUT (replaced as a whole) as Parquet or CSV with a header.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from arrears import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="arrears", description="Run one late-payment interest job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("ledger", help="folder with payment_schedule, receipt_allocations and customer_receipts")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--as-of", help="report date, yyyy-mm-dd (default: today)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"arrears-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("arrears.as_of", args.as_of)
    result = known[args.job](spark, args.ledger)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
