"""Command line: run a job with the session spark-submit (or pyspark) gives.

    python -m tillroll report --customers PATH --sales PATH --output PATH
    python -m tillroll rollup --tables DIR --output PATH
    python -m tillroll quarantined-report --tables DIR --output PATH

``report`` reads headerless ``#``-delimited text files and writes the sorted
report folder; ``rollup`` reads the Parquet tables ``shoppers`` and
``purchases`` and writes the five-grain totals as Parquet;
``quarantined-report`` reads the raw-line tables ``shopper_feed`` and
``purchase_feed`` and writes the report plus the set-aside lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillroll.plans import jobs
from tillroll.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Sales-by-state rollups and reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="text files in, sorted text report out")
    report.add_argument("--customers", required=True)
    report.add_argument("--sales", required=True)
    report.add_argument("--output", required=True)
    report.add_argument("--layout", choices=["legacy", "aligned"], default="legacy")
    report.add_argument("--wrap-int32", action="store_true")
    rollup = sub.add_parser("rollup", help="Parquet tables in, five-grain totals out")
    rollup.add_argument("--tables", required=True)
    rollup.add_argument("--output", required=True)
    rollup.add_argument("--wrap-int32", action="store_true")
    quarantined = sub.add_parser("quarantined-report", help="raw-line tables in, report and quarantine out")
    quarantined.add_argument("--tables", required=True)
    quarantined.add_argument("--output", required=True)
    quarantined.add_argument("--layout", choices=["legacy", "aligned"], default="legacy")
    for p in (report, rollup, quarantined):
        p.add_argument("--tz", default="UTC", help="zone of the calendar parts (default UTC)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    if args.command == "report":
        jobs.run_report(
            spark, args.customers, args.sales, args.output, layout=args.layout, tz=args.tz, wrap_int32=args.wrap_int32
        )
    elif args.command == "rollup":
        customers = read_table(spark, args.tables, "shoppers").select("customer_id", "address")
        sales = read_table(spark, args.tables, "purchases").select("epoch_s", "customer_id", "amount")
        totals = jobs.rollup(customers, sales, tz=args.tz, wrap_int32=args.wrap_int32)
        totals.write.mode("errorifexists").parquet(args.output)
    else:
        jobs.quarantined_report(
            read_table(spark, args.tables, "shopper_feed").select("source_file", "line_no", "value"),
            read_table(spark, args.tables, "purchase_feed").select("source_file", "line_no", "value"),
            args.output,
            tz=args.tz,
            layout=args.layout,
        )


if __name__ == "__main__":
    main()
