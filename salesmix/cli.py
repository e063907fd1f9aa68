"""Command line: run a job in its own Spark session, releasing it even when a step fails.

    python -m salesmix.cli detail  --tables DIR --output PATH [--format parquet|csv] [--files N]
    python -m salesmix.cli export  --tables DIR --output PATH
    python -m salesmix.cli rebuild --tables DIR --database NAME [--location PATH] [--format parquet|csv]
    python -m salesmix.cli refresh --archives DIR --database NAME [--location PATH] [--overwrite]
    python -m salesmix.cli merge   --archives DIR --database NAME [--location PATH]
    python -m salesmix.cli land    --tables DIR --output PATH [--overwrite] [--strict]

``--tables`` is a folder of raw tables stored as ``<table>.parquet``, or with
``--format csv`` of the unpacked CSV exports; ``--archives`` is a folder of
delivered ZIP files.  Cluster
settings (master, memory, ``spark.checkpoint.dir``) come from spark-submit or
the environment; ``--master`` is only a convenience for local runs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesmix.plans import landing, warehouse
from salesmix.plans.detail import sales_detail
from salesmix.plans.merge import merge_deliveries
from salesmix.plans.refresh import refresh_from_deliveries
from salesmix.plans.report import category_share_report, category_summary
from salesmix.schemas import RAW_TABLES
from salesmix.sources import files, report_csv
from salesmix.sources.archives import archive_files
from salesmix.sources.raw import EXPORT_OPTIONS, RawTables, export_path, read_table, table_path


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("salesmix").config("spark.sql.adaptive.enabled", "true")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _detail(spark: SparkSession, tables: str):
    raw = RawTables(spark, tables)
    return sales_detail(raw.items, raw.orders, raw.products, raw.translation)


def run(args: argparse.Namespace) -> None:
    spark = _session(args.master)
    try:
        if args.command == "detail":
            files.write_detail(_detail(spark, args.tables), args.output, args.format, args.files)
        elif args.command == "export":
            report = category_share_report(category_summary(_detail(spark, args.tables)))
            report_csv.export_report_csv(report, args.output)
        elif args.command == "rebuild":
            place = table_path if args.format == "parquet" else export_path
            locations = {t: place(args.tables, t) for t in RAW_TABLES}
            warehouse.rebuild_layers(
                spark, args.database, locations, raw_format=args.format, database_location=args.location,
                raw_options=EXPORT_OPTIONS if args.format == "csv" else None,
            )
        elif args.command == "refresh":
            archives = archive_files(spark, args.archives)
            report = refresh_from_deliveries(spark, archives, args.database, args.overwrite, args.location)
            report.groupBy("delivery_id").count().show(truncate=False)
        elif args.command == "merge":
            report = merge_deliveries(spark, archive_files(spark, args.archives), args.database, args.location)
            report.orderBy("sales_amount_rank").show(truncate=False)
        elif args.command == "land":
            result = landing.land_deliveries(
                read_table(spark, args.tables, "delivery_archives"),
                read_table(spark, args.tables, "landed_files"),
                args.output,
                overwrite=args.overwrite,
                strict=args.strict,
            )
            result.groupBy("status").count().show()
    finally:
        spark.stop()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesmix", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[*]")
    sub = p.add_subparsers(dest="command", required=True)
    d = sub.add_parser("detail", help="write the cleaned sales detail")
    d.add_argument("--tables", required=True)
    d.add_argument("--output", required=True)
    d.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    d.add_argument("--files", type=int, default=None, help="number of output files")
    e = sub.add_parser("export", help="export the share report as one CSV file for the dashboard")
    e.add_argument("--tables", required=True)
    e.add_argument("--output", required=True)
    r = sub.add_parser("rebuild", help="refresh the stored detail, summary and report tables")
    r.add_argument("--tables", required=True)
    r.add_argument("--database", required=True)
    r.add_argument("--location", default=None)
    r.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="how the raw tables are stored")
    f = sub.add_parser("refresh", help="take a folder of delivered ZIP files to raw tables, layers and a report per delivery")
    f.add_argument("--archives", required=True)
    f.add_argument("--database", required=True)
    f.add_argument("--location", default=None)
    f.add_argument("--overwrite", action="store_true", help="land deliveries again that have landed before")
    m = sub.add_parser("merge", help="merge a folder of delivered ZIP files into one set of raw tables and report over it")
    m.add_argument("--archives", required=True)
    m.add_argument("--database", required=True)
    m.add_argument("--location", default=None)
    la = sub.add_parser("land", help="land delivered archives into raw-table folders")
    la.add_argument("--tables", required=True)
    la.add_argument("--output", required=True)
    la.add_argument("--overwrite", action="store_true")
    la.add_argument("--strict", action="store_true", help="fail when an archive lacks a required file")
    return p


def main(argv: list[str] | None = None) -> None:
    run(parser().parse_args(argv))


if __name__ == "__main__":
    main(sys.argv[1:])
