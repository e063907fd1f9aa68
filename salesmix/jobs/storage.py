"""Jobs that store results: detail files, exports, catalog tables and landed deliveries.

Each job has a place of its own for each folder of tables, inside the session's
checkpoint folder (the cluster's shared storage).  Running it again replaces what
it stored there.  It returns what it stored, read back.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from salesmix.operators import deliveries
from salesmix.plans import landing, merge, refresh, warehouse
from salesmix.plans import detail as detail_plan
from salesmix.plans import report as report_plan
from salesmix.schemas import RAW_TABLES
from salesmix.session import stable_dir
from salesmix.sources import archives as archive_source
from salesmix.sources import catalog, files, report_csv
from salesmix.sources.raw import RawTables, read_table, table_path


def _detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return detail_plan.sales_detail(raw.items, raw.orders, raw.products, raw.translation)


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_plan.category_share_report(report_plan.category_summary(_detail(spark, tables_dir)))


def _database(spark: SparkSession, purpose: str, tables_dir: str) -> tuple[str, str]:
    """Name and location of the database that holds a job's tables as long as the application runs."""
    name = f"salesmix_{purpose}_{zlib.crc32(tables_dir.encode()):08x}"
    return name, f"{stable_dir(spark, purpose, tables_dir)}/{spark.sparkContext.applicationId}"


def clean_sales_detail(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Build the sales detail from the raw tables, write it out and return it read back."""
    path = stable_dir(spark, f"clean-detail-{fmt}", tables_dir)
    files.write_detail(_detail(spark, tables_dir), path, fmt)
    return files.read_detail(spark, path, fmt)


def detail_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the detail and the lines it drops side by side; return the dropped lines read back."""
    raw = RawTables(spark, tables_dir)
    work = stable_dir(spark, "quarantine", tables_dir)
    detail_plan.write_detail_and_quarantine(
        raw.items, raw.orders, raw.products, raw.translation, f"{work}/sales_detail", f"{work}/detail_quarantine"
    )
    return spark.read.parquet(f"{work}/detail_quarantine")


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail written as Parquet (in parallel, replacing the path) and read back."""
    path = stable_dir(spark, "detail-parquet", tables_dir)
    files.write_detail(_detail(spark, tables_dir), path, "parquet")
    return files.read_detail(spark, path, "parquet")


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail written as CSV with a header (replacing the path) and read back."""
    path = stable_dir(spark, "detail-csv", tables_dir)
    files.write_detail(_detail(spark, tables_dir), path, "csv")
    return files.read_detail(spark, path, "csv")


def materialize_orc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category summary stored as a managed ORC table and read back by name."""
    database, location = _database(spark, "layers", tables_dir)
    catalog.create_database(spark, database, location)
    summary = report_plan.category_summary(_detail(spark, tables_dir))
    return catalog.materialize(summary, f"{database}.dws_category_sales_summary", "orc")


def rebuild_warehouse_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the raw tables in place and rebuild detail, summary and report in order."""
    locations = {t: table_path(tables_dir, t) for t in RAW_TABLES}
    database, location = _database(spark, "warehouse", tables_dir)
    return warehouse.rebuild_layers(spark, database, locations, raw_format="parquet", database_location=location)


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the share report to one CSV file with a byte-order mark; return the file's rows."""
    path = stable_dir(spark, "export", tables_dir)
    report_csv.export_report_csv(_report(spark, tables_dir), path)
    return report_csv.read_export(spark, path)


def load_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the share report, then load the file as the dashboard does."""
    path = stable_dir(spark, "loaded-export", tables_dir)
    report_csv.export_report_csv(_report(spark, tables_dir), path)
    return report_csv.load_report_csv(spark, path)


# --- deliveries -----------------------------------------------------------------

def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_archives")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def dataset_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct base names of the CSV members of each delivered archive."""
    return deliveries.dataset_file_names(archive_source.archive_members(_archives(spark, tables_dir)))


def validate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required dataset files each delivered archive lacks, in sorted order."""
    archives = _archives(spark, tables_dir)
    present = deliveries.dataset_file_names(archive_source.archive_members(archives))
    return deliveries.missing_datasets(archives, present).orderBy("delivery_id", "missing_file")


def skip_ingested(spark: SparkSession, tables_dir: str, overwrite: bool = False) -> DataFrame:
    """Delivered CSV files not landed yet (all of them when overwriting)."""
    incoming = dataset_file_names(spark, tables_dir)
    return deliveries.skip_ingested(incoming, _landed(spark, tables_dir), overwrite)


def ingest_delivery_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV record of every CSV member of every delivered archive."""
    return archive_source.archive_records(_archives(spark, tables_dir)).drop("member_no")


def land_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land new datasets of complete archives into per-table directories; report each file."""
    base = stable_dir(spark, "landing", tables_dir)
    return landing.land_deliveries(_archives(spark, tables_dir), _landed(spark, tables_dir), base)


def refresh_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the delivered exports as raw tables and rebuild the layers; return each delivery's share report."""
    database, location = _database(spark, "deliveries", tables_dir)
    archives = read_table(spark, tables_dir, "export_archives")
    return refresh.refresh_from_deliveries(spark, archives, database, database_location=location)


def merge_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered exports into one current set of raw tables; return the share report over it."""
    database, location = _database(spark, "merged", tables_dir)
    return merge.merge_deliveries(spark, read_table(spark, tables_dir, "export_archives"), database, location)
