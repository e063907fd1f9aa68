"""Readers of the raw tables: one Parquet table per export, or the unpacked CSV exports themselves.

Each reader applies the all-text schema, so the scan reads only the declared
columns and Catalyst prunes further to what the plan uses; filters later in the
plan are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmix.schemas import DATASET_FILES, MULTI_LINE_TABLES, RAW_COLUMNS, text_schema

_EXPORT_NAMES = {table: name for name, table in DATASET_FILES.items()}

#: How to register unpacked exports: quotes are doubled, fields may span lines and empty ones are NULL.
EXPORT_OPTIONS = {"escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": ""}


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def export_path(tables_dir: str, table: str) -> str:
    """Where the unpacked CSV export of a raw table lies."""
    return f"{tables_dir.rstrip('/')}/{_EXPORT_NAMES[table]}"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<table>.parquet``, as stored."""
    return spark.read.parquet(table_path(tables_dir, table))


def read_raw(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A raw ``ods_*`` table with its export columns, all as text.

    The text schema is imposed at the scan, which skips schema inference (a
    footer read per file on the driver) and reads only the export's columns.
    A folder without the Parquet table is read as unpacked CSV exports.
    """
    try:
        return spark.read.schema(text_schema(table)).parquet(table_path(tables_dir, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_export_file(spark, export_path(tables_dir, table), table)


def read_export_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A CSV export with its columns found by name; quotes are doubled and empty fields are NULL."""
    options = {"header": True, "escape": '"', "multiLine": table in MULTI_LINE_TABLES}
    return spark.read.options(**options).csv(path).select(*RAW_COLUMNS[table])


class RawTables:
    """The four raw tables the sales reports read, loaded lazily from one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def items(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "ods_order_items")

    @property
    def orders(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "ods_orders")

    @property
    def products(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "ods_products")

    @property
    def translation(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "ods_product_category_translation")
