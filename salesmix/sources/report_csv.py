"""The exported report file the dashboard reads.

The export is one CSV file: a header of plain column names, rows in ascending
revenue rank, UTF-8 text starting with a byte-order mark, fields with commas,
quotes or line breaks quoted (quotes doubled), spaces kept.  The report has one
row per category, so gathering it into the single task that writes the one
file is bounded by the category dictionary, not by the data.

The byte-order mark is written as the first character of the first header
name; Spark's CSV reader drops it again, as other readers of UTF-8 CSV do.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmix.functions.parsing import parse_double
from salesmix.sources.files import NULL_MARKER
from salesmix.functions.tiers import decode_tier_code, tier_code
from salesmix.schemas import EXPORT_COLUMNS, REPORT_MEASURES

BOM = "\ufeff"

_CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8"}

# Export columns with their types, for reading an export back exactly.
EXPORT_SCHEMA = T.StructType([
    T.StructField("category_name_en", T.StringType()),
    T.StructField("sales_quantity", T.LongType()),
    T.StructField("sales_amount", T.DoubleType()),
    T.StructField("sales_amount_with_freight", T.DoubleType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("product_count", T.LongType()),
    T.StructField("quantity_ratio", T.DoubleType()),
    T.StructField("sales_amount_ratio", T.DoubleType()),
    T.StructField("sales_amount_rank", T.IntegerType()),
    T.StructField("category_type_code", T.StringType()),
])


class EmptyReportError(ValueError):
    """Raised instead of exporting a report without data rows."""


def export_rows(report: DataFrame, with_label: bool = False) -> DataFrame:
    """The report in export layout: tier codes in place of labels (or the label if asked)."""
    rows = report.withColumn("category_type_code", tier_code("sales_amount_rank"))
    cols = list(EXPORT_COLUMNS)
    if with_label:
        cols[-1] = "category_type"
    return rows.select(*cols)


def export_report_csv(report: DataFrame, path: str, with_label: bool = False) -> None:
    """Write the report to ``path`` as one CSV file with a byte-order mark.

    Fails without writing when the report has no data rows; otherwise
    replaces an earlier export at ``path`` (a folder holding the one file).
    The report (one row per category) is cached for the emptiness check and
    the write, so the pipeline behind it runs once.
    """
    rows = export_rows(report, with_label).persist()
    try:
        if rows.count() == 0:
            raise EmptyReportError("the report has no data rows; nothing was exported")
        first = rows.columns[0]
        (
            rows.withColumnRenamed(first, BOM + first)
            .coalesce(1)
            .sortWithinPartitions("sales_amount_rank")
            .write.mode("overwrite")
            .options(**_CSV_OPTIONS)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    finally:
        rows.unpersist()


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An export read back with its exact column types."""
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .csv(path)
    )


def coerce_report_numbers(report: DataFrame, columns: tuple[str, ...] = REPORT_MEASURES) -> DataFrame:
    """Convert whichever measure columns exist from text to double; bad text gives NULL."""
    present = {c: parse_double(c) for c in columns if c in report.columns}
    return report.withColumns(present) if present else report


def decode_tier(report: DataFrame) -> DataFrame:
    """Add the tier label decoded from ``category_type_code``, if that column exists."""
    if "category_type_code" not in report.columns:
        return report
    return report.withColumn("category_type", decode_tier_code("category_type_code"))


LOADED_SCHEMA = T.StructType(
    [T.StructField("category_name_en", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in REPORT_MEASURES]
    + [T.StructField("category_type_code", T.StringType()), T.StructField("category_type", T.StringType())]
)


def load_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load an exported report for the dashboard.

    Every column is read as text, then measure columns are coerced to double
    and tier codes decoded to labels.  A missing file gives an empty table with
    the full layout and no error.
    """
    try:
        raw = (
            spark.read.options(**_CSV_OPTIONS)
            .option("multiLine", True)
            .option("inferSchema", False)
            .option("nullValue", NULL_MARKER)
            .csv(path)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LOADED_SCHEMA)
        raise
    return decode_tier(coerce_report_numbers(raw))
