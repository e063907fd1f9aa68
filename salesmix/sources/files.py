"""Raw CSV scans and detail sinks.

Writers use Spark's ``overwrite`` save mode, so writing to a path replaces what
was there, and write in parallel: one file per task, never funnelled through a
single task.  The number of output files is a setting (``num_files``), applied
with ``repartition`` so files come out evenly sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmix.functions.parsing import parse_double, parse_int
from salesmix.schemas import DETAIL_SCHEMA

# Text no real cell holds, used as the NULL marker when reading CSV so that an
# unquoted empty field reads as NULL while a quoted "" stays ''.
NULL_MARKER = "\u0000"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header, types inferred, quoted line breaks and doubled quotes.

    Inference costs an extra pass and multi-line parsing makes files
    unsplittable, so prefer ``scan_csv_declared`` for large inputs.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def scan_csv_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    escape: str = "\\",
    multi_line: bool = False,
) -> DataFrame:
    """A CSV directory read by position against a declared schema.

    The header line is skipped and its names ignored.  Every field is read as
    text, with '' kept apart from NULL, then typed by the same rules as the
    detail: a bad number becomes NULL and never fails the read.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", escape)
        .option("multiLine", multi_line)
        .option("nullValue", NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select([_typed(f) for f in schema.fields])


def _typed(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
        return parse_int(field.name).cast(field.dataType).alias(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return parse_double(field.name).cast(field.dataType).alias(field.name)
    return c.try_cast(field.dataType).alias(field.name)


def _parallel(df: DataFrame, num_files: int | None) -> DataFrame:
    return df.repartition(num_files) if num_files else df


def write_detail(detail: DataFrame, path: str, fmt: str = "parquet", num_files: int | None = None) -> None:
    """Write the detail as Parquet (default) or CSV with a header, replacing the path."""
    writer = _parallel(detail, num_files).write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("dateFormat", DATE_FORMAT)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported detail format: {fmt}")


def read_detail(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a detail written by ``write_detail`` back with the detail's schema."""
    if fmt == "parquet":
        return spark.read.schema(DETAIL_SCHEMA).parquet(path)
    return (
        spark.read.schema(DETAIL_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .csv(path)
    )
