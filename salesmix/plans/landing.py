"""Landing delivered datasets into stable raw-table directories.

An archive lands only when it is complete (holds every required dataset).
Files already landed are skipped unless overwriting.  Each dataset's records
are written as Parquet under ``<base>/table_name=<table>/delivery_id=<id>/``,
each with its file's header, so any number of tasks can write and read a file
and quoted line breaks don't matter.  A rerun replaces only the deliveries it
lands again, through dynamic partition overwrite; others' content stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmix.operators.deliveries import dataset_file_names
from salesmix.schemas import DATASET_FILES
from salesmix.session import ensure_checkpoint_dir, new_work_dir
from salesmix.sources.archives import archive_members, archive_records


def _table_of(file_name: F.Column, datasets: dict[str, str]) -> F.Column:
    expr = None
    for name, table in datasets.items():
        expr = F.when(file_name == name, F.lit(table)) if expr is None else expr.when(file_name == name, F.lit(table))
    return expr


def landing_plan(
    archives: DataFrame,
    members: DataFrame,
    landed: DataFrame,
    datasets: dict[str, str] = DATASET_FILES,
    overwrite: bool = False,
) -> DataFrame:
    """One row per archive and required file name, with what landing will do.

    status is 'missing_source' for every required file of an archive that lacks
    one (nothing of it lands), 'already_landed' for a file already in ``landed``
    (unless overwriting), else 'landed'; present tells whether the archive
    holds the file.  Each archive has one row per required
    name, so the per-archive window below sees a fixed, small group.
    """
    required = tuple(sorted(datasets))
    expected = archives.select(
        "delivery_id", F.explode(F.array(*[F.lit(n) for n in required])).alias("file_name")
    )
    present = dataset_file_names(members).withColumn("_present", F.lit(True))
    done = landed.select("delivery_id", "file_name").distinct().withColumn("_landed", F.lit(True))
    checked = (
        expected.join(present, on=["delivery_id", "file_name"], how="left")
        .join(done, on=["delivery_id", "file_name"], how="left")
        .withColumn(
            "_incomplete",
            F.max(F.col("_present").isNull()).over(Window.partitionBy("delivery_id")),
        )
    )
    status = (
        F.when(F.col("_incomplete"), F.lit("missing_source"))
        .when(F.col("_landed").isNotNull() & F.lit(not overwrite), F.lit("already_landed"))
        .otherwise(F.lit("landed"))
    )
    return checked.select(
        "delivery_id", "file_name", _table_of(F.col("file_name"), datasets).alias("table_name"),
        status.alias("status"), F.col("_present").isNotNull().alias("present"),
    )


#: Records of a file that one task writes.
STRETCH = 1_000_000

RECORDS = "delivery_id string, file_name string, table_name string, member_no int, record_no long, record string, header string"


def write_records(archives: DataFrame, to_load: DataFrame, base_dir: str) -> DataFrame:
    """Unpack and land the files ``to_load`` names; returns the number of data records of each: delivery_id, file_name, records.

    Archives are unpacked once, to a folder of their own, from which the records are put in their places and counted.
    The stretches of a large file are written by different tasks.  A file without records leaves one empty row, so that it too
    replaces what was landed before.
    """
    spark = archives.sparkSession
    wanted = archives.join(to_load.select("delivery_id").distinct(), on="delivery_id", how="left_semi")
    unpacked = to_load.join(archive_records(wanted, with_header=True).drop("member_path"), on=["delivery_id", "file_name"], how="left")
    path = new_work_dir(spark, "landing-records")
    unpacked.select("delivery_id", "file_name", "table_name", "member_no", "record_no", "record", "header").write.parquet(path)
    records = spark.read.schema(RECORDS).parquet(path)
    # Opening many small files takes longer than filling them, so tasks aren't merged by their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        records.drop("file_name").repartition(tasks, "table_name", "delivery_id", F.floor(F.col("record_no") / STRETCH))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", "delivery_id")
        .parquet(base_dir)
    )
    return records.groupBy("delivery_id", "file_name").agg(F.count_if(F.col("record_no") > 0).alias("records"))


def landed_records(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The data records landed for a table: delivery_id, member_no, record_no, record and its file's header."""
    landed = spark.read.schema(RECORDS.replace(" file_name string,", "")).parquet(base_dir)
    return landed.where((F.col("table_name") == table) & (F.col("record_no") > 0)).select(
        "delivery_id", "member_no", "record_no", "record", "header"
    )


class MissingSourceError(RuntimeError):
    """Raised by a strict landing when archives lack required dataset files."""


def land_deliveries(
    archives: DataFrame,
    landed: DataFrame,
    base_dir: str,
    datasets: dict[str, str] = DATASET_FILES,
    overwrite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Land the new datasets of complete archives; report every required file.

    Returns one row per archive and required file name: table_name, status
    ('landed', 'already_landed' or 'missing_source' when the archive lacks a
    required file, in which case nothing of it lands) and the number of data
    records landed.  The plan (a few rows per archive) and the result are
    stored reliably in the checkpoint folder.  With ``strict``, any archive lacking a
    required file fails the run before anything is written, with the
    number of such archives and the missing files of the first 20.
    """
    ensure_checkpoint_dir(archives.sparkSession)
    members = archive_members(archives)
    plan = landing_plan(archives, members, landed, datasets, overwrite).checkpoint(eager=True)
    if strict:
        incomplete = (
            plan.where(~F.col("present"))
            .groupBy("delivery_id")
            .agg(F.array_sort(F.collect_list("file_name")).alias("files"))
        )
        missing = incomplete.orderBy("delivery_id").limit(20).collect()
        if missing:
            listed = "; ".join(f"{r.delivery_id}: {', '.join(r.files)}" for r in missing)
            raise MissingSourceError(f"{incomplete.count()} archives lack required files, first {listed}")
    to_load = plan.where(F.col("status") == "landed").select("delivery_id", "file_name", "table_name")
    counts = write_records(archives, to_load, base_dir)
    return (
        plan.join(counts, on=["delivery_id", "file_name"], how="left")
        .select(
            "delivery_id", "file_name", "table_name", "status",
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        )
        .checkpoint(eager=True)
    )
