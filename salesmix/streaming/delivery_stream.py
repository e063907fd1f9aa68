"""Landing delivery archives as they arrive, exactly once across restarts.

Archives are read as a stream of rows; each micro-batch is validated and its
complete archives are landed.  Everything a batch records is written to a
partition named by its batch id, so a replayed batch rewrites its own records
and nothing else:

* ``incomplete/batch_id=N``: each incomplete archive with its missing names;
* ``landed/batch_id=N``: the (delivery, file) pairs landed and their record
  counts.  A file counts as landed if the initial landed list or any earlier
  batch has it, so no file lands twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmix.plans.landing import landing_plan, write_records
from salesmix.schemas import DATASET_FILES
from salesmix.session import ensure_checkpoint_dir
from salesmix.sources.archives import archive_members

# The archive columns the stream reads (the scan prunes the rest).
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

LANDED_SCHEMA = "delivery_id string, file_name string, records bigint, batch_id bigint"


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive rows stored as Parquet under ``path`` (a folder or glob), as a stream."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_so_far(spark: SparkSession, state_path: str, before_batch: int) -> DataFrame:
    """Pairs landed by batches before ``before_batch``."""
    path = f"{state_path.rstrip('/')}/landed"
    try:
        landed = spark.read.schema(LANDED_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LANDED_SCHEMA)
    return landed.where(F.col("batch_id") < before_batch)


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write what a batch records to its own partition, replacing what an interrupted run of it left."""
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def start_landing_stream(
    archives: DataFrame,
    initially_landed: DataFrame,
    landing_path: str,
    state_path: str,
    checkpoint_path: str,
    datasets: dict[str, str] = DATASET_FILES,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate and land each micro-batch of archives."""
    ensure_checkpoint_dir(archives.sparkSession)
    state = state_path.rstrip("/")
    initial = initially_landed.select("delivery_id", "file_name")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("delivery_id", "content")
        already = initial.unionByName(landed_so_far(spark, state, batch_id).select("delivery_id", "file_name"))
        plan = landing_plan(batch, archive_members(batch), already, datasets).checkpoint()
        _write_batch(
            plan.where(~F.col("present")).groupBy("delivery_id").agg(F.array_sort(F.collect_list("file_name")).alias("missing_files")),
            batch_id, f"{state}/incomplete",
        )
        to_load = plan.where(F.col("status") == "landed").select("delivery_id", "file_name", "table_name")
        _write_batch(write_records(batch, to_load, landing_path), batch_id, f"{state}/landed")

    writer = archives.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


INCOMPLETE_SCHEMA = "delivery_id string, missing_files array<string>, batch_id bigint"


def incomplete_archives(spark: SparkSession, state_path: str) -> DataFrame:
    """Every incomplete archive the stream has seen, with its missing names in sorted order."""
    path = f"{state_path.rstrip('/')}/incomplete"
    try:
        found = spark.read.schema(INCOMPLETE_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], INCOMPLETE_SCHEMA).select("delivery_id", "missing_files")
    return found.select("delivery_id", "missing_files")


def landed_files(spark: SparkSession, state_path: str) -> DataFrame:
    """All (delivery_id, file_name, records) landed by the stream so far."""
    return landed_so_far(spark, state_path, 2**62).select("delivery_id", "file_name", "records")
