"""What both vector searches share: which vectors take part, copies, samples and blocks in a given order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmix.llm.storage import stored

#: Rows of vectors that an index is fitted on.
SAMPLE = 10_000


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vector (of doubles) of the rows that take part: without missing or non-finite components, and of the
    length that most vectors have (the smaller of equally frequent ones)."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where("id is not null and vector is not null and size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (lengths.length if lengths else 0))


def without_copies(rows: DataFrame, most: int) -> DataFrame:
    """A row per different vector: id (the smallest), copies (its ``most`` smallest ids, ascending) and vector.

    A search for fewer results never needs more copies; they are left out before anything is shuffled.
    """
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.withColumn("copy", order).where(F.col("copy") <= most)
    return few.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("copies"))


def sample(distinct: DataFrame) -> np.ndarray:
    """At most SAMPLE vectors, chosen by a hash of their ids, as a matrix."""
    return matrix(distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    width = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def in_blocks(rows: DataFrame, order: list[str | Column], size: int) -> tuple[DataFrame, int]:
    """``rows`` stored with a column block: consecutive blocks of ``size`` rows in the given order; and their number.

    Rows are sorted across tasks.  Only the number of rows of each task reaches the driver.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = [pa.array(np.full(len(batch), part)), pa.array(np.arange(before, before + len(batch)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *places], [*batch.schema.names, "part", "at"])
            before += len(batch)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    placed = stored(ordered.mapInArrow(number, f"{schema}, part long, at long"), "ordered-vectors")
    counts = placed.groupBy("part").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("part", before.alias("offset"))  # one row per task
    total = counts.agg(F.sum("count")).first()[0] or 0
    numbered = placed.join(F.broadcast(offsets), "part")
    return numbered.withColumn("block", F.floor((F.col("offset") + F.col("at")) / size)).drop("part", "at", "offset"), -(-total // size)


def ranked(found: DataFrame, distinct: DataFrame, queries: DataFrame, k: int, order: Column, score_type: str) -> DataFrame:
    """The ``k`` best results of every query: query_id, rank (from 1), vec_id and score.

    ``found`` has, for the different vectors that are searched for (query), the candidates (id, copies, score) found
    anywhere; ``order`` sorts scores, and ties go to the smaller id.  ``queries`` has the id and vector of each query.
    A query is no result of its own.
    """
    best = Window.partitionBy("query").orderBy(order, "vec_id")
    every = found.dropDuplicates(["query", "id"]).select("query", "score", F.explode("copies").alias("vec_id"))
    every = every.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    own = queries.select("vector", F.col("id").alias("query_id")).join(distinct.select("vector", F.col("id").alias("query")), "vector")
    others = own.select("query_id", "query").join(every, "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int"), "vec_id", F.col("score").cast(score_type)
    )
