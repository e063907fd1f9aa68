"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few random directions and put in the order of a Hilbert curve, on which neighbours in space
tend to be close.  Several orders, each with other directions and another shift, make up for neighbours that one curve
tears apart.  Every order is cut to windows of equally many vectors; a query is compared, on the original vectors, with
all vectors of its own window and of the two beside it, and the nearest of all orders are merged.

A window holds a fixed share of the vectors.  A window of a fixed size would find ever fewer of the true neighbours as a
table grows, down to less than half of them among a million vectors without a strong direction.  So the work for a
query grows with the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmix.llm.storage import stored
from salesmix.llm.vectors import in_blocks, matrix, ranked, sample, usable, without_copies


#: Vectors that one task compares at once, at most; a larger window is cut to several blocks.
LARGEST_BLOCK = 65_536

#: Queries compared with a block at once.
TOGETHER = 32


def blocks_beside(total: int, window: int, share: float) -> tuple[int, int]:
    """The size of blocks for ``total`` vectors, and how many on each side of its own a query is compared with.

    Together they hold three windows of ``share`` of all vectors, or of ``window`` vectors where that is more.
    """
    wanted = 3 * max(window, math.ceil(share * total))
    beside = max(1, math.ceil((wanted / LARGEST_BLOCK - 1) / 2))
    return math.ceil(wanted / (2 * beside + 1)), beside


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of cell numbers (below 2**bits, bits x columns below 64).

    Works level by level from the coarsest: a cell's part of the key is its Gray-code rank in the cube as the curve
    enters it, and the curve within is turned accordingly.
    """
    n_rows, n = cells.shape
    key, entry, direction = np.zeros((3, n_rows), dtype=np.int64)
    full = (1 << n) - 1
    shifts = np.arange(n)

    def turn(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        return (x >> by | x << (n - by)) & full

    for level in range(bits - 1, -1, -1):
        corner = ((cells >> level & 1) << shifts).sum(axis=1)
        gray = turn(corner ^ entry, (direction + 1) % n)
        rank = gray.copy()
        for s in range(1, n):
            rank ^= gray >> s
        key = key << n | rank
        # The corner at which the curve enters the cell of this rank, and the axis along which it leaves.
        before = np.maximum(rank - 1, 0) & ~1
        start = np.where(rank == 0, 0, before ^ before >> 1)
        odd = np.where(rank & 1, rank, rank - 1)
        ones = np.zeros(n_rows, dtype=np.int64)
        running = np.where(rank == 0, 0, odd)
        for _ in range(n):
            step = running & 1 == 1
            ones += step
            running = np.where(step, running >> 1, 0)
        entry ^= turn(start, (n - direction - 1) % n)
        direction = (direction + ones % n + 1) % n
    return key


def nearest(
    vectors: DataFrame, queries: str, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
    orders: int = 8, window: int = 4096, share: float = 0.05, directions: int = 6, bits: int = 8,
) -> DataFrame:
    """The ``k`` nearest vectors found for every row that the SQL condition ``queries`` (on ``id``) selects.

    Nearness is Euclidean distance in double precision; ties go to the smaller id, and a query is no neighbour of its
    own.  Returns query_id, rank (from 1), vec_id and score (the distance).  Zero vectors, missing ones, those with
    missing or non-finite components and those of an uncommon length take no part.  Directions and scales are fitted
    on a bounded sample; every vector is indexed.  A window holds ``share`` of the vectors, and at least ``window``.
    """
    rows = usable(vectors, id_column, vector_column).where("exists(vector, x -> x != 0)")
    distinct = stored(without_copies(rows, k + 1), "distinct-vectors")
    asked = rows.where(queries)
    fitted = sample(distinct)
    if not len(fitted):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chance = np.random.default_rng(0)
    directions = min(directions, fitted.shape[1])
    axes = [np.linalg.qr(chance.normal(size=(fitted.shape[1], directions)))[0] for _ in range(orders)]
    levels = [np.quantile(fitted @ a, np.linspace(0, 1, 129), axis=0) for a in axes]
    shifts = chance.random((orders, directions))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = matrix(batch.column("vector"))
            for number in range(orders if len(batch) else 0):
                spots = data @ axes[number]
                share = np.stack([np.interp(x, edges, np.linspace(0, 1, 129)) for x, edges in zip(spots.T, levels[number].T, strict=True)], axis=1)
                cells = np.minimum((share + shifts[number]) / 2 * (1 << bits), (1 << bits) - 1).astype(np.int64)
                keys = [pa.array(np.full(len(batch), number)), pa.array(hilbert_keys(cells, bits))]
                yield pa.RecordBatch.from_arrays([*keys, *batch.columns], ["number", "key", *batch.schema.names])

    asked_for = distinct.join(asked.select("vector").distinct().withColumn("asked", F.lit(True)), "vector", "left")
    indexed = asked_for.select("id", "copies", "vector", F.coalesce("asked", F.lit(False)).alias("asked"))
    keyed = indexed.mapInArrow(place, "number long, key long, id long, copies array<long>, vector array<double>, asked boolean")
    size, beside = blocks_beside(distinct.count(), window, share)
    blocks, _ = in_blocks(keyed, ["number", "key", "id"], size)
    near = F.explode(F.sequence(F.col("block") - beside, F.col("block") + beside)).alias("block")
    seekers = blocks.where("asked").select(near, F.col("id").alias("query"), F.col("vector").alias("target"))

    def search(candidates: pa.Table, seekers: pa.Table) -> pa.Table:
        out = []
        if len(candidates) and len(seekers):
            # A window across two orders can hold a vector twice.
            candidates = candidates.take(pa.array(np.unique(candidates.column("id").to_numpy(), return_index=True)[1]))
            data, ids = matrix(candidates.column("vector")), candidates.column("id").to_numpy()
            lengths = (data**2).sum(axis=1)
            queries, targets = seekers.column("query").to_numpy(), matrix(seekers.column("target"))
            for at in range(0, len(queries), TOGETHER):
                some = targets[at:at + TOGETHER]
                for query, target, rough in zip(queries[at:at + TOGETHER], some, lengths - 2 * (some @ data.T), strict=True):
                    few = np.argpartition(rough, 2 * k)[:2 * k + 1] if len(rough) > 2 * k + 1 else np.arange(len(rough))
                    distance = np.sqrt(((data[few] - target) ** 2).sum(axis=1))
                    best = np.lexsort((ids[few], distance))[:k + 1]
                    out.append((np.full(len(best), query), few[best], distance[best]))
        query, at, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        chosen = candidates.select(["id", "copies"]).take(pa.array(at))
        return pa.table({"query": query, "id": chosen.column("id"), "copies": chosen.column("copies"), "score": score})

    found = blocks.select("block", "id", "copies", "vector").groupBy("block").cogroup(seekers.groupBy("block")).applyInArrow(
        search, "query long, id long, copies array<long>, score double"
    )
    return ranked(found, distinct, asked, k, F.col("score").asc(), "double")
