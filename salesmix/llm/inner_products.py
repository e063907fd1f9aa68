"""Exact top-k search by inner product of whole-number vectors.

Candidates are processed by descending length, since a long vector can score high.  Vectors are rotated to the
singular directions of the data, so the first few components hold most of a product; for the rest, Cauchy-Schwarz gives
a bound from the lengths alone.  A candidate whose partial sum and bound stay below the k-th best score so far can't
be a result, and a whole block can be left out by its length.  What remains is scored exactly.

Queries and candidates meet in pairs of blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmix.llm.storage import stored
from salesmix.llm.vectors import in_blocks, matrix, ranked, sample, usable, without_copies

def exact_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The product of each row with the row at the same place (whole numbers held as doubles)."""
    if np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(1, queries.shape[1]) >= 2.0**63:
        raise OverflowError("an inner product may not fit into 64 bits")
    return np.einsum("ij,ij->i", queries.astype(np.int64), candidates.astype(np.int64))


def best_products(
    queries: np.ndarray, candidates: np.ndarray, rotation: np.ndarray, floors: np.ndarray, k: int, head: int = 16, step: int = 1024
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate row and exact score of all pairs that can be among the ``k`` best of a query.

    Candidates come by descending length.  ``floors`` has a score for each query that its results reach.
    """
    turned_q, turned_c = queries @ rotation, candidates @ rotation
    rest_q, rest_c = (np.linalg.norm(x[:, head:], axis=1) for x in (turned_q, turned_c))
    length_q, length_c = (np.linalg.norm(x, axis=1) for x in (queries, candidates))
    floors, best = floors.astype(float), np.full((len(queries), k), -np.inf)
    out = []
    for at in range(0, len(candidates), step):
        part = slice(at, at + step)
        slack = 1e-9 * length_q * length_c[at] + 1e-6  # rounding in sums must not exclude a result
        open_q = np.flatnonzero(length_q * length_c[at] + slack >= floors)
        if not len(open_q):
            continue  # a floor may be negative, so a later and shorter block can still matter to another query
        bound = turned_q[open_q, :head] @ turned_c[part, :head].T + rest_q[open_q, None] * rest_c[part]
        possible = bound + slack[open_q, None] >= floors[open_q, None]
        some = np.flatnonzero(possible.any(axis=0))
        if not len(some):
            continue
        scores = queries[open_q] @ candidates[part][some].T - slack[open_q, None]  # no more than the exact ones
        keep = possible[:, some] & (scores + 2 * slack[open_q, None] >= floors[open_q, None])
        merged = np.concatenate([best[open_q], np.where(keep, scores, -np.inf)], axis=1)
        best[open_q] = -np.partition(-merged, k - 1, axis=1)[:, :k]
        floors[open_q] = np.maximum(floors[open_q], best[open_q].min(axis=1))
        row, column = np.nonzero(keep & (scores + 2 * slack[open_q, None] >= floors[open_q, None]))
        out.append((open_q[row], some[column] + at))
    if not out:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    row, column = (np.concatenate(x) for x in zip(*out, strict=True))
    score = exact_products(queries[row], candidates[column])
    last = score >= floors[row] - 1e-9 * np.abs(floors[row])
    return row[last], column[last], score[last]


def top_products(
    vectors: DataFrame, queries: str, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
    block: int = 4096,
) -> DataFrame:
    """The ``k`` highest inner products of every row that the SQL condition ``queries`` (on ``id``) selects.

    Components x become floor(scale * x).  Ties go to the smaller id, and a query is no result of its own.  Returns
    query_id, rank (from 1), vec_id and score.  Missing vectors, those with missing or non-finite components and those
    of an uncommon length take no part.
    """
    whole = F.expr(f"transform(vector, x -> cast(floor({scale}D * x) as double))")
    rows = usable(vectors, id_column, vector_column).withColumn("vector", whole)
    distinct = stored(without_copies(rows, k + 1), "distinct-vectors")
    asked = rows.where(queries)
    fitted = sample(distinct)
    if not len(fitted):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    strength, axes = np.linalg.eigh(fitted.T @ fitted)
    rotation = axes[:, np.argsort(-strength)]
    length = F.expr("-aggregate(vector, 0D, (sum, x) -> sum + x * x)").alias("order")
    candidates, n_blocks = in_blocks(distinct.select(length, "id", "copies", "vector"), ["order", "id"], block)
    sought = distinct.join(asked.select("vector").distinct(), "vector", "left_semi")
    seekers, n_groups = in_blocks(sought.select(length, "id", "vector"), ["order", "id"], block)

    def search(key: tuple, candidates: pa.Table, seekers: pa.Table) -> pa.Table:
        if not len(candidates) or not len(seekers):
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "copies": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.int64())})
        candidates = candidates.sort_by([("order", "ascending"), ("id", "ascending")])
        row, column, score = best_products(
            matrix(seekers.column("target")), matrix(candidates.column("vector")), rotation, seekers.column("floor").to_numpy(), k + 1
        )
        chosen = candidates.select(["id", "copies"]).take(pa.array(column))
        return pa.table({"query": seekers.column("query").take(pa.array(row)), "id": chosen.column("id"), "copies": chosen.column("copies"), "score": score})

    def meet(candidates: DataFrame, seekers: DataFrame) -> DataFrame:
        by = ["block", "group"]
        return candidates.groupBy(*by).cogroup(seekers.groupBy(*by)).applyInArrow(search, "query long, id long, copies array<long>, score long")

    every_group = F.explode(F.expr(f"sequence(0L, {max(0, n_groups - 1)}L)")).alias("group")
    longest = candidates.where("block = 0").select("block", every_group, "order", "id", "copies", "vector")
    asking = seekers.select(F.col("block").alias("group"), F.col("id").alias("query"), F.col("vector").alias("target"), "order")
    first = stored(meet(longest, asking.select(F.lit(0).cast("long").alias("block"), "group", "query", "target", F.lit(float("-inf")).alias("floor"))), "first-products")
    floors = first.groupBy("query").agg(F.try_element_at(F.sort_array(F.collect_list("score"), asc=False), F.lit(k + 1)).cast("double").alias("floor"))
    lengths = candidates.groupBy("block").agg(F.min("order").alias("longest")).where("block > 0")
    if n_blocks > 1:
        tops = [row.longest for row in lengths.orderBy("block").collect()]  # one number per block
        reach = F.lit(np.sqrt(-np.array(tops)))
        later = asking.join(floors, "query").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        blocks = F.expr("filter(sequence(1L, size(reach)), b -> sqrt(-order) * reach[cast(b as int) - 1] * (1 + 1e-9D) + 1e-6D >= floor)")
        later = later.withColumn("reach", reach).select(F.explode(blocks).alias("block"), "group", "query", "target", "floor")
        # A block of candidates only goes where a query may still find something in it.
        open_pairs = stored(later.select("block", "group").distinct(), "open-pairs")
        offered = candidates.join(open_pairs, "block").select("block", "group", "order", "id", "copies", "vector")
        found = first.unionByName(meet(offered, later))
    else:
        found = first
    return ranked(found, distinct, asked, k, F.col("score").desc(), "long")
