"""Mixing sources in given proportions by repeating and choosing whole documents.

Every source gets a budget of words.  As many whole copies of all its documents as fit are taken; the rest of the budget
is a subset-sum problem over how many documents there are of each length.  Most of it is spread evenly over the lengths,
so the mix keeps their distribution, and a bounded-knapsack table finds counts that fill what remains as exactly as
lengths allow.  The documents of each length are then chosen by a seeded hash.

Only counts by source and length are gathered for the budgets, and documents are chosen in many parts of each length,
so neither a large source nor a very frequent length ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmix.llm.storage import stored

#: About so many words of each budget are left to the table.
TABLE_WORDS = 20_000

#: Parts that the documents of one source and length are chosen in.
PARTS = 1024


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, for a sum as near to ``budget`` as can be.

    Of two equally near sums, the smaller one.  Time and memory grow with the budget.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    most = 2 * budget  # a sum beyond it is further away than none
    reached = np.zeros(most + 1, dtype=bool)
    reached[0] = True
    by = np.full(most + 1, -1)  # the item that first reached each sum
    items = []
    for at in np.argsort(-lengths, kind="stable").tolist():
        length, left, times = int(lengths[at]), int(counts[at]), 1
        left = min(left, most // length) if length else 0
        while left and not reached[budget]:
            times = min(times, left)
            width = times * length
            new = np.flatnonzero(reached[:most + 1 - width] & ~reached[width:]) + width
            by[new] = len(items)
            reached[new] = True
            items.append((at, times, width))
            left -= times
            times *= 2
        if reached[budget]:
            break
    sums = np.flatnonzero(reached)
    total = int(sums[np.argmin(np.abs(sums - budget))])
    while total:
        at, times, width = items[by[total]]
        taken[at] += times
        total -= width
    return taken


def choose(lengths: np.ndarray, counts: np.ndarray, budget: int, table_words: int = TABLE_WORDS) -> tuple[int, np.ndarray]:
    """Copies of every document, and how many documents of each length to take once more, for ``budget`` words."""
    size = int(lengths @ counts)
    copies, left = divmod(budget, size) if size else (0, 0)
    extra = np.zeros(len(lengths), dtype=np.int64)
    for at in np.argsort(-lengths, kind="stable").tolist():
        length, count = int(lengths[at]), int(counts[at])
        if not length:
            break
        # Documents too long for the table get their whole share here, so that shorter ones can make up for the rest.
        share = left - (table_words if length <= table_words else 0)
        extra[at] = min(count, max(0, round(count * share / size)))
        left -= int(extra[at]) * length
        size -= count * length
    return copies, extra + fill(lengths, counts - extra, max(0, left))


def source_targets(sizes: DataFrame, weights: Sequence[int], most_copies: int) -> DataFrame:
    """source, source_size and target for each source, from a row per source.

    Sources share the sum of all sizes by their weights, but none gets more than ``most_copies`` times its size; what
    is over is shared anew by weight.  All sources are ordered in one task, a row each.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_copies)
    # By how soon a source reaches its limit: when each comes, those before it have theirs and the rest share the rest.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    rows = rows.withColumns({"share": left / weight_left, "place": F.row_number().over(by_limit)})
    open_share = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct("place", "share"))).over(whole)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * open_share["share"])
    return rows.select("source", "source_size", target.alias("target"))


def mix(
    documents: DataFrame, weights: Sequence[int] = (5, 2, 1), most_copies: int = 3, seed: int = 0, id_column: str = "doc_id",
    text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """How often a mix of as many words as ``documents`` has takes each document.

    Sources, in code point order with a missing one last, weigh ``weights`` in turn.  Words are what stands between
    ASCII white space; a missing text has none.  Returns a row for each row of ``documents``: the id column, size,
    source_size, target (words that its source is to give) and taken (the words that the mix takes of the document,
    each copy counted; 0 to ``most_copies`` times its size).  The words taken from a source miss its target by less than one
    unless its documents are few or one is longer than most others together.  The same documents and ``seed`` always give the same rows.
    Documents that share an id or have none are told apart by their texts.
    """
    size = F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    order = F.xxhash64(F.lit(seed), id_column, text_column)
    sized = stored(
        documents.select(F.col(id_column).alias("document"), F.col(source_column).alias("source"), size.alias("size"), order.alias("order")),
        "document-sizes",
    ).withColumn("part", F.pmod("order", F.lit(PARTS)))
    parts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    lengths = stored(parts.groupBy("source", "size").agg(F.sum("n").alias("n")), "document-lengths")
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most_copies)

    def plan(lengths: pa.Table) -> pa.Table:
        copies, extra = choose(lengths.column("size").to_numpy(), lengths.column("n").to_numpy(), round(lengths.column("target")[0].as_py()))
        return lengths.append_column("copies", pa.array(np.full(len(lengths), copies))).append_column("extra", pa.array(extra)).drop_columns(["n"])

    kind = dict(documents.dtypes)[source_column]
    known = lengths.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plans = stored(known.groupBy("source").applyInArrow(plan, f"source {kind}, size long, source_size long, target double, copies long, extra long"), "mix-plan")

    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n")
    planned = parts.withColumn("before", before).alias("p").join(
        plans.alias("q"), F.expr("p.source <=> q.source and p.size = q.size")
    ).select("p.source", "p.size", "part", "before", "source_size", "target", "copies", "extra")
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "document"))
    chosen = sized.withColumn("place", place).alias("d").join(
        planned.alias("p"), F.expr("d.source <=> p.source and d.size = p.size and d.part = p.part")
    )
    times = F.col("copies") + (F.col("before") + F.col("place") <= F.col("extra")).cast("long")
    return chosen.select(F.col("document").alias(id_column), "d.size", "source_size", "target", (F.col("d.size") * times).alias("taken"))
