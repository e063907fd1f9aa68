"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmix.llm.storage import stored


def _to_smallest(links: DataFrame, up: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``up``, the neighbours above the node, else the node and those below it.  Both steps keep the components
    and never add links.
    """
    if up:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored apart, so that the join is alone in its stage and Spark can split a node with very many links.
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("least")), "smallest-neighbours")
    moved = links.join(smallest, "a")
    if up:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def smallest_member(links: DataFrame, first: str, second: str) -> DataFrame:
    """The smallest node of its component for every other linked node: columns node and component.

    ``links`` joins two whole-number nodes in each row, in any direction; rows with a missing node or twice the same
    one count for nothing.  Links are moved to smaller neighbours in turns until nothing changes, which takes a
    number of turns that grows with the logarithm of the component, and each turn is stored.
    """
    links = links.where(F.col(first) != F.col(second))
    pairs = stored(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        pairs = stored(_to_smallest(_to_smallest(pairs, up=True), up=False), "links")
