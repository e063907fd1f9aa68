"""Which categories are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def categories_bought_together(detail: DataFrame) -> DataFrame:
    """Pairs of categories that share orders, with their orders and lift.

    Lift is how many times as many orders hold both as would if the two were bought independently.  Orders that hold
    the same categories are counted together before pairs are made, so pairs come from the different sets of categories
    and not from lines or orders.  An order's set has no more members than the category dictionary.
    """
    baskets = (
        detail.where("order_id is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("category_name_en")).alias("held"))
        .groupBy("held").agg(F.count(F.lit(1)).alias("orders"))
    )
    # Each category also pairs with itself, which counts its orders, and a pair without names counts all orders.
    pairs = F.expr(
        "concat(flatten(transform(held, (a, i) -> transform(slice(held, i + 1, size(held)), b -> struct(a, b)))), "
        "array(struct(cast(null as string) as a, cast(null as string) as b)))"
    )
    counts = baskets.select(F.explode(pairs).alias("pair"), "orders").groupBy("pair.a", "pair.b").agg(F.sum("orders").alias("n"))
    alone = F.when(F.col("a") == F.col("b"), F.col("n"))
    known = counts.select(
        F.col("a").alias("category_a"),
        F.col("b").alias("category_b"),
        F.col("n").alias("pair_orders"),
        F.max(alone).over(Window.partitionBy("a")).alias("orders_a"),
        F.max(alone).over(Window.partitionBy("b")).alias("orders_b"),
        F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy()).alias("all_orders"),
    )
    lift = F.col("pair_orders").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return known.where("category_a < category_b").select(
        "category_a", "category_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )
