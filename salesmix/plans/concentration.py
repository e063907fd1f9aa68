"""How much a category's revenue hangs on few products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmix.operators.aggregates import line_revenue
from salesmix.session import ensure_checkpoint_dir


def category_concentration(detail: DataFrame, percent: int = 80) -> DataFrame:
    """Products per category, how many of the best bring in ``percent`` of its revenue, and the best one with its share.

    Revenues are exact sums.  Shares of a category without revenue, or with a negative one, are NULL.  Products grow
    with the data, so they are sorted across the cluster: each task adds up its stretch of a category, and the sums of
    the stretches before it, a row per task and category, do the rest.
    """
    ensure_checkpoint_dir(detail.sparkSession)
    category = "category_name_en"
    products = detail.groupBy(category, "product_id").agg(F.sum(line_revenue(F.col("price"))).alias("revenue"))
    order = [F.desc("revenue"), F.asc("product_id")]
    ranged = products.repartitionByRange(category, *order).withColumn("part", F.spark_partition_id()).checkpoint()

    stretches = ranged.groupBy(category, "part").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("sum"))
    before = Window.partitionBy(category).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(category)
    placed = stretches.select(
        F.col(category).alias("name"), F.col("part").alias("stretch"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum_before"),
        F.sum("sum").over(whole).alias("total"), F.sum("n").over(whole).alias("product_count"),
    )
    inside = Window.partitionBy(category, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.withColumns({"place": F.count(F.lit(1)).over(inside), "running": F.sum("revenue").over(inside)}).join(
        placed, F.col(category).eqNullSafe(F.col("name")) & (F.col("part") == F.col("stretch"))
    )

    def hundredths(amount: F.Column, times: int) -> F.Column:
        return amount.cast("decimal(34,12)") * F.lit(times).cast("decimal(3,0)")

    reached = hundredths(F.col("running") + F.col("sum_before"), 100) >= hundredths(F.col("total"), percent)
    best = F.min(F.struct((-F.col("revenue")).alias("revenue"), "product_id"))
    found = rows.groupBy(category).agg(
        F.first("product_count").alias("product_count"), F.first("total").alias("total"), best.alias("best"),
        F.min(F.when(reached, F.col("place") + F.col("n_before"))).alias("core_products"),
    )
    earns = F.col("total") > 0
    return found.select(
        category, "product_count", F.when(earns, F.col("core_products")).alias("core_products"),
        F.col("best.product_id").alias("top_product_id"),
        F.when(earns, -100 * F.col("best.revenue").cast("double") / F.col("total").cast("double")).alias("top_product_ratio"),
    )
