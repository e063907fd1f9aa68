"""Per-key sales aggregates of the detail and their grand totals.

One ``groupBy`` computes units, exact revenue sums and exact distinct counts.
Catalyst plans the two distinct counts with an ``Expand`` into a partial
aggregate keyed by (key, distinct value), so a hot key is spread over many
tasks by the distinct value and pre-aggregated map-side before the shuffle; the
final shuffle carries at most one row per key and map task.  Money is summed as
exact decimals, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmix.functions.measures import round_money
from salesmix.functions.parsing import exact_money


def _keys(key: str | list[str] | tuple[str, ...]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def line_revenue(price: Column) -> Column:
    """Exact revenue of a line."""
    return exact_money(price)


def line_revenue_with_freight(price: Column, freight: Column) -> Column:
    """Exact revenue plus freight of a line (NULL freight counts 0, NULL price gives NULL)."""
    return exact_money(price) + F.coalesce(exact_money(freight), F.lit(0).cast("decimal(38,12)"))


def unit_count() -> Column:
    return F.count(F.lit(1)).alias("sales_quantity")


def revenue_sum(price: str = "price") -> Column:
    return round_money(F.sum(line_revenue(F.col(price))))


def revenue_with_freight_sum(price: str = "price", freight: str = "freight_value") -> Column:
    return round_money(F.sum(line_revenue_with_freight(F.col(price), F.col(freight))))


def summarize(
    detail: DataFrame,
    key: str | list[str] | tuple[str, ...] = "category_name_en",
    with_freight: bool = True,
    distinct_products: bool = True,
) -> DataFrame:
    """Units, rounded revenue sums (as doubles) and distinct order and product counts per key."""
    aggs = [
        unit_count(),
        revenue_sum().cast("double").alias("sales_amount"),
    ]
    if with_freight:
        aggs.append(revenue_with_freight_sum().cast("double").alias("sales_amount_with_freight"))
    aggs.append(F.count_distinct("order_id").alias("order_count"))
    if distinct_products:
        aggs.append(F.count_distinct("product_id").alias("product_count"))
    return detail.groupBy(*_keys(key)).agg(*aggs)


def summarize_lines(lines: DataFrame, orders: DataFrame, key: str = "category_name_en") -> DataFrame:
    """What ``summarize`` gives for ``lines`` after each was paired with all orders of its id.

    Pairing only matters for ids that occur in several orders: their lines weigh as much as there are such orders.  The
    lines meet the short list of them by order id, and in the same place the first line of each order and key is
    marked, so counting the marks counts the orders.  Sums and products are then added up per product before they move.
    """
    repeated = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    met = lines.select(key, "order_id", "product_id", "price", "freight_value").join(repeated, "order_id", "left")
    place = F.row_number().over(Window.partitionBy("order_id", key).orderBy("order_id"))
    marked = met.withColumn("first", (place == 1) & F.col("order_id").isNotNull())

    def weighted(amount: Column) -> Column:
        return round_money(F.sum(F.when(F.col("times").isNull(), amount).otherwise(
            amount.cast("decimal(27,12)") * F.col("times").cast("decimal(10,0)")
        ))).cast("double")

    return marked.groupBy(key).agg(
        F.sum(F.coalesce("times", F.lit(1))).alias("sales_quantity"),
        weighted(line_revenue(F.col("price"))).alias("sales_amount"),
        weighted(line_revenue_with_freight(F.col("price"), F.col("freight_value"))).alias("sales_amount_with_freight"),
        F.count_if("first").alias("order_count"),
        F.count_distinct("product_id").alias("product_count"),
    )


def grand_totals(summary: DataFrame) -> DataFrame:
    """One row: total units and the exact sum of the rounded revenues.

    The rounded revenues are exact cents, so they are summed as decimals; no
    categories give NULL totals.
    """
    return summary.agg(
        F.sum("sales_quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("sales_amount").try_cast("decimal(38,2)")).cast("double").alias("total_sales_amount"),
    )


def approx_distinct(detail: DataFrame, key: str, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` per key.

    ``rsd`` is the relative standard deviation of the estimate; at 0.01 nearly
    all estimates lie within 3 % (three standard deviations).  State per group
    is a fixed-size sketch, so a hot key costs no more memory than any other
    and partial aggregation merges sketches before the shuffle.
    """
    return detail.groupBy(key).agg(F.approx_count_distinct(column, rsd).alias(name))

