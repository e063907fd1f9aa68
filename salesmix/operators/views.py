"""Dashboard views over the share report: sorted and top-N views, headline figures.

The report holds one row per category, so these are cheap.  Top-N views filter
on the rank, which is already a total order, instead of sorting and limiting,
so they need no global sort; windows here only see the N selected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmix.functions.measures import rounded_percent, to_cents
from salesmix.schemas import TABLE_VIEW_COLUMNS

# Top-N sizes the dashboard offers: 5 to 30 in steps of 5, 10 by default.
TOP_N_CHOICES = (5, 10, 15, 20, 25, 30)
DEFAULT_TOP_N = 10


def check_top_n(n: int) -> int:
    if n not in TOP_N_CHOICES:
        raise ValueError(f"top N must be one of {TOP_N_CHOICES}, got {n}")
    return n


def order_by_rank(report: DataFrame) -> DataFrame:
    """All report rows in ascending revenue rank."""
    return report.orderBy("sales_amount_rank")


def top_n_categories(report: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Report rows ranked 1..N (all rows if fewer), in ascending rank."""
    return report.where(F.col("sales_amount_rank") <= check_top_n(n)).orderBy("sales_amount_rank")


def top_n_units(report: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top-N categories by revenue, numbered by ascending units (ties by rank)."""
    top = report.where(F.col("sales_amount_rank") <= check_top_n(n))
    w = Window.orderBy(F.col("sales_quantity").asc(), F.col("sales_amount_rank").asc())
    return (
        top.withColumn("position", F.row_number().over(w))
        .select("position", "category_name_en", "sales_quantity", "sales_amount_rank")
        .orderBy("position")
    )


def top_n_share(report: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Revenue share of each top-N category within the top N only."""
    top = report.where(F.col("sales_amount_rank") <= check_top_n(n))
    with_total = top.withColumn("_cents", to_cents("sales_amount")).withColumn(
        "_total_cents", F.sum("_cents").over(Window.partitionBy())
    )
    return (
        with_total.withColumn("top_share", rounded_percent("_cents", "_total_cents"))
        .select("sales_amount_rank", "category_name_en", "sales_amount", "top_share")
        .orderBy("sales_amount_rank")
    )


def top_n_revenue_by_tier(report: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Revenue of each top-N category with its tier label."""
    return (
        report.where(F.col("sales_amount_rank") <= check_top_n(n))
        .select("sales_amount_rank", "category_name_en", "sales_amount", "category_type")
        .orderBy("sales_amount_rank")
    )


def report_table(report: DataFrame) -> DataFrame:
    """Nine-column table view, rank first, without the freight measure."""
    return report.select(*TABLE_VIEW_COLUMNS).orderBy("sales_amount_rank")


def headline_kpis(report: DataFrame) -> DataFrame:
    """One row: distinct categories, total units, total revenue, summed product counts.

    ``product_total`` adds the per-category product counts, so a product sold
    in two categories counts twice; it is not a distinct count.  An empty
    report gives 0, 0, NULL and 0.
    """
    return report.agg(
        F.count_distinct("category_name_en").alias("category_count"),
        F.coalesce(F.sum("sales_quantity"), F.lit(0)).cast("bigint").alias("total_units"),
        F.sum(F.col("sales_amount").try_cast("decimal(38,2)")).cast("double").alias("total_revenue"),
        F.coalesce(F.sum("product_count"), F.lit(0)).cast("bigint").alias("product_total"),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Headline figures as display text: thousands separators, money to 2 places.

    Money is rounded half away from zero before formatting, since
    ``format_number`` itself rounds half to even.
    """
    return kpis.select(
        F.format_number(F.col("category_count"), 0).alias("category_count_text"),
        F.format_number(F.col("total_units"), 0).alias("total_units_text"),
        F.format_number(F.round(F.col("total_revenue").try_cast("decimal(38,4)"), 2), 2).alias("total_revenue_text"),
        F.format_number(F.col("product_total"), 0).alias("product_total_text"),
    )
