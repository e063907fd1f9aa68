"""Category summary and share reports built from the sales detail.

The flagship plan is: raw tables -> sales detail -> one ``groupBy`` per key ->
shares, rank and tier.  The summary is small (one row per key), so totals and
ranks run over it, never over the detail; the detail is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmix.operators.aggregates import summarize
from salesmix.operators.ranking import share_report
from salesmix.plans.detail import sales_detail
from salesmix.schemas import REPORT_MEASURES

REPORT_COLUMNS = ("category_name_en",) + REPORT_MEASURES + ("category_type",)


def category_summary(detail: DataFrame, key: str = "category_name_en") -> DataFrame:
    """Six-column summary per category: units, rounded revenues, distinct orders and products."""
    return summarize(detail, key)


def category_share_report(
    summary: DataFrame,
    key: str = "category_name_en",
    tier: str = "label",
    ranking: str = "local",
    core_max: int = 10,
    support_max: int = 30,
) -> DataFrame:
    """The ten-column share report over a category summary."""
    tier_col = {"label": "category_type", "code": "category_type_code"}[tier]
    report = share_report(summary, key, tier=tier, ranking=ranking, core_max=core_max, support_max=support_max)
    return report.select(key, *REPORT_MEASURES, tier_col)


def report_from_raw(
    items: DataFrame,
    orders: DataFrame | None,
    products: DataFrame,
    translation: DataFrame,
    keep_blanks: bool = False,
    key: str = "category_name_en",
    tier: str = "label",
    ranking: str = "local",
) -> DataFrame:
    """Raw tables to share report in one lazy plan (detail, summary, report)."""
    detail = sales_detail(items, orders, products, translation, keep_blanks=keep_blanks)
    return category_share_report(category_summary(detail, key), key, tier=tier, ranking=ranking)


def direct_share_report(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """The share report from lines, products and translations only.

    Lines are never paired with orders, so a repeated order row cannot
    multiply them; it equals the flagship report whenever order ids are unique
    in the orders table.
    """
    return report_from_raw(items, None, products, translation)


def monthly_category_share(detail: DataFrame) -> DataFrame:
    """The share report computed separately for each purchase month.

    Totals, shares and ranks are per month, so each window holds one month's
    categories.  Lines with no purchase date form their own (NULL) month.
    """
    monthly = detail.withColumn("order_month", F.date_format(F.col("order_date"), "yyyy-MM"))
    summary = summarize(monthly, ["order_month", "category_name_en"], with_freight=False)
    report = share_report(summary, "category_name_en", tier="code", partition_by=["order_month"])
    return report.select(
        "order_month", "category_name_en", "sales_quantity", "sales_amount", "order_count",
        "product_count", "quantity_ratio", "sales_amount_ratio", "sales_amount_rank", "category_type_code",
    )


def seller_share_report(detail: DataFrame) -> DataFrame:
    """The share report per seller, ranked across the cluster.

    Sellers grow with the data, so ranking uses the distributed row numbering
    instead of a single-task window.  NULL seller_id is one row, ranked last
    among equal revenues.
    """
    summary = summarize(detail, "seller_id")
    report = share_report(summary, "seller_id", tier="code", ranking="global")
    return report.select("seller_id", *REPORT_MEASURES, "category_type_code")


def source_category_share_report(detail: DataFrame) -> DataFrame:
    """The share report keyed by the source-language category name."""
    return category_share_report(category_summary(detail, "category_name_pt"), "category_name_pt")


def category_status_breakdown(detail: DataFrame) -> DataFrame:
    """Units, rounded revenue and distinct orders per category and order status."""
    return summarize(
        detail, ["category_name_en", "order_status"], with_freight=False, distinct_products=False
    ).select("category_name_en", "order_status", "sales_quantity", "sales_amount", "order_count")


def category_share_trend(monthly: DataFrame) -> DataFrame:
    """Each category's monthly revenue share beside its share in the previous calendar month.

    Works on the per-month report; lines without a purchase month are left
    out.  previous_ratio is NULL when the category had no sales in the
    month before (a gap is not bridged); ratio_change is the difference in
    percentage points, computed on the two-decimal shares exactly.  The window
    is partitioned by category, so it sees one row per month.
    """
    rows = monthly.where(F.col("order_month").isNotNull()).select(
        "category_name_en", "order_month", "sales_amount_ratio"
    )
    w = Window.partitionBy("category_name_en").orderBy("order_month")
    month_start = F.to_date(F.concat(F.col("order_month"), F.lit("-01")))
    prior_month = F.date_format(F.add_months(month_start, -1), "yyyy-MM")
    previous = F.when(F.lag("order_month").over(w) == prior_month, F.lag("sales_amount_ratio").over(w))
    return rows.withColumn("previous_ratio", previous).withColumn(
        "ratio_change",
        (F.col("sales_amount_ratio").try_cast("decimal(10,2)") - F.col("previous_ratio").try_cast("decimal(10,2)"))
        .cast("double"),
    )
