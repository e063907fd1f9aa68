"""Report jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw ``ods_*`` Parquet
tables and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmix.operators import aggregates, audits, ranking, references
from salesmix.operators.cleaning import (
    amount_with_freight as price_plus_freight,
    cast_measures as cast_line_measures,
    filter_has_category as keep_categorized,
    filter_has_price as keep_priced,
    parse_purchase_time,
)
from salesmix.operators.joins import (
    join_orders as attach_orders,
    join_products as attach_products,
    join_translation as attach_translation,
    product_categories,
)
from salesmix.functions.parsing import parse_double, parse_timestamp_ntz
from salesmix.functions.tiers import tier_code as tier_code_of, tier_label as tier_label_of
from salesmix.operators import views
from salesmix.plans import detail as detail_plan
from salesmix.plans import baskets, comparison, concentration, fulfilment, order_insights
from salesmix.plans import report as report_plan
from salesmix.schemas import RAW_TABLES
from salesmix.sources.raw import RawTables, read_raw


def _lines_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales detail before its lines are paired with orders."""
    raw = RawTables(spark, tables_dir)
    return detail_plan.sales_detail(raw.items, None, raw.products, raw.translation)


def _detail(spark: SparkSession, tables_dir: str, keep_blanks: bool = False) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return detail_plan.sales_detail(raw.items, raw.orders, raw.products, raw.translation, keep_blanks=keep_blanks)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.summarize_lines(_lines_by_category(spark, tables_dir), read_raw(spark, tables_dir, "ods_orders"))


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_plan.category_share_report(_summary(spark, tables_dir))


# --- the detail and its steps -------------------------------------------------

def sales_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned 14-column order-line detail (not written)."""
    return _detail(spark, tables_dir)


def project_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed detail columns of every pairing, before lines are dropped."""
    raw = RawTables(spark, tables_dir)
    return detail_plan.project_detail(raw.items, raw.orders, raw.products, raw.translation)


def join_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its order's status and purchase time text (NULL without an order)."""
    raw = RawTables(spark, tables_dir)
    items = raw.items.select("order_id", "order_item_id", "product_id")
    return attach_orders(items, raw.orders).select(
        "order_id", "order_item_id", "product_id", "order_status", "order_purchase_timestamp"
    )


def join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its product's source category (NULL for unknown products)."""
    raw = RawTables(spark, tables_dir)
    items = raw.items.select("order_id", "order_item_id", "product_id")
    return attach_products(items, raw.products).select(
        "order_id", "order_item_id", "product_id", "product_category_name"
    )


def join_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its product category and that category's English name."""
    raw = RawTables(spark, tables_dir)
    items = raw.items.select("order_id", "order_item_id", "product_id")
    lines = attach_products(items, raw.products)
    return attach_translation(lines, raw.translation).select(
        "order_id", "order_item_id", "product_id", "product_category_name", "product_category_name_english"
    )


def filter_has_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose product has a category (neither NULL nor '')."""
    raw = RawTables(spark, tables_dir)
    items = raw.items.select("order_id", "order_item_id", "product_id")
    return keep_categorized(attach_products(items, raw.products)).select(
        "order_id", "order_item_id", "product_id", "product_category_name"
    )


def filter_has_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose price text is a number, with the price typed."""
    raw = RawTables(spark, tables_dir)
    return keep_priced(raw.items.select("order_id", "order_item_id", "price"))


def line_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced lines with one unit and their price as revenue."""
    raw = RawTables(spark, tables_dir)
    priced = keep_priced(raw.items.select("order_id", "order_item_id", "price"))
    return priced.withColumns({"quantity": F.lit(1), "sales_amount": F.col("price")})


def amount_with_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced lines with typed freight and price plus freight (NULL freight counts 0)."""
    raw = RawTables(spark, tables_dir)
    priced = keep_priced(raw.items.select("order_id", "order_item_id", "price", "freight_value"))
    typed = priced.withColumn("freight_value", parse_double("freight_value"))
    return typed.withColumn(
        "sales_amount_with_freight", price_plus_freight(F.col("price"), F.col("freight_value"))
    )


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with line number, price and freight typed (bad text is NULL)."""
    raw = RawTables(spark, tables_dir)
    return cast_line_measures(raw.items.select("order_id", "order_item_id", "price", "freight_value"))


def category_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's source category and its English name, falling back to the source name."""
    raw = RawTables(spark, tables_dir)
    return product_categories(raw.products, raw.translation)


def parse_purchase_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order row's purchase time as a zoneless timestamp (bad text is NULL)."""
    raw = RawTables(spark, tables_dir)
    return parse_purchase_time(raw.orders).select("order_id", "order_purchase_ts")


def order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order row's purchase date."""
    raw = RawTables(spark, tables_dir)
    return raw.orders.select(
        "order_id", F.to_date(parse_timestamp_ntz("order_purchase_timestamp")).alias("order_date")
    )


# --- summary, shares and ranks --------------------------------------------------

def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-column category summary of the detail."""
    return _summary(spark, tables_dir)


def category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines per category."""
    return _detail(spark, tables_dir).groupBy("category_name_en").agg(aggregates.unit_count())


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded revenue without and with freight per category."""
    detail = _detail(spark, tables_dir)
    return detail.groupBy("category_name_en").agg(
        aggregates.revenue_sum().cast("double").alias("sales_amount"),
        aggregates.revenue_with_freight_sum().cast("double").alias("sales_amount_with_freight"),
    )


def category_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct orders per category."""
    return _detail(spark, tables_dir).groupBy("category_name_en").agg(
        F.count_distinct("order_id").alias("order_count")
    )


def category_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct products sold per category."""
    return _detail(spark, tables_dir).groupBy("category_name_en").agg(
        F.count_distinct("product_id").alias("product_count")
    )


def approx_category_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per category (HyperLogLog++, bounded error)."""
    return aggregates.approx_distinct(_lines_by_category(spark, tables_dir), "category_name_en", "order_id", "approx_order_count")


def approx_category_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per category (HyperLogLog++, bounded error)."""
    return aggregates.approx_distinct(
        _lines_by_category(spark, tables_dir), "category_name_en", "product_id", "approx_product_count"
    )


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units and total rounded revenue of the category summary."""
    return aggregates.grand_totals(_summary(spark, tables_dir))


def attach_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category summary with the grand totals on every row."""
    return ranking.attach_totals(_summary(spark, tables_dir))


def quantity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's percent of all units."""
    return ranking.add_shares(ranking.attach_totals(_summary(spark, tables_dir))).select(
        "category_name_en", "quantity_ratio"
    )


def revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's percent of all rounded revenue."""
    return ranking.add_shares(ranking.attach_totals(_summary(spark, tables_dir))).select(
        "category_name_en", "sales_amount_ratio"
    )


def revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories numbered 1..n by revenue descending, ties by name."""
    summary = _summary(spark, tables_dir)
    return ranking.local_row_number(
        summary, ranking.rank_order("sales_amount", "category_name_en"), "sales_amount_rank"
    ).select("category_name_en", "sales_amount", "sales_amount_rank")


def tier_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier label of each category from its revenue rank."""
    return revenue_rank(spark, tables_dir).select(
        "category_name_en", "sales_amount_rank", tier_label_of("sales_amount_rank").alias("category_type")
    )


def tier_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier code of each category from its revenue rank."""
    return revenue_rank(spark, tables_dir).select(
        "category_name_en", "sales_amount_rank", tier_code_of("sales_amount_rank").alias("category_type_code")
    )


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rounded money sums and percentages of each category."""
    return _report(spark, tables_dir).select(
        "category_name_en", "sales_amount", "sales_amount_with_freight", "quantity_ratio", "sales_amount_ratio"
    )


# --- reports ---------------------------------------------------------------------

def category_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship category share report."""
    return _report(spark, tables_dir)


def category_share_report_keep_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share report with blank categories, blank English names and unparsable prices kept."""
    raw = RawTables(spark, tables_dir)
    return report_plan.report_from_raw(raw.items, raw.orders, raw.products, raw.translation, keep_blanks=True)


def direct_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share report from lines, products and translations, without orders."""
    raw = RawTables(spark, tables_dir)
    return report_plan.direct_share_report(raw.items, raw.products, raw.translation)


def monthly_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share report per purchase month."""
    return report_plan.monthly_category_share(_detail(spark, tables_dir))


def seller_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share report per seller."""
    return report_plan.seller_share_report(_detail(spark, tables_dir))


def source_category_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share report per source-language category."""
    return report_plan.source_category_share_report(_detail(spark, tables_dir))


def category_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and orders per category and order status."""
    return report_plan.category_status_breakdown(_detail(spark, tables_dir))


# --- dashboard views -------------------------------------------------------------

def order_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report in ascending rank."""
    return views.order_by_rank(_report(spark, tables_dir))


def top_n_categories(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first N categories by rank."""
    return views.top_n_categories(_report(spark, tables_dir), n)


def top_n_units(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Units of the top N by revenue, in ascending units."""
    return views.top_n_units(_report(spark, tables_dir), n)


def top_n_share(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Revenue share within the top N."""
    return views.top_n_share(_report(spark, tables_dir), n)


def top_n_revenue_by_tier(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Revenue of each top-N category with its tier label."""
    return views.top_n_revenue_by_tier(_report(spark, tables_dir), n)


def report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-column table view of the report, in rank order."""
    return views.report_table(_report(spark, tables_dir))


def dashboard_headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories, units, revenue and summed product counts of the report."""
    return views.headline_kpis(_report(spark, tables_dir))


def format_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures as display text."""
    return views.format_kpis(views.headline_kpis(_report(spark, tables_dir)))


# --- audits ----------------------------------------------------------------------

def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairings the detail drops, with the reason for each (not written; see storage.detail_quarantine)."""
    raw = RawTables(spark, tables_dir)
    return detail_plan.quarantine(raw.items, raw.orders, raw.products, raw.translation)


def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids stored more than once, with how many lines each multiplies."""
    raw = RawTables(spark, tables_dir)
    return audits.duplicate_order_keys(raw.orders, raw.items)


def missing_translation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source categories in use without a usable English name."""
    raw = RawTables(spark, tables_dir)
    return audits.missing_translations(raw.products, raw.translation, raw.items)


def order_payment_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payments differ from the price and freight of their lines."""
    return audits.order_payment_mismatches(
        read_raw(spark, tables_dir, "ods_order_items"), read_raw(spark, tables_dir, "ods_order_payments")
    )


def raw_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL, blank and distinct cells per column of every raw table."""
    return audits.profile_tables({t: read_raw(spark, tables_dir, t) for t in RAW_TABLES})


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, orders and paid value per payment type, with value shares."""
    return order_insights.payment_type_mix(read_raw(spark, tables_dir, "ods_order_payments"))


def category_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed orders, reviews and average score per category of the sales detail."""
    return order_insights.category_review_scores(
        _detail(spark, tables_dir), read_raw(spark, tables_dir, "ods_order_reviews")
    )


def customer_state_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share report per customer state."""
    raw = RawTables(spark, tables_dir)
    detail = detail_plan.sales_detail_with_orders(
        raw.items, raw.orders, raw.products, raw.translation, ("customer_id",)
    )
    return order_insights.customer_state_share_report(detail, read_raw(spark, tables_dir, "ods_customers"))


def delivery_delay_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and late lines per category and purchase month."""
    raw = RawTables(spark, tables_dir)
    detail = detail_plan.sales_detail_with_orders(
        raw.items, raw.orders, raw.products, raw.translation,
        ("order_delivered_customer_date", "order_estimated_delivery_date"),
    )
    return order_insights.delivery_delay_by_category(detail)


def seller_state_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and orders per seller state and customer state."""
    raw = RawTables(spark, tables_dir)
    detail = detail_plan.sales_detail_with_orders(
        raw.items, raw.orders, raw.products, raw.translation, ("customer_id",)
    )
    return order_insights.seller_state_flows(
        detail, read_raw(spark, tables_dir, "ods_sellers"), read_raw(spark, tables_dir, "ods_customers")
    )


def category_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's monthly revenue share beside the previous month's, with the change."""
    return report_plan.category_share_trend(report_plan.monthly_category_share(_detail(spark, tables_dir)))


def repeat_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, revenue from people with more than one order and its share."""
    raw = RawTables(spark, tables_dir)
    detail = detail_plan.sales_detail_with_orders(
        raw.items, raw.orders, raw.products, raw.translation, ("customer_id",)
    )
    return order_insights.repeat_customer_share(detail, raw.orders, read_raw(spark, tables_dir, "ods_customers"))


def customer_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category and first-purchase month, split into first-month and returning revenue."""
    raw = RawTables(spark, tables_dir)
    detail = detail_plan.sales_detail_with_orders(
        raw.items, raw.orders, raw.products, raw.translation, ("customer_id",)
    )
    return order_insights.customer_cohort_revenue(detail, raw.orders, read_raw(spark, tables_dir, "ods_customers"))


def seller_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed orders, reviews and average score per seller of the sales detail."""
    return order_insights.category_review_scores(
        _detail(spark, tables_dir), read_raw(spark, tables_dir, "ods_order_reviews"), key="seller_id"
    )


def seller_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines, late lines and average delivery days per seller, with its revenue rank."""
    raw = RawTables(spark, tables_dir)
    detail = detail_plan.sales_detail_with_orders(
        raw.items, raw.orders, raw.products, raw.translation,
        ("order_delivered_customer_date", "order_estimated_delivery_date"),
    )
    return fulfilment.seller_delivery_performance(detail)


def review_delay_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per category and how many days after delivery they were written."""
    return fulfilment.review_delay_by_category(
        _lines_by_category(spark, tables_dir),
        read_raw(spark, tables_dir, "ods_orders"),
        read_raw(spark, tables_dir, "ods_order_reviews"),
    )


def categories_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of categories that share orders, with their lift."""
    return baskets.categories_bought_together(_lines_by_category(spark, tables_dir))


def category_shipping_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each category's goods travel, beside the freight paid."""
    raw = RawTables(spark, tables_dir)
    detail = detail_plan.sales_detail_with_orders(
        raw.items, raw.orders, raw.products, raw.translation, ("customer_id",)
    )
    return fulfilment.category_shipping_distance(
        detail, *(read_raw(spark, tables_dir, t) for t in ("ods_customers", "ods_sellers", "ods_geolocation"))
    )


def broken_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between the raw tables that point nowhere, and keys that nothing points to."""
    return references.broken_references(spark, {t: read_raw(spark, tables_dir, t) for t in RAW_TABLES})


def category_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products bring in most of each category's revenue, and what the best one holds."""
    return concentration.category_concentration(_detail(spark, tables_dir))


def compare_report_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the share report differs between the warehouse-SQL reading, the detail and the direct path."""
    return comparison.compare_reports({
        "sql": category_share_report_keep_blanks(spark, tables_dir),
        "spark": category_share_report(spark, tables_dir),
        "direct": direct_share_report(spark, tables_dir),
    })
