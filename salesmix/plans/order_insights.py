"""Reports on payments and reviews, beside the category revenue shares.

Both start from the raw exports, type their text with the same rules as the
sales detail, and aggregate once; amounts are exact decimals and ratios are
rounded half away from zero from exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmix.functions.measures import cents_sql, ratio_sql, round_money, rounded_percent, rounded_ratio, to_cents
from salesmix.functions.parsing import exact_money, parse_double, parse_int, parse_timestamp_ntz
from salesmix.operators.aggregates import summarize
from salesmix.operators.ranking import share_report
from salesmix.schemas import REPORT_MEASURES


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Payments, distinct orders and exact paid value per payment type, with value shares.

    Payment types are compared as stored; a NULL type is one row.  Values that
    are not numbers are left out of the sums (the payment still counts).  The
    result has one row per payment type (a handful), so the share's total is
    a window over it.
    """
    typed = payments.select(
        "payment_type", "order_id", exact_money(parse_double("payment_value")).alias("value")
    )
    per_type = typed.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        round_money(F.sum("value")).alias("value"),
    )
    with_total = per_type.withColumn("_cents", to_cents("value")).withColumn(
        "_total_cents", F.sum("_cents").over(Window.partitionBy())
    )
    return with_total.select(
        "payment_type",
        F.col("payment_count").cast("bigint"),
        F.col("order_count").cast("bigint"),
        F.col("value").cast("double").alias("payment_value"),
        rounded_percent("_cents", "_total_cents").alias("value_ratio"),
    )


def category_review_scores(detail: DataFrame, reviews: DataFrame, key: str = "category_name_en") -> DataFrame:
    """Reviewed orders, reviews and average score per category (or other ``key``) of the sales detail.

    A review counts when its score is an integer from 1 to 5.  Each distinct
    (order, review, score) counts once per category that the order has lines
    in, however many lines; avg_score is the exact mean rounded half away from
    zero to two places, low_score_share the percent of reviews scoring 1 or 2.
    """
    orders_in_category = detail.select(key, "order_id").distinct()
    scored = (
        reviews.select("order_id", "review_id", parse_int("review_score").alias("score"))
        .where(F.col("score").between(1, 5))
        .distinct()
    )
    pairs = orders_in_category.join(scored, on="order_id", how="inner")
    per_category = pairs.groupBy(key).agg(
        F.count_distinct("order_id").alias("reviewed_orders"),
        F.count(F.lit(1)).alias("reviews"),
        F.sum("score").alias("score_sum"),
        F.sum(F.when(F.col("score") <= 2, 1).otherwise(0)).alias("low"),
    )
    return per_category.select(
        key,
        F.col("reviewed_orders").cast("bigint"),
        F.col("reviews").cast("bigint"),
        rounded_ratio("score_sum", "reviews").alias("avg_score"),
        rounded_percent("low", "reviews").alias("low_score_share"),
    )


def customer_state_share_report(detail_with_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """The share report keyed by the customer's state (as stored) instead of the category.

    Each detail line takes the state of its order's customer; a line with no
    order or no matching customer falls in the NULL state.  States are a short
    list, so ranking runs over one small summary.
    """
    states = customers.select("customer_id", "customer_state")
    lines = detail_with_customer.join(states, on="customer_id", how="left")
    summary = summarize(lines, "customer_state")
    return share_report(summary, "customer_state", tier="code").select(
        "customer_state", *REPORT_MEASURES, "category_type_code"
    )


def delivery_delay_by_category(detail_with_delivery: DataFrame) -> DataFrame:
    """Delivered and late lines per category and purchase month.

    A line is delivered when its order's delivery-to-customer time parses; it
    is late when that calendar date is after the estimated delivery date.
    late_share is the percent of delivered lines that were late, rounded half
    away from zero (NULL when none was delivered).  Lines without a purchase
    date form their own (NULL) month.
    """
    delivered = F.to_date(parse_timestamp_ntz("order_delivered_customer_date"))
    estimated = F.to_date(parse_timestamp_ntz("order_estimated_delivery_date"))
    lines = detail_with_delivery.select(
        "category_name_en",
        F.date_format(F.col("order_date"), "yyyy-MM").alias("order_month"),
        delivered.isNotNull().alias("is_delivered"),
        (delivered > estimated).alias("is_late"),
    )
    per_group = lines.groupBy("category_name_en", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("is_delivered"), 1).otherwise(0)).alias("delivered_lines"),
        F.sum(F.when(F.col("is_delivered") & F.col("is_late"), 1).otherwise(0)).alias("late_lines"),
    )
    return per_group.select(
        "category_name_en",
        "order_month",
        F.col("lines").cast("bigint"),
        F.col("delivered_lines").cast("bigint"),
        F.col("late_lines").cast("bigint"),
        rounded_percent("late_lines", "delivered_lines").alias("late_share"),
    )


def seller_state_flows(detail_with_customer: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Units, exact revenue and distinct orders per (seller state, customer state) pair.

    Each detail line takes its seller's state and its order's customer's state
    (as stored; NULL when the seller, order or customer is unknown).
    revenue_share is the pair's percent of all rounded revenue.  States are a
    short list, so the pairs are few and their total is a window over them.
    """
    lines = (
        detail_with_customer
        .join(sellers.select("seller_id", F.col("seller_state")), on="seller_id", how="left")
        .join(customers.select("customer_id", "customer_state"), on="customer_id", how="left")
    )
    pairs = summarize(lines, ["seller_state", "customer_state"], with_freight=False, distinct_products=False)
    with_total = pairs.withColumn("_cents", to_cents("sales_amount")).withColumn(
        "_total_cents", F.sum("_cents").over(Window.partitionBy())
    )
    return with_total.select(
        "seller_state", "customer_state", "sales_quantity", "sales_amount", "order_count",
        rounded_percent("_cents", "_total_cents").alias("revenue_share"),
    )


def repeat_customer_share(detail_with_customer: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per category, the revenue from people with more than one order and its share.

    A person is a customer_unique_id; their orders are the distinct order ids
    of order rows whose customer_id belongs to them.  Each detail line is
    credited to a repeat person when its order's customer is one.  Orders per
    person are counted with a distinct aggregation (partial aggregation first,
    so a very active person does not gather their orders in one task); the
    repeat people are then a semi-join filter, not a collected list.
    """
    people = customers.select("customer_id", "customer_unique_id")
    orders_of_people = orders.select("order_id", "customer_id").join(people, on="customer_id", how="inner")
    repeaters = (
        orders_of_people.groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
        .where(F.col("_orders") >= 2)
        .select("customer_unique_id", F.lit(True).alias("_repeat"))
    )
    lines = (
        detail_with_customer.join(people, on="customer_id", how="left")
        .join(repeaters, on="customer_unique_id", how="left")
    )
    amount = exact_money("price")
    per_category = lines.groupBy("category_name_en").agg(
        round_money(F.sum(amount)).alias("revenue"),
        F.coalesce(round_money(F.sum(F.when(F.col("_repeat"), amount))), F.lit(0).cast("decimal(38,2)"))
        .alias("repeat_revenue"),
    )
    return per_category.select(
        "category_name_en",
        F.col("revenue").cast("double").alias("sales_amount"),
        F.col("repeat_revenue").cast("double").alias("repeat_sales_amount"),
        F.expr(ratio_sql(cents_sql("repeat_revenue"), cents_sql("revenue"), 100)).alias("repeat_share"),
    )


def customer_cohort_revenue(detail_with_customer: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per category and cohort month, split into first-month and returning revenue.

    A person (customer_unique_id) belongs to the cohort of the month of their
    earliest parseable purchase across all their orders.  A detail line counts
    as returning when its own purchase month is later than its person's
    cohort month.  Lines without a person or a purchase date, and people
    without a dated order, fall in the NULL cohort.  The cohort month comes
    from a grouped minimum per person (partial aggregation first), never from
    a window over one person's orders.
    """
    people = customers.select("customer_id", "customer_unique_id")
    dated = (
        orders.select("customer_id", F.date_format(F.to_date(parse_timestamp_ntz("order_purchase_timestamp")), "yyyy-MM")
                      .alias("month"))
        .join(people, on="customer_id", how="inner")
    )
    cohorts = dated.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    lines = (
        detail_with_customer.join(people, on="customer_id", how="left")
        .join(cohorts, on="customer_unique_id", how="left")
        .withColumn("line_month", F.date_format(F.col("order_date"), "yyyy-MM"))
    )
    amount = exact_money("price")
    returning = F.col("line_month") > F.col("cohort_month")
    per_group = lines.groupBy("category_name_en", "cohort_month").agg(
        F.count(F.lit(1)).alias("sales_quantity"),
        round_money(F.sum(amount)).alias("revenue"),
        F.coalesce(round_money(F.sum(F.when(returning, amount))), F.lit(0).cast("decimal(38,2)")).alias("returning"),
    )
    return per_group.select(
        "category_name_en",
        "cohort_month",
        F.col("sales_quantity").cast("bigint"),
        F.col("revenue").cast("double").alias("sales_amount"),
        F.col("returning").cast("double").alias("returning_sales_amount"),
        F.expr(ratio_sql(cents_sql("returning"), cents_sql("revenue"), 100)).alias("returning_share"),
    )
