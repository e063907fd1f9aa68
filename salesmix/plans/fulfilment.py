"""How goods reach customers: delivery times per seller, review delays and shipping distances per category.

Times are zoneless and compared in whole seconds, which add up exactly in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmix.functions.parsing import parse_double, parse_timestamp_ntz
from salesmix.operators.aggregates import revenue_sum
from salesmix.operators.ranking import global_row_number, rank_order

SECONDS_PER_DAY = 86_400.0
EARTH_RADIUS_KM = 6371.0


def _seconds(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(SECOND, {start}, {end})")


def seller_delivery_performance(detail_with_delivery: DataFrame) -> DataFrame:
    """Delivered lines, late lines and average days to delivery per seller, with the seller's revenue rank.

    Takes the sales detail with the order's delivery and estimate texts.  A line is delivered when its delivery is a
    time, and late when that is on a later date than the estimate.  Days run from purchase to delivery, over delivered
    lines with a purchase time.  Lines without a seller form one row.  Sellers grow with the data, so they are ranked
    across the cluster.
    """
    lines = detail_with_delivery.select(
        "seller_id", "price", "order_purchase_ts",
        parse_timestamp_ntz("order_delivered_customer_date").alias("delivered"),
        parse_timestamp_ntz("order_estimated_delivery_date").alias("estimated"),
    )
    sellers = lines.groupBy("seller_id").agg(
        revenue_sum().alias("sales_amount"),
        F.count("delivered").alias("delivered_lines"),
        F.count_if(F.to_date("delivered") > F.to_date("estimated")).alias("late_lines"),
        (F.avg(_seconds("order_purchase_ts", "delivered")) / SECONDS_PER_DAY).alias("average_delivery_days"),
    )
    ranked = global_row_number(sellers, rank_order("sales_amount", "seller_id"), "sales_amount_rank")
    return ranked.select("seller_id", "delivered_lines", "late_lines", "average_delivery_days", "sales_amount_rank")


def review_delay_by_category(detail: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per category of the sales detail, and how many days after delivery they were written.

    A review counts once in each category that its order has lines in.  An order is delivered at the earliest delivery
    time among its rows.  A review is timed if both times are known, and early if it came before the delivery.
    Reviews are added up per order before they meet the categories, so all joins are by order.
    """
    deliveries = orders.groupBy("order_id").agg(F.min(parse_timestamp_ntz("order_delivered_customer_date")).alias("delivered"))
    delays = (
        reviews.select("order_id", parse_timestamp_ntz("review_creation_date").alias("created"))
        .join(deliveries, "order_id", "left")
        .select("order_id", _seconds("delivered", "created").alias("delay"))
    )
    per_order = delays.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("delay").alias("timed"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.sum("delay").alias("seconds"),
    )
    held = detail.select("order_id", "category_name_en").distinct()
    sums = held.join(per_order, "order_id", "left").groupBy("category_name_en").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reviews", "timed", "early")), F.sum("seconds").alias("seconds")
    )
    return sums.select(
        "category_name_en",
        F.col("reviews").alias("review_count"),
        F.col("timed").alias("timed_reviews"),
        F.col("early").alias("early_reviews"),
        F.when(F.col("timed") > 0, F.col("seconds") / F.col("timed") / SECONDS_PER_DAY).alias("average_delay_days"),
    )


def postal_places(geolocation: DataFrame) -> DataFrame:
    """The median latitude and the median longitude of the points of each postal prefix, over points with both."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("prefix"),
        parse_double("geolocation_lat").alias("lat"),
        parse_double("geolocation_lng").alias("lng"),
    )
    known = points.where("prefix is not null and lat is not null and lng is not null")
    return known.groupBy("prefix").agg(F.median("lat").alias("lat"), F.median("lng").alias("lng"))


def great_circle_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Distance of two places on a sphere, from columns in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half_chord = (
        F.pow(F.sin((b - a) / 2), 2)
        + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(other_lng) - F.radians(lng)) / 2), 2)
    )
    # Rounding may take it above 1.  An unknown place gives no distance.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, F.lit(1.0)).otherwise(half_chord)))


def category_shipping_distance(
    detail_with_customer: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Lines per category, the mean distance from seller to customer and the mean freight of lines with both places known.

    The places are attached to sellers and customers first, so the lines take one join with each.
    """
    places = postal_places(geolocation)

    def located(people: DataFrame, key: str, prefix: str, lat: str, lng: str) -> DataFrame:
        named = places.select(F.col("prefix").alias(prefix), F.col("lat").alias(lat), F.col("lng").alias(lng))
        return people.select(key, prefix).join(named, prefix).drop(prefix)

    lines = (
        detail_with_customer.select("category_name_en", "seller_id", "customer_id", "freight_value")
        .join(located(sellers, "seller_id", "seller_zip_code_prefix", "from_lat", "from_lng"), "seller_id", "left")
        .join(located(customers, "customer_id", "customer_zip_code_prefix", "to_lat", "to_lng"), "customer_id", "left")
        .withColumn("distance", great_circle_km("from_lat", "from_lng", "to_lat", "to_lng"))
    )
    return lines.groupBy("category_name_en").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("distance").alias("located_lines"),
        F.avg("distance").alias("average_distance_km"),
        F.avg(F.when(F.col("distance").isNotNull(), F.col("freight_value"))).alias("average_freight"),
    )
