"""Typing, filtering and line measures of order lines.

Every operator here is a narrow transformation (no shuffle): a projection or a
filter that Catalyst fuses into one whole-stage-codegen stage and, where it
only reads scan columns, pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmix.functions.parsing import parse_double, parse_int, parse_timestamp_ntz


def has_category(category: Column, keep_blank: bool = False) -> Column:
    """A line's product has a category: not NULL and, by default, not ''."""
    if keep_blank:
        return category.isNotNull()
    return category.isNotNull() & (category != "")


def has_price(price_text: str, keep_unparsable: bool = False) -> Column:
    """A line's price text (a column name) is a number; with ``keep_unparsable`` any non-NULL text passes."""
    if keep_unparsable:
        return F.col(price_text).isNotNull()
    return parse_double(price_text).isNotNull()


def filter_has_category(lines: DataFrame, column: str = "product_category_name") -> DataFrame:
    """Keep lines whose product has a category (neither NULL nor '')."""
    return lines.where(has_category(F.col(column)))


def filter_has_price(items: DataFrame, column: str = "price") -> DataFrame:
    """Keep lines whose price text is a number, typed; zero and negative stay."""
    return items.where(has_price(column)).withColumn(column, parse_double(column))


def cast_measures(items: DataFrame) -> DataFrame:
    """Type the line number, price and freight of raw order lines; bad text is NULL."""
    return items.withColumns({
        "order_item_id": parse_int("order_item_id"),
        "price": parse_double("price"),
        "freight_value": parse_double("freight_value"),
    })


def line_measures(lines: DataFrame, price: str = "price") -> DataFrame:
    """One unit per line and its price as revenue."""
    return lines.withColumns({"quantity": F.lit(1), "sales_amount": F.col(price)})


def amount_with_freight(price: Column, freight: Column) -> Column:
    """Price plus freight, a missing freight counting as 0."""
    return price + F.coalesce(freight, F.lit(0.0))


def parse_purchase_time(orders: DataFrame) -> DataFrame:
    """Orders with their purchase time typed as a zoneless timestamp."""
    return orders.withColumn(
        "order_purchase_ts", parse_timestamp_ntz("order_purchase_timestamp")
    )


def order_date(ts: Column) -> Column:
    """Calendar date of a zoneless purchase time."""
    return F.to_date(ts)
