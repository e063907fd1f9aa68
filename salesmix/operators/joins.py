"""Joins of order lines to their order, product and category translation.

All joins are left equi-joins on exact text, as the exports are matched: a line
with no partner keeps NULLs, and a key repeated on the right multiplies the
line (orders may repeat; nothing is silently de-duplicated).

Join strategy is left to Spark, which checks sizes itself: the optimizer
broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (the category translation, a fixed
dictionary, always is), and adaptive execution re-plans from measured shuffle
sizes, turning a join into a broadcast join only when the measured side is
small, and splitting a skewed partition (a hot product can hold a large share
of all lines) when skew-join handling is on.  No side is broadcast by hint,
since orders and products grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_orders(items: DataFrame, orders: DataFrame, columns: tuple[str, ...] = ("order_status", "order_purchase_timestamp")) -> DataFrame:
    """Attach order columns to each line; lines with no order keep NULLs."""
    right = orders.select("order_id", *columns)
    return items.join(right, on="order_id", how="left")


def join_products(items: DataFrame, products: DataFrame, columns: tuple[str, ...] = ("product_category_name",)) -> DataFrame:
    """Attach product columns to each line; unknown products keep NULLs."""
    right = products.select("product_id", *columns)
    return items.join(right, on="product_id", how="left")


def join_translation(lines: DataFrame, translation: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Attach the English category name through ``product_category_name``.

    A NULL category matches nothing (SQL equality), so it keeps a NULL name.
    Rows only match within the same ``scope`` columns.
    """
    right = translation.select(*scope, "product_category_name", "product_category_name_english")
    return lines.join(right, on=[*scope, "product_category_name"], how="left")


def english_or_source(english: F.Column, source: F.Column, keep_blank_english: bool = False) -> F.Column:
    """English category name, falling back to the source-language name.

    By default an English name of '' counts as missing; with
    ``keep_blank_english`` it is used as it is.
    """
    en = english if keep_blank_english else F.nullif(english, F.lit(""))
    return F.coalesce(en, source)


def product_categories(
    products: DataFrame, translation: DataFrame, keep_blank_english: bool = False, scope: tuple[str, ...] = ()
) -> DataFrame:
    """One row per product row: the ``scope`` columns, product_id, category_name_pt, category_name_en.

    Joining the small translation to products first keeps the fact table to two
    joins (products, then orders) instead of three.
    """
    joined = join_translation(products.select(*scope, "product_id", "product_category_name"), translation, scope)
    return joined.select(
        *scope,
        "product_id",
        F.col("product_category_name").alias("category_name_pt"),
        english_or_source(
            F.col("product_category_name_english"), F.col("product_category_name"), keep_blank_english
        ).alias("category_name_en"),
    )
