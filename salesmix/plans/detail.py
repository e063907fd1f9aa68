"""The cleaned order-line sales detail.

Each raw order line is paired with every matching order, product and category
translation (left joins on exact text), typed, and kept when its product has a
category and its price is a number.  The plan joins the small translation to
products first, then the fact table to products, then to orders, so the fact
table takes two joins; the survival filter is written on scan columns, which
lets Catalyst push the price test into the line scan and turn the product join
into an inner join with the category test pushed into the product scan.

``keep_blanks`` reproduces the warehouse-SQL reading of the exports, where a
blank category, a blank English name and unparsable price text are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmix.functions.parsing import parse_double, parse_int, parse_timestamp_ntz
from salesmix.operators.cleaning import amount_with_freight, has_category, has_price, order_date
from salesmix.operators.joins import product_categories


def pair_lines(
    items: DataFrame,
    orders: DataFrame | None,
    products: DataFrame | None,
    translation: DataFrame | None,
    keep_blanks: bool = False,
    categories: DataFrame | None = None,
    order_columns: tuple[str, ...] = (),
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Every order line with each of its matches, before any line is dropped.

    Keeps the raw ``price_text`` and a ``product_found`` flag so callers can
    filter, project or explain drops.  With ``orders=None`` lines are not paired
    with orders at all and the order columns are NULL.  ``categories`` is an
    already built product dimension (product_id, category_name_pt,
    category_name_en) used instead of products and translation.
    ``order_columns`` are further order columns carried along as text.
    ``scope`` names columns of all four tables, such as a delivery, within which rows match.
    """
    lines = items.select(
        *scope,
        "order_id",
        F.col("order_item_id").alias("order_item_text"),
        "product_id",
        "seller_id",
        F.col("price").alias("price_text"),
        F.col("freight_value").alias("freight_text"),
    )
    if categories is None:
        categories = product_categories(products, translation, keep_blank_english=keep_blanks, scope=scope)
    dim = categories.withColumn("product_found", F.lit(True))
    paired = lines.join(dim, on=[*scope, "product_id"], how="left")
    if orders is not None:
        paired = paired.join(
            orders.select(
                *scope, "order_id", "order_status", F.col("order_purchase_timestamp").alias("purchase_text"), *order_columns
            ),
            on=[*scope, "order_id"],
            how="left",
        )
    else:
        paired = paired.withColumns({
            c: F.lit(None).cast("string") for c in ("order_status", "purchase_text", *order_columns)
        })
    return paired.withColumn("product_found", F.coalesce(F.col("product_found"), F.lit(False)))


def survives(keep_blanks: bool = False) -> F.Column:
    """The detail's survival rule over a pairing of ``pair_lines``."""
    return has_category(F.col("category_name_pt"), keep_blank=keep_blanks) & has_price(
        "price_text", keep_unparsable=keep_blanks
    )


def _typed(extra: tuple[str, ...] = (), measures: bool = True) -> list:
    """Detail columns of a pairing: the ten typed ones, then (with ``measures``)
    quantity, revenue, revenue with freight and order date, then ``extra``.

    Built as one projection; the price, freight and time expressions each
    appear once per use and Catalyst evaluates repeated ones once.
    """
    price = parse_double("price_text")
    freight = parse_double("freight_text")
    purchase = parse_timestamp_ntz("purchase_text")
    cols = [
        "order_id",
        parse_int("order_item_text").alias("order_item_id"),
        "product_id",
        "seller_id",
        "category_name_pt",
        "category_name_en",
        "order_status",
        purchase.alias("order_purchase_ts"),
        price.alias("price"),
        freight.alias("freight_value"),
    ]
    if measures:
        cols += [
            F.lit(1).alias("quantity"),
            price.alias("sales_amount"),
            amount_with_freight(price, freight).alias("sales_amount_with_freight"),
            order_date(purchase).alias("order_date"),
        ]
    return cols + list(extra)


def typed_columns(paired: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ten typed detail columns of each pairing (no line measures), then ``extra`` as they are."""
    return paired.select(*_typed(extra, measures=False))


def with_line_measures(paired: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 14 detail columns of each pairing, then ``extra`` as they are."""
    return paired.select(*_typed(extra))


def sales_detail(
    items: DataFrame,
    orders: DataFrame | None,
    products: DataFrame | None,
    translation: DataFrame | None,
    keep_blanks: bool = False,
    categories: DataFrame | None = None,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """The 14-column cleaned sales detail, one row per surviving pairing, then the ``scope`` columns of ``pair_lines``."""
    paired = pair_lines(items, orders, products, translation, keep_blanks=keep_blanks, categories=categories, scope=scope)
    return with_line_measures(paired.where(survives(keep_blanks)), scope)


def sales_detail_with_orders(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    order_columns: tuple[str, ...],
) -> DataFrame:
    """The sales detail with further order columns (as text) after its 14 columns."""
    paired = pair_lines(items, orders, products, translation, order_columns=order_columns)
    return with_line_measures(paired.where(survives()), order_columns)


def project_detail(items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """The ten typed detail columns of every pairing, before the survival filter."""
    return typed_columns(pair_lines(items, orders, products, translation))


QUARANTINE_REASONS = ("unknown_product", "no_category", "bad_price")


def quarantine(items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """The pairings the detail drops, each with the first reason that applies.

    Reasons in order: 'unknown_product' (no product row matches), 'no_category'
    (the category is NULL or ''), 'bad_price' (price text NULL or not a number).
    Together with the detail, every pairing is accounted for exactly once.
    """
    return quarantine_of(pair_lines(items, orders, products, translation))


def quarantine_of(paired: DataFrame) -> DataFrame:
    """The dropped pairings of a ``pair_lines`` result, with their reasons."""
    reason = (
        F.when(~F.col("product_found"), F.lit("unknown_product"))
        .when(~has_category(F.col("category_name_pt")), F.lit("no_category"))
        .when(~has_price("price_text"), F.lit("bad_price"))
    )
    return (
        paired.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "order_id",
            F.col("order_item_text").alias("order_item_id"),
            "product_id",
            F.col("price_text"),
            "reason",
        )
    )


def write_detail_and_quarantine(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    detail_path: str,
    quarantine_path: str,
) -> None:
    """Write the detail and, next to it, the lines it drops.

    Each has a plan of its own: the detail's filters reach its scans, and the few dropped lines are found before they
    are paired with orders, so the joined lines are never kept.
    """
    sales_detail(items, orders, products, translation).write.mode("overwrite").parquet(detail_path)
    quarantine(items, orders, products, translation).write.mode("overwrite").parquet(quarantine_path)
