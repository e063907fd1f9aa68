"""A ten-line made-up marketplace extract covering the cleaning rules, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmix.schemas import RAW_COLUMNS, text_schema

# Made-up order lines: (order_id, order_item_id, product_id, seller_id, price, freight_value).
ITEMS = [
    ("o1", "1", "p1", "s1", "10.00", "1.00"),
    ("o1", "2", "p1", "s1", "10.00", "1.00"),
    ("o2", "1", "p2", "s2", "30.00", None),
    ("o2", "2", "p3", "s2", "20.00", "2.50"),
    ("o3", "1", "p4", "s1", "20.00", "4.00"),
    ("o9", "1", "p6", "s3", "10.00", "0.50"),
    ("o3", "2", "p5", "s1", "7.00", "1.00"),
    ("o3", "3", "p9", "s1", "8.00", "1.00"),
    ("o1", "3", "p3", "s2", "", "1.00"),
    ("o1", "4", "p3", "s2", "abc", "1.00"),
]
# Made-up orders: (order_id, order_status, order_purchase_timestamp).
ORDERS = [
    ("o1", "delivered", "2018-01-01 10:00:00"),
    ("o2", "canceled", "2018-01-02 23:59:59"),
    ("o3", "delivered", "not-a-time"),
]
# Made-up products: (product_id, product_category_name).
PRODUCTS = [("p1", "livros"), ("p2", "livros"), ("p3", "jogos"), ("p4", "moveis"), ("p5", ""), ("p6", "flores")]
# Made-up translations: (product_category_name, product_category_name_english).
TRANSLATION = [("livros", "books"), ("jogos", "games"), ("flores", "")]


def _frame(spark: SparkSession, table: str, given: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    cols = RAW_COLUMNS[table]
    full = [tuple(dict(zip(given, r)).get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, text_schema(table))


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "items": _frame(spark, "ods_order_items",
                        ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"), ITEMS),
        "orders": _frame(spark, "ods_orders", ("order_id", "order_status", "order_purchase_timestamp"), ORDERS),
        "products": _frame(spark, "ods_products", ("product_id", "product_category_name"), PRODUCTS),
        "translation": _frame(spark, "ods_product_category_translation",
                              ("product_category_name", "product_category_name_english"), TRANSLATION),
    }


def raw_frame(spark: SparkSession, table: str, given: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """A raw table with the given columns filled and the others NULL."""
    return _frame(spark, table, given, rows)
