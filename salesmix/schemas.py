"""Column layouts of the raw tables and of the tables the jobs produce.

Raw tables are the marketplace's CSV exports.  Their columns are carried as
text end to end until a job types them, because the exports hold blanks and
junk that a typed read would silently lose.  ``DECLARED_TYPES`` records the
types the exports declare, used where a CSV directory is read by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw tables and their columns, in export order.  The 'lenght' spelling is the
# export's own and is kept.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "ods_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "ods_order_items": (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ),
    "ods_products": (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ),
    "ods_product_category_translation": (
        "product_category_name", "product_category_name_english",
    ),
    "ods_customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ),
    "ods_sellers": (
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
    ),
    "ods_order_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value",
    ),
    "ods_order_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ),
    "ods_geolocation": (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Types the exports declare for their non-text columns.
DECLARED_TYPES: dict[str, dict[str, T.DataType]] = {
    "ods_order_items": {"order_item_id": T.IntegerType(), "price": T.DoubleType(), "freight_value": T.DoubleType()},
    "ods_products": {
        c: T.IntegerType()
        for c in (
            "product_name_lenght", "product_description_lenght", "product_photos_qty",
            "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        )
    },
    "ods_order_payments": {
        "payment_sequential": T.IntegerType(), "payment_installments": T.IntegerType(),
        "payment_value": T.DoubleType(),
    },
    "ods_order_reviews": {"review_score": T.IntegerType()},
    "ods_geolocation": {"geolocation_lat": T.DoubleType(), "geolocation_lng": T.DoubleType()},
}

# Member file of a delivery archive that feeds each raw table.
DATASET_FILES: dict[str, str] = {
    "customers_dataset.csv": "ods_customers",
    "geolocation_dataset.csv": "ods_geolocation",
    "order_items_dataset.csv": "ods_order_items",
    "order_payments_dataset.csv": "ods_order_payments",
    "order_reviews_dataset.csv": "ods_order_reviews",
    "orders_dataset.csv": "ods_orders",
    "products_dataset.csv": "ods_products",
    "sellers_dataset.csv": "ods_sellers",
    "product_category_name_translation.csv": "ods_product_category_translation",
}

# Raw tables whose text holds line breaks, so their CSV files need multi-line parsing.
MULTI_LINE_TABLES: tuple[str, ...] = ("ods_order_reviews",)

REQUIRED_DATASET_FILES: tuple[str, ...] = tuple(sorted(DATASET_FILES))


def text_schema(table: str) -> T.StructType:
    """All-text schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def declared_schema(table: str) -> T.StructType:
    """Schema of a raw table with the types its export declares."""
    types = DECLARED_TYPES.get(table, {})
    return T.StructType(
        [T.StructField(c, types.get(c, T.StringType()), True) for c in RAW_COLUMNS[table]]
    )


DETAIL_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("category_name_pt", T.StringType()),
    T.StructField("category_name_en", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sales_amount", T.DoubleType()),
    T.StructField("sales_amount_with_freight", T.DoubleType()),
    T.StructField("order_date", T.DateType()),
])

DETAIL_COLUMNS: tuple[str, ...] = tuple(f.name for f in DETAIL_SCHEMA.fields)

SUMMARY_MEASURES: tuple[str, ...] = (
    "sales_quantity", "sales_amount", "sales_amount_with_freight", "order_count", "product_count",
)

REPORT_MEASURES: tuple[str, ...] = SUMMARY_MEASURES + (
    "quantity_ratio", "sales_amount_ratio", "sales_amount_rank",
)

# Columns of the exported report file, in file order.
EXPORT_COLUMNS: tuple[str, ...] = ("category_name_en",) + REPORT_MEASURES + ("category_type_code",)

# Columns of the dashboard's table view, in display order.
TABLE_VIEW_COLUMNS: tuple[str, ...] = (
    "sales_amount_rank", "category_name_en", "category_type", "sales_quantity", "quantity_ratio",
    "sales_amount", "sales_amount_ratio", "order_count", "product_count",
)
