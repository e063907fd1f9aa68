"""Whether the raw tables fit together: references that point nowhere and keys that nothing points to."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Table, column, and the table whose key the column holds.
REFERENCES = (
    ("ods_order_items", "order_id", "ods_orders"),
    ("ods_order_payments", "order_id", "ods_orders"),
    ("ods_order_reviews", "order_id", "ods_orders"),
    ("ods_order_items", "product_id", "ods_products"),
    ("ods_order_items", "seller_id", "ods_sellers"),
    ("ods_orders", "customer_id", "ods_customers"),
    ("ods_products", "product_category_name", "ods_product_category_translation"),
    ("ods_customers", "customer_zip_code_prefix", "ods_geolocation"),
    ("ods_sellers", "seller_zip_code_prefix", "ods_geolocation"),
)


def broken_references(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """For each reference, its rows, those with NULL, those whose value is no key, and keys that are not referred to.

    A table's key is its first column.  Each table is read once and gives, for every reference it takes part in, the
    value it holds; all are counted by reference and value in one aggregation, so there is no join, and a very frequent
    value is added up before it moves.
    """
    uses = defaultdict(list)
    for number, (table, column, target) in enumerate(REFERENCES):
        uses[table].append((number, column, 1))
        uses[target].append((number, tables[target].columns[0], 0))
    held = [
        tables[table].select(F.explode(F.array(*(
            F.struct(F.lit(number).alias("number"), F.col(column).alias("value"), F.lit(refers).cast("long").alias("refers"))
            for number, column, refers in own
        ))).alias("use")).select("use.*", (1 - F.col("use.refers")).alias("key"))
        for table, own in uses.items()
    ]
    names = spark.createDataFrame(list(enumerate(REFERENCES)), "number int, reference struct<from_table: string, from_column: string, to_table: string>")
    every = names.select("number", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("refers"), F.lit(0).cast("long").alias("key"))
    values = reduce(DataFrame.unionByName, held, every).groupBy("number", "value").agg(F.sum("refers").alias("refers"), F.max("key").alias("key"))
    known, broken = F.col("value").isNotNull(), F.col("value").isNotNull() & (F.col("key") == 0)
    counts = values.groupBy("number").agg(
        F.sum("refers").alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("refers"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(broken, F.col("refers"))), F.lit(0)).alias("broken_rows"),
        F.count_if(broken).alias("broken_keys"),
        F.count_if(known & (F.col("refers") == 0)).alias("unused_keys"),
    )
    return counts.join(names, "number").select("reference.*", "row_count", "null_rows", "broken_rows", "broken_keys", "unused_keys")
