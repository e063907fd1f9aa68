"""Physical plan shape of the flagship: one fact scan, pushed filters, no Python, no gathering of lines."""

from __future__ import annotations

from salesmix.jobs import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan(spark, data_root):
    df = reports.category_share_report(spark, str(data_root / "sf0.01"))
    text = _formatted(df)
    assert text.count("ods_order_items.parquet") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # the product category test reaches the product scan
    assert "PushedFilters: [IsNotNull(product_category_name), Not(EqualTo(product_category_name,))" in text
    # the line scan reads only the columns it uses
    assert "ReadSchema: struct<order_id:string,product_id:string,price:string,freight_value:string>" in text


def test_summary_moves_each_line_once_for_its_order_and_expands_none(spark, data_root):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        text = _plan(reports.category_summary(spark, str(data_root / "sf0.01")))
    finally:
        spark.conf.set(threshold, before)
    assert "Expand" not in text
    # one exchange of the lines and one of the order ids; marking the first line of an order needs none
    assert text.count("Exchange hashpartitioning(order_id") == 2


def _node_ids(text: str, name: str, argument: str | None = None) -> list[int]:
    """Ids of formatted-plan nodes called ``name`` (ids grow from the leaves up)."""
    ids = []
    for block in text.split("\n\n("):
        head, _, body = block.partition(")")
        if head.isdigit() and body.strip().startswith(name) and (argument is None or argument in body):
            ids.append(int(head))
    return ids


def test_lines_are_never_gathered_into_one_task(spark, data_root):
    text = _formatted(reports.category_share_report(spark, str(data_root / "sf0.01")))
    gathers = _node_ids(text, "Exchange", "SinglePartition")
    aggregates = _node_ids(text, "HashAggregate")
    assert aggregates and len(gathers) == 1
    # the one single-task exchange sits above every aggregate: it gathers the per-category summary only
    assert min(gathers) > max(aggregates)


def test_seller_rank_is_not_gathered(spark, data_root):
    text = _formatted(reports.seller_share_report(spark, str(data_root / "sf0.01")))
    blocks = {int(b.partition(")")[0]): b for b in text.split("\n\n(") if b.partition(")")[0].isdigit()}
    for node in _node_ids(text, "Exchange", "SinglePartition"):
        # only the per-partition row counts (one row per partition) are gathered, for the offsets
        assert "Input [2]: [_part" in blocks[node] and "_rows" in blocks[node]


def test_hot_product_join_is_split_when_not_broadcast(spark):
    """With broadcasts off and small skew thresholds, adaptive execution splits the hot product's partition."""
    from pyspark.sql import functions as F

    from salesmix.operators.aggregates import summarize_lines
    from salesmix.plans.detail import sales_detail
    from salesmix.plans.report import category_summary
    from salesmix.schemas import text_schema

    # Made-up lines: one product holds half of all lines.
    n = 40_000
    lines = spark.range(n).select(
        F.concat(F.lit("o"), (F.col("id") % 9000).cast("string")).alias("order_id"),
        F.lit("1").alias("order_item_id"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 500).cast("string")))
        .alias("product_id"),
        F.lit("s1").alias("seller_id"),
        F.lit(None).cast("string").alias("shipping_limit_date"),
        F.lit("10.00").alias("price"),
        F.lit("1.00").alias("freight_value"),
    )
    products = spark.range(500).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"),
        F.concat(F.lit("cat"), (F.col("id") % 7).cast("string")).alias("product_category_name"),
    ).unionByName(spark.createDataFrame([("hot", "cat0")], "product_id string, product_category_name string"))
    products = products.select([F.col(c) if c in products.columns else F.lit(None).cast("string").alias(c)
                                for c in text_schema("ods_products").names])
    orders = spark.range(9000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
        *[F.lit(None).cast("string").alias(c) for c in text_schema("ods_orders").names[1:]],
    )
    translation = spark.createDataFrame([("cat0", "zero")], text_schema("ods_product_category_translation"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        summary = category_summary(sales_detail(lines, orders, products, translation))
        rows = {r.category_name_en: (r.sales_quantity, r.sales_amount) for r in summary.collect()}
        final_plan = summary._jdf.queryExecution().executedPlan().toString()
        weighted = summarize_lines(sales_detail(lines, None, products, translation), orders)
        assert sorted(map(tuple, weighted.collect())) == sorted(map(tuple, summary.collect()))
        assert "skew=true" in weighted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sum(q for q, _ in rows.values()) == n
    assert rows["zero"][0] == n // 2 + sum(1 for i in range(1, n, 2) if (i % 500) % 7 == 0)
    assert "skew=true" in final_plan
