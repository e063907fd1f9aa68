"""Invariants of the reports on the given tables, independent of any statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmix.jobs import reports

from conftest import normalized


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_report_invariants(spark, data_root, table_set):
    tables = str(data_root / table_set)
    detail_rows = reports.sales_detail(spark, tables).count()
    report = reports.category_share_report(spark, tables).collect()
    n = len(report)
    assert sum(r.sales_quantity for r in report) == detail_rows
    assert sorted(r.sales_amount_rank for r in report) == list(range(1, n + 1))
    assert abs(sum(r.quantity_ratio for r in report) - 100) <= 0.005 * n + 1e-9
    assert abs(sum(r.sales_amount_ratio for r in report) - 100) <= 0.005 * n + 1e-9
    ordered = sorted(report, key=lambda r: r.sales_amount_rank)
    for a, b in zip(ordered, ordered[1:]):
        assert (a.sales_amount, b.category_name_en) >= (b.sales_amount, a.category_name_en)
    tiers = {r.sales_amount_rank: r.category_type for r in report}
    assert all(tiers[k] == "核心类目" for k in tiers if k <= 10)
    assert all(tiers[k] == "辅助类目" for k in tiers if 10 < k <= 30)
    assert all(tiers[k] == "弱势类目" for k in tiers if k > 30)


def test_report_does_not_depend_on_partitioning_or_zone(spark, data_root):
    tables = str(data_root / "sf0.01")
    base = normalized(reports.category_share_report(spark, tables).collect())
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        again = normalized(reports.category_share_report(spark, tables).collect())
        monthly_a = normalized(reports.monthly_category_share(spark, tables).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        monthly_b = normalized(reports.monthly_category_share(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert again == base
    assert monthly_a == monthly_b


@pytest.mark.parametrize("job, column, exact", [
    (reports.approx_category_orders, "approx_order_count", reports.category_orders),
    (reports.approx_category_products, "approx_product_count", reports.category_products),
])
@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1"])
def test_approximate_counts_within_five_percent(spark, data_root, job, column, exact, table_set):
    tables = str(data_root / table_set)
    approx = {r.category_name_en: r[column] for r in job(spark, tables).collect()}
    counts = {r[0]: r[1] for r in exact(spark, tables).collect()}
    assert set(approx) == set(counts)
    for key, value in counts.items():
        assert abs(approx[key] - value) <= 0.05 * value, (key, approx[key], value)


def test_direct_report_equals_flagship_when_orders_are_unique(spark, data_root):
    from salesmix.plans.detail import sales_detail
    from salesmix.plans.report import category_share_report, category_summary, direct_share_report
    from salesmix.sources.raw import RawTables

    raw = RawTables(spark, str(data_root / "sf0.01"))
    unique_orders = raw.orders.dropDuplicates(["order_id"])
    flagship = category_share_report(category_summary(sales_detail(raw.items, unique_orders, raw.products, raw.translation)))
    direct = direct_share_report(raw.items, raw.products, raw.translation)
    assert normalized(flagship.collect()) == normalized(direct.collect())


def test_seller_ranks_are_a_permutation(spark, data_root):
    report = reports.seller_share_report(spark, str(data_root / "sf0.1"))
    stats = report.agg(F.count("*").alias("n"), F.min("sales_amount_rank").alias("lo"),
                       F.max("sales_amount_rank").alias("hi"),
                       F.count_distinct("sales_amount_rank").alias("d")).collect()[0]
    assert (stats.lo, stats.hi, stats.d) == (1, stats.n, stats.n)


def test_distributed_row_number_matches_window(spark):
    from pyspark.sql import functions as F

    from salesmix.operators.ranking import global_row_number, local_row_number, rank_order

    # Made-up summary: 3000 keys, revenue with many ties and some NULLs, one NULL key.
    df = spark.range(3000).select(
        F.when(F.col("id") == 7, F.lit(None)).otherwise(F.format_string("k%05d", (F.col("id") * 7919) % 3000))
        .alias("key"),
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise((F.col("id") % 37).cast("double")).alias("amount"),
    )
    order = rank_order("amount", "key")
    want = {(r.key, r.amount): r.n for r in local_row_number(df, order, "n").collect()}
    got = {(r.key, r.amount): r.n for r in global_row_number(df, order, "n", num_partitions=7).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 3001))
