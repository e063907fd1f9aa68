"""The small made-up extract: which lines survive and the exact reports in both modes."""

from __future__ import annotations

import datetime as dt

from salesmix.operators import views
from salesmix.operators.aggregates import summarize_lines
from salesmix.plans.detail import QUARANTINE_REASONS, project_detail, quarantine, sales_detail
from salesmix.plans.report import category_share_report, category_summary, direct_share_report, report_from_raw

from golden import golden_tables

CORE = "核心类目"


def _report_rows(df):
    return sorted(
        (r.category_name_en, r.sales_quantity, r.sales_amount, r.sales_amount_with_freight, r.order_count,
         r.product_count, r.quantity_ratio, r.sales_amount_ratio, r.sales_amount_rank, r.category_type)
        for r in df.collect()
    )


def test_detail_keeps_six_lines(spark):
    t = golden_tables(spark)
    detail = sales_detail(t["items"], t["orders"], t["products"], t["translation"])
    rows = {(r.order_id, r.order_item_id): r for r in detail.collect()}
    assert sorted(rows) == [("o1", 1), ("o1", 2), ("o2", 1), ("o2", 2), ("o3", 1), ("o9", 1)]
    assert rows[("o2", 1)].freight_value is None and rows[("o2", 1)].sales_amount_with_freight == 30.0
    assert rows[("o2", 1)].order_status == "canceled"
    assert rows[("o3", 1)].order_purchase_ts is None and rows[("o3", 1)].order_date is None
    assert rows[("o1", 1)].order_purchase_ts == dt.datetime(2018, 1, 1, 10, 0, 0)
    assert rows[("o1", 1)].order_date == dt.date(2018, 1, 1)
    assert rows[("o9", 1)].order_status is None
    assert rows[("o9", 1)].category_name_en == "flores"  # blank translation falls back
    assert rows[("o3", 1)].category_name_en == "moveis"  # missing translation falls back
    assert all(r.quantity == 1 and r.sales_amount == r.price for r in rows.values())


def test_default_report(spark):
    t = golden_tables(spark)
    report = category_share_report(category_summary(sales_detail(t["items"], t["orders"], t["products"], t["translation"])))
    assert _report_rows(report) == sorted([
        ("books", 3, 50.0, 52.0, 2, 2, 50.0, 50.0, 1, CORE),
        ("games", 1, 20.0, 22.5, 1, 1, 16.67, 20.0, 2, CORE),
        ("moveis", 1, 20.0, 24.0, 1, 1, 16.67, 20.0, 3, CORE),
        ("flores", 1, 10.0, 10.5, 1, 1, 16.67, 10.0, 4, CORE),
    ])


def test_keep_blanks_report(spark):
    t = golden_tables(spark)
    report = report_from_raw(t["items"], t["orders"], t["products"], t["translation"], keep_blanks=True)
    assert _report_rows(report) == sorted([
        ("books", 3, 50.0, 52.0, 2, 2, 33.33, 46.73, 1, CORE),
        ("games", 3, 20.0, 22.5, 2, 1, 33.33, 18.69, 2, CORE),
        ("moveis", 1, 20.0, 24.0, 1, 1, 11.11, 18.69, 3, CORE),
        ("", 2, 17.0, 18.5, 2, 2, 22.22, 15.89, 4, CORE),
    ])


def test_headline_figures_and_top_share(spark):
    t = golden_tables(spark)
    report = category_share_report(category_summary(sales_detail(t["items"], t["orders"], t["products"], t["translation"])))
    k = views.headline_kpis(report).collect()[0]
    assert (k.category_count, k.total_units, k.total_revenue, k.product_total) == (4, 6, 100.0, 5)
    text = views.format_kpis(views.headline_kpis(report)).collect()[0]
    assert (text.category_count_text, text.total_units_text, text.total_revenue_text) == ("4", "6", "100.00")
    top = views.top_n_share(report, 5).where("sales_amount_rank <= 2").collect()
    shares = [r.top_share for r in sorted(top, key=lambda r: r.sales_amount_rank)]
    # within the top five (all four categories) books hold half
    assert shares == [50.0, 20.0]


def test_top_two_share_within_top_two(spark):
    t = golden_tables(spark)
    report = category_share_report(category_summary(sales_detail(t["items"], t["orders"], t["products"], t["translation"])))
    two = report.where("sales_amount_rank <= 2")
    rows = sorted(views.top_n_share(two, 5).collect(), key=lambda r: r.sales_amount_rank)
    assert [r.top_share for r in rows] == [71.43, 28.57]


def test_quarantine_accounts_for_every_pairing(spark):
    t = golden_tables(spark)
    q = quarantine(t["items"], t["orders"], t["products"], t["translation"])
    reasons = sorted((r.order_id, r.order_item_id, r.reason) for r in q.collect())
    assert reasons == [
        ("o1", "3", "bad_price"), ("o1", "4", "bad_price"), ("o3", "2", "no_category"), ("o3", "3", "unknown_product"),
    ]
    assert {r for _, _, r in reasons} <= set(QUARANTINE_REASONS)
    pairings = project_detail(t["items"], t["orders"], t["products"], t["translation"]).count()
    detail = sales_detail(t["items"], t["orders"], t["products"], t["translation"]).count()
    assert q.count() + detail == pairings


def test_duplicate_order_row_multiplies_lines_but_not_direct_report(spark):
    t = golden_tables(spark)
    orders = t["orders"].unionByName(t["orders"].where("order_id = 'o1'"))
    detail = sales_detail(t["items"], orders, t["products"], t["translation"])
    assert detail.where("order_id = 'o1'").count() == 4
    direct = direct_share_report(t["items"], t["products"], t["translation"])
    flagship = category_share_report(category_summary(sales_detail(t["items"], t["orders"], t["products"], t["translation"])))
    assert _report_rows(direct) == _report_rows(flagship)


def test_detail_and_quarantine_written_side_by_side(spark, scratch):
    from salesmix.plans.detail import write_detail_and_quarantine

    t = golden_tables(spark)
    write_detail_and_quarantine(t["items"], t["orders"], t["products"], t["translation"],
                                str(scratch / "sales_detail"), str(scratch / "detail_quarantine"))
    detail = spark.read.parquet(str(scratch / "sales_detail"))
    dropped = spark.read.parquet(str(scratch / "detail_quarantine"))
    assert detail.count() == 6 and dropped.count() == 4
    assert sorted(r.reason for r in dropped.collect()) == ["bad_price", "bad_price", "no_category", "unknown_product"]


def test_summary_weighs_lines_of_repeated_orders(spark):
    t = golden_tables(spark)
    orders = t["orders"].unionByName(t["orders"].where("order_id in ('o1', 'o2')")).unionByName(t["orders"].where("order_id = 'o1'"))
    paired = category_summary(sales_detail(t["items"], orders, t["products"], t["translation"]))
    weighted = summarize_lines(sales_detail(t["items"], None, t["products"], t["translation"]), orders)
    assert weighted.dtypes == paired.dtypes
    rows = sorted(map(tuple, weighted.collect()))
    assert rows == sorted(map(tuple, paired.collect()))
    assert sum(row[1] for row in rows) == 2 * 3 + 2 * 2 + 2  # two lines of o1, two of o2 and two others
