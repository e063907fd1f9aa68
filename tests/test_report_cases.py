"""Edge cases of the share report built from small made-up extracts."""

from __future__ import annotations

from salesmix.operators import views
from salesmix.plans.detail import sales_detail
from salesmix.plans.report import category_share_report, category_summary

from golden import raw_frame

ITEM_COLS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


def _report(spark, items, products, translation=()):
    # Made-up extract: lines, products and translations as given; orders absent (lines keep NULL order columns).
    it = raw_frame(spark, "ods_order_items", ITEM_COLS, items)
    pr = raw_frame(spark, "ods_products", ("product_id", "product_category_name"), products)
    tr = raw_frame(spark, "ods_product_category_translation",
                   ("product_category_name", "product_category_name_english"), list(translation))
    orders = raw_frame(spark, "ods_orders", ("order_id",), [])
    return category_share_report(category_summary(sales_detail(it, orders, pr, tr)))


def test_tier_edges_with_ties_split_by_name(spark):
    # 35 categories; revenue ties across ranks 10/11 and 30/31.
    revenue = {f"c{i:02d}": 1000 - i * 10 for i in range(35)}
    revenue["c10"] = revenue["c09"]
    revenue["c30"] = revenue["c29"]
    items = [(f"o{k}", "1", f"p{k}", "s", f"{v}.00", None) for k, v in revenue.items()]
    products = [(f"p{k}", k) for k in revenue]
    rows = {r.category_name_en: (r.sales_amount_rank, r.category_type) for r in _report(spark, items, products).collect()}
    tiers = [t for _, t in rows.values()]
    assert (tiers.count("核心类目"), tiers.count("辅助类目"), tiers.count("弱势类目")) == (10, 20, 5)
    assert rows["c09"] == (10, "核心类目") and rows["c10"] == (11, "辅助类目")
    assert rows["c29"] == (30, "辅助类目") and rows["c30"] == (31, "弱势类目")


def test_zero_revenue_gives_null_revenue_shares(spark):
    items = [("o1", "1", "p1", "s", "0.00", "1.00"), ("o2", "1", "p2", "s", "0", None)]
    report = _report(spark, items, [("p1", "a"), ("p2", "b")]).collect()
    assert all(r.sales_amount == 0.0 and r.sales_amount_ratio is None for r in report)
    assert sorted(r.quantity_ratio for r in report) == [50.0, 50.0]


def test_two_source_categories_with_one_english_name_merge(spark):
    items = [("o1", "1", "p1", "s", "10.00", None), ("o2", "1", "p2", "s", "5.00", None)]
    report = _report(spark, items, [("p1", "cama"), ("p2", "leito")], [("cama", "bed"), ("leito", "bed")]).collect()
    assert [(r.category_name_en, r.sales_quantity, r.sales_amount, r.product_count) for r in report] == [("bed", 2, 15.0, 2)]


def test_top_units_view_is_chosen_by_revenue(spark):
    # Six categories; "cheap" sells the most units but ranks last by revenue.
    items = [(f"o{c}{i}", "1", f"p{c}", "s", "100.00", None) for c in "abcde" for i in range(2)]
    items += [(f"ocheap{i}", "1", "pcheap", "s", "1.00", None) for i in range(50)]
    products = [(f"p{c}", c) for c in "abcde"] + [("pcheap", "cheap")]
    report = _report(spark, items, products)
    top = views.top_n_units(report, 5).collect()
    assert "cheap" not in [r.category_name_en for r in top]
    assert [r.position for r in top] == [1, 2, 3, 4, 5]
    assert [r.sales_amount_rank for r in top] == sorted(r.sales_amount_rank for r in top)


def test_share_trend_does_not_bridge_gap_months(spark):
    from salesmix.plans.report import category_share_trend

    # Made-up monthly shares: "a" sells in January, February and April; "b" only in February.
    monthly = spark.createDataFrame(
        [("2022-01", "a", 100.0), ("2022-02", "a", 60.5), ("2022-02", "b", 39.5), ("2022-04", "a", 100.0),
         (None, "a", 100.0)],
        "order_month string, category_name_en string, sales_amount_ratio double",
    )
    rows = {(r.category_name_en, r.order_month): (r.previous_ratio, r.ratio_change)
            for r in category_share_trend(monthly).collect()}
    assert rows == {
        ("a", "2022-01"): (None, None),
        ("a", "2022-02"): (100.0, -39.5),
        ("b", "2022-02"): (None, None),
        ("a", "2022-04"): (None, None),
    }
