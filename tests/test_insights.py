"""Reports on hand-worked rows, which are made up for the tests."""

from __future__ import annotations

import math

import pytest
from salesmix.plans.fulfilment import category_shipping_distance


def test_only_lines_with_both_places_known_have_a_distance(spark):
    detail = spark.createDataFrame(
        [("a", "s1", "c1", 10.0), ("a", "s1", "c2", 30.0), ("a", "s9", "c1", 50.0), ("a", None, "c1", 70.0), ("b", "s2", "c1", 5.0), ("c", "s1", "c3", None)],
        "category_name_en string, seller_id string, customer_id string, freight_value double",
    )
    customers = spark.createDataFrame([("c1", "20"), ("c2", None), ("c3", "10")], "customer_id string, customer_zip_code_prefix string")
    sellers = spark.createDataFrame([("s1", "10"), ("s2", "99")], "seller_id string, seller_zip_code_prefix string")
    points = spark.createDataFrame(
        [("10", "0", "0"), ("10", "0", "0"), ("10", "50", "x"), ("20", "0", "80"), ("20", "0", "100"), ("30", "1", "1")],
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string",
    )
    found = {r[0]: tuple(r)[1:] for r in category_shipping_distance(detail, customers, sellers, points).collect()}
    quarter = 6371 * math.pi / 2  # 90 degrees along the equator
    assert found["a"] == (4, 1, pytest.approx(quarter), 10.0)
    assert found["b"] == (1, 0, None, None)
    assert found["c"] == (1, 1, 0.0, None)
