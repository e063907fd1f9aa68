"""Empty tables in the profile and amounts that exact sums can't hold."""

from __future__ import annotations

import pytest

from salesmix.functions.parsing import exact_money, parse_double


def test_amount_too_large_for_exact_sums_is_an_error(spark):
    def exact(*texts):  # made-up prices
        prices = spark.createDataFrame([(t,) for t in texts], "price string").select(parse_double("price").alias("price"))
        return [r[0] and float(r[0]) for r in prices.select(exact_money("price")).collect()]

    assert exact("12.5", None, "junk") == [12.5, None, None]
    with pytest.raises(Exception, match="too large to sum exactly"):
        exact("1e27")
