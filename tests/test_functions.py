"""Scalar typing, rounding, percentage and tier functions on made-up odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmix.functions.measures import rounded_percent
from salesmix.functions.parsing import parse_double, parse_int, parse_timestamp_ntz
from salesmix.functions.tiers import decode_tier_code, tier_code, tier_label

# Made-up cell texts, odd on purpose, with the number each should parse to.
NUMBER_CASES = [
    ("85.53", 85.53), ("19.995", 19.995), ("1e3", 1000.0), (" 45.00", 45.0), ("45.00 ", 45.0), ("\t7\n", 7.0),
    ("-5.00", -5.0), ("+2.5", 2.5), (".5", 0.5), ("5.", 5.0), ("0.00", 0.0), ("1E-2", 0.01),
    ("abc", None), ("n/a", None), ("12,90", None), ("1.299,00", None), ("NaN", None), ("nan", None),
    ("Infinity", None), ("-Infinity", None), ("inf", None), ("1.5d", None), ("2f", None), ("0x10", None),
    ("", None), ("   ", None), (None, None), ("1e400", None), ("1 000", None), ("--5", None),
]


def test_parse_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r.v for r in df.select(parse_double("t").alias("v")).collect()]
    assert got == [v for _, v in NUMBER_CASES]


# Made-up line-number texts.
INT_CASES = [("1", 1), ("01", 1), (" 2", 2), ("3 ", 3), ("-4", -4), ("+5", 5), ("1.0", None), ("", None),
             (None, None), ("x", None), ("99999999999", None), ("1e2", None)]


def test_parse_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
    got = [r.v for r in df.select(parse_int("t").alias("v")).collect()]
    assert got == [v for _, v in INT_CASES]


# Made-up purchase-time texts.
TS_CASES = [
    ("2021-04-04 13:15:23", dt.datetime(2021, 4, 4, 13, 15, 23)),
    ("2021-04-04T13:15:23", dt.datetime(2021, 4, 4, 13, 15, 23)),
    ("2021-04-04", dt.datetime(2021, 4, 4)),
    (" 2021-04-04 01:02:03 ", dt.datetime(2021, 4, 4, 1, 2, 3)),
    ("not-a-time", None), ("", None), (None, None), ("2021-02-30 00:00:00", None),
    ("2021-04-04 13:15", None), ("2021/04/04", None), ("2021-04-04 13:15:23.5", None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/Sao_Paulo"])
def test_parse_timestamp_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TS_CASES], "t string")
        rows = df.select(parse_timestamp_ntz("t").alias("v"), F.to_date(parse_timestamp_ntz("t")).alias("d")).collect()
        assert [r.v for r in rows] == [v for _, v in TS_CASES]
        assert [r.d for r in rows] == [v.date() if v else None for _, v in TS_CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


PERCENT_CASES = [
    (1, 800, 0.13), (1, 3, 33.33), (2, 3, 66.67), (1, 6, 16.67), (5, 10, 50.0), (0, 10, 0.0),
    (-1, 800, -0.13), (1, -800, -0.13), (-1, -800, 0.13), (1, 0, None), (None, 5, None), (5, None, None),
    (1, 200000, 0.0), (1, 199999, 0.0), (1, 20000, 0.01), (10**17, 10**17, 100.0), (1, 40000, 0.0),
]


def test_rounded_percent_exact_half_away_from_zero(spark):
    df = spark.createDataFrame(PERCENT_CASES, "p long, t long, want double")
    got = [r.v for r in df.select(rounded_percent("p", "t").alias("v")).collect()]
    assert got == [w for _, _, w in PERCENT_CASES]


AVERAGE_CASES = [(9, 2, 4.5), (33, 8, 4.13), (41, 8, 5.13), (10, 3, 3.33), (20, 3, 6.67), (7, 0, None), (-33, 8, -4.13)]


def test_rounded_ratio_averages(spark):
    from salesmix.functions.measures import rounded_ratio

    df = spark.createDataFrame(AVERAGE_CASES, "s long, c long, want double")
    got = [r.v for r in df.select(rounded_ratio("s", "c").alias("v")).collect()]
    assert got == [w for _, _, w in AVERAGE_CASES]


def test_tiers_and_decoding(spark):
    ranks = spark.createDataFrame([(r,) for r in (1, 10, 11, 30, 31, 99, None)], "r int")
    rows = ranks.select(tier_label("r").alias("l"), tier_code("r").alias("c")).collect()
    assert [r.c for r in rows] == ["core", "core", "support", "support", "weak", "weak", None]
    assert [r.l for r in rows] == ["核心类目", "核心类目", "辅助类目", "辅助类目", "弱势类目", "弱势类目", None]
    codes = spark.createDataFrame([(c,) for c in ("core", "support", "weak", "Core", " weak", "other", None)], "c string")
    got = [r.v for r in codes.select(decode_tier_code("c").alias("v")).collect()]
    assert got == ["核心类目", "辅助类目", "弱势类目", "Core", " weak", "other", None]


def test_custom_cutoffs(spark):
    ranks = spark.createDataFrame([(r,) for r in range(1, 8)], "r int")
    got = [r.c for r in ranks.select(tier_code("r", core_max=2, support_max=5).alias("c")).collect()]
    assert got == ["core", "core", "support", "support", "support", "weak", "weak"]


def _half_away(x) -> float:
    """Round a Fraction half away from zero to 2 places, exactly."""
    from fractions import Fraction

    sign = -1 if x < 0 else 1
    hundredths = (abs(x) * 100 + Fraction(1, 2)).__floor__()
    return sign * hundredths / 100 if hundredths else 0.0


def test_rounded_percent_against_exact_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(7)
    pairs = []
    for _ in range(400):
        total = rng.choice([rng.randint(1, 1000), rng.randint(1, 10**6), rng.randint(1, 10**15)])
        part = rng.randint(-total, total) if rng.random() < 0.2 else rng.randint(0, total)
        if rng.random() < 0.1:
            total = -total
        pairs.append((part, total))
    pairs += [(1, 800), (3, 800), (5, 8000), (1, 40000), (-1, 800)]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r.v for r in df.select(rounded_percent("p", "t").alias("v")).collect()]
    want = [_half_away(Fraction(100 * p, t)) for p, t in pairs]
    assert got == want


def test_parse_double_against_python_rule(spark):
    import math
    import random
    import re

    rng = random.Random(11)
    alphabet = list("0123456789+-.eE ,") + ["\t", "x", "NaN", "Infinity", "d"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(600)]
    rule = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def expected(text):
        core = text.strip(" \t\n\x0b\x0c\r")
        if not rule.fullmatch(core):
            return None
        value = float(core)
        return value if math.isfinite(value) else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_double("t").alias("v")).collect()]
    assert got == [expected(t) for t in texts]
