"""Rounding and percentage arithmetic for the share report.

Money sums are rounded to cents half away from zero.  Percentages are computed
exactly in integer arithmetic on whole units or cents, so a share that lies
exactly on a half hundredth (1 unit of 800 is 0.125 %) always rounds away from
zero, which fixed-scale decimal division cannot promise for large totals.

Ratios are built as one SQL expression over column names, which is much
cheaper to build than the same expression assembled call by call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmix.functions.parsing import quote_identifier

_WIDE_INT = "DECIMAL(38,0)"


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero (Spark decimal ROUND is HALF_UP)."""
    return F.round(F.col(c) if isinstance(c, str) else c, places)


def cents_sql(name: str) -> str:
    """SQL for the whole cents of a money column already rounded to two places."""
    return f"try_cast(try_cast({quote_identifier(name)} AS DECIMAL(38,2)) * 100 AS {_WIDE_INT})"


def to_cents(name: str) -> Column:
    """Whole cents of a money column already rounded to two places."""
    return F.expr(cents_sql(name))


def ratio_sql(num_sql: str, den_sql: str, scale: int = 1) -> str:
    """SQL for scale * num / den, exactly, rounded half away from zero to 2 places.

    ``num`` and ``den`` are whole numbers.  With a = |num| and t = |den|, the
    rounded hundredths are (200*scale*a + t) div (2*t), an exact integer
    division on wide decimals, then signed.  NULL when ``den`` is 0 or either
    side is NULL.
    """
    p = f"try_cast({num_sql} AS {_WIDE_INT})"
    t = f"try_cast({den_sql} AS {_WIDE_INT})"
    h = f"((abs({p}) * {200 * scale} + abs({t})) div (abs({t}) * 2))"
    value = f"(CAST({h} AS DOUBLE) / 100D)"
    return (
        f"CASE WHEN {t} <> 0 THEN "
        f"CASE WHEN (({p} < 0) <> ({t} < 0)) AND {h} <> 0 THEN -{value} ELSE {value} END END"
    )


def rounded_ratio(num: str, den: str, scale: int = 1) -> Column:
    """scale * num / den over two whole-number columns, exact, rounded half away from zero to 2 places."""
    return F.expr(ratio_sql(quote_identifier(num), quote_identifier(den), scale))


def rounded_percent(part: str, total: str) -> Column:
    """100 * part / total over two whole-number columns (units or cents); NULL when the total is 0."""
    return rounded_ratio(part, total, 100)


def rounded_money_percent(part: str, total: str) -> Column:
    """100 * part / total over two money columns rounded to cents, computed on whole cents."""
    return F.expr(ratio_sql(cents_sql(part), cents_sql(total), 100))
