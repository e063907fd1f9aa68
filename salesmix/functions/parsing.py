"""Typing of raw text columns.

The raw exports carry every column as text, so numbers and times arrive with
blanks, junk and stray white space.  These helpers turn such text into typed
values with built-in expressions only: each is a pattern check followed by a
``try_cast``, so a bad cell becomes NULL and never fails a task, whatever the
session's ANSI setting, and everything stays inside whole-stage codegen.

Each helper takes a column name and returns one SQL expression, which is much
cheaper to build than the same expression assembled call by call.  Patterns
hold no backslashes (white space is a class of the characters themselves, the
point is ``[.]``), so they read the same under any string-literal setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Decimal text: optional sign, digits with an optional '.' point (or a bare
# fraction), optional exponent.  Comma decimals, NaN, infinities, hex and the
# Java 'd'/'f' suffixes that a plain cast would accept are all rejected.
DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Integer text: optional sign and digits only ('01' is 1, '1.0' is not).
INTEGER_TEXT = "^[+-]?[0-9]+$"

# Purchase time: 'YYYY-MM-DD HH:MM:SS', the same with 'T', or the date alone.
TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Exact money arithmetic: wide enough for any plausible sum of line amounts,
# with more fractional digits than any price text carries in practice.
MONEY_DECIMAL = "decimal(38,12)"


def quote_identifier(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _stripped_sql(name: str) -> str:
    return f"btrim(CAST({quote_identifier(name)} AS STRING), '{WHITE_SPACE}')"


def strip_space(name: str) -> Column:
    """The text with leading and trailing white space of any kind removed."""
    return F.expr(_stripped_sql(name))


def is_number_text(name: str) -> Column:
    """True where the text is a decimal number; NULL text gives NULL."""
    return F.expr(f"{_stripped_sql(name)} RLIKE '{DECIMAL_TEXT}'")


def parse_double(name: str) -> Column:
    """Decimal text to double; anything else (or an overflow to infinity) is NULL."""
    t = _stripped_sql(name)
    value = f"try_cast({t} AS DOUBLE)"
    return F.expr(
        f"CASE WHEN {t} RLIKE '{DECIMAL_TEXT}' AND abs({value}) <> CAST('Infinity' AS DOUBLE) THEN {value} END"
    )


def parse_int(name: str) -> Column:
    """Integer text to int; other text or an out-of-range value is NULL."""
    t = _stripped_sql(name)
    return F.expr(f"CASE WHEN {t} RLIKE '{INTEGER_TEXT}' THEN try_cast({t} AS INT) END")


def parse_timestamp_ntz(name: str) -> Column:
    """Zoneless wall-clock time of a purchase-time text, else NULL.

    The result is ``timestamp_ntz``, so neither parsing nor the derived date
    depends on the session time zone.  Impossible dates (Feb 30) give NULL.
    """
    t = _stripped_sql(name)
    return F.expr(
        f"try_cast(CASE WHEN {t} RLIKE '{TIMESTAMP_TEXT}' THEN "
        f"CASE WHEN length({t}) = 10 THEN concat({t}, ' 00:00:00') ELSE replace({t}, 'T', ' ') END "
        f"END AS TIMESTAMP_NTZ)"
    )


def exact_money(c: Column | str, kind: str = MONEY_DECIMAL) -> Column:
    """A double money value as an exact decimal of the given type.

    Spark converts a double to decimal through its shortest decimal text, so a
    price parsed from '19.995' becomes exactly 19.995.  Summing these decimals
    gives results that do not depend on row order or partitioning, unlike
    double sums.  A value too large for that is an error, so it can't vanish from a sum.
    """
    col = F.col(c) if isinstance(c, str) else c
    exact = col.try_cast(kind)
    too_large = F.raise_error(F.concat(F.lit("amount too large to sum exactly: "), col.cast("string")))
    return F.when(col.isNotNull() & exact.isNull(), too_large).otherwise(exact)
