"""Tier of a category from its revenue rank, as a display label or a code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels of the report, best tier first: core, support and weak categories.
TIER_LABELS = ("核心类目", "辅助类目", "弱势类目")

# Tier codes of the exported file, in the same order as TIER_LABELS.
TIER_CODES = ("core", "support", "weak")

# Default rank cut-offs: ranks 1-10 are core, 11-30 support, the rest weak.
CORE_MAX_RANK = 10
SUPPORT_MAX_RANK = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tier(rank: Column | str, names: tuple[str, str, str], core_max: int, support_max: int) -> Column:
    r = _col(rank)
    return (
        F.when(r <= core_max, F.lit(names[0]))
        .when(r <= support_max, F.lit(names[1]))
        .when(r.isNotNull(), F.lit(names[2]))
    )


def tier_label(
    rank: Column | str,
    core_max: int = CORE_MAX_RANK,
    support_max: int = SUPPORT_MAX_RANK,
    labels: tuple[str, str, str] = TIER_LABELS,
) -> Column:
    """Report label of the tier a revenue rank falls in."""
    return _tier(rank, labels, core_max, support_max)


def tier_code(
    rank: Column | str,
    core_max: int = CORE_MAX_RANK,
    support_max: int = SUPPORT_MAX_RANK,
    codes: tuple[str, str, str] = TIER_CODES,
) -> Column:
    """Export code ('core', 'support', 'weak') of the tier a revenue rank falls in."""
    return _tier(rank, codes, core_max, support_max)


def decode_tier_code(
    code: Column | str,
    codes: tuple[str, str, str] = TIER_CODES,
    labels: tuple[str, str, str] = TIER_LABELS,
) -> Column:
    """Label of a tier code; unknown codes pass through and NULL stays NULL.

    Matching is exact text equality, so ' core' or 'Core' pass through as they are.
    """
    c = _col(code)
    expr = None
    for k, v in zip(codes, labels):
        expr = (F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v)))
    return expr.otherwise(c)
