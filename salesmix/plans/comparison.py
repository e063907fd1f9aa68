"""Where reports that are meant to agree don't."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmix.schemas import REPORT_MEASURES


def compare_reports(reports: dict[str, DataFrame], key: str = "category_name_en") -> DataFrame:
    """A row per key and measure for which the share reports don't all hold the same value.

    The value that each report holds is in a column ``<name>_value``; a report without the key holds NULL.
    """
    rows = [
        report.select(key, *(F.col(m).cast("double").alias(m) for m in REPORT_MEASURES))
        .unpivot(key, list(REPORT_MEASURES), "measure", "value").withColumn("report", F.lit(name))
        for name, report in reports.items()
    ]
    values = [F.max(F.when(F.col("report") == name, F.col("value"))).alias(f"{name}_value") for name in reports]
    first, *others = (F.col(f"{name}_value") for name in reports)
    same = reduce(lambda a, b: a & b, (first.eqNullSafe(other) for other in others))
    return reduce(DataFrame.unionByName, rows).groupBy(key, "measure").agg(*values).where(~same)
