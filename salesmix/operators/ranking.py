"""Shares of the total, revenue rank and tier of a per-key summary.

Two ways to rank are offered.  ``local`` uses a window without partitioning,
which moves the summary to one task: right for the category report, whose rows
are bounded by the category dictionary (tens to hundreds of rows).  ``global``
ranks a summary whose row count grows with the data (sellers, products) without
ever gathering it: rows are range-partitioned by the ranking order and
checkpointed, each row takes its position inside its partition, and the
per-partition row counts (one small row per partition) give each partition's
offset.

Grand totals of a gathered summary are a window over it; for a distributed
summary they are one aggregate row over the stored copy that the ranking made,
attached to every row as constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmix.functions.measures import rounded_money_percent, rounded_percent
from salesmix.functions.tiers import tier_code, tier_label
from salesmix.session import ensure_checkpoint_dir


def rank_order(amount: str, key: str) -> list[Column]:
    """Revenue descending with NULL last, then key ascending (code-point order) with NULL last."""
    return [F.col(amount).desc_nulls_last(), F.col(key).asc_nulls_last()]


def local_row_number(df: DataFrame, order: list[Column], name: str, partition_by: list[str] | None = None) -> DataFrame:
    """1..n by ``order`` (within ``partition_by`` groups) using a window."""
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def global_row_number(df: DataFrame, order: list[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """1..n by ``order`` over a large DataFrame, computed across all tasks.

    ``order`` must be a total order (end with a unique key) so positions are
    well defined.  The range-partitioned, sorted rows are checkpointed to the
    session's checkpoint folder, which makes partition contents stable for the
    two reads below and cuts the lineage for recovery.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = staged.withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    # Row position inside its partition: the id's low 33 bits count rows per partition.
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        tagged.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(name, (F.col("_local") + F.col("_offset") + 1).cast("int"))
        .drop("_part", "_mid", "_local", "_offset")
    )


def attach_totals(
    summary: DataFrame, partition_by: list[str] | None = None, gather: bool = True
) -> DataFrame:
    """Put total units and total rounded revenue on every summary row.

    With ``gather`` (a summary small enough for one task, such as one row per
    category) the totals are a window over the whole summary, so the summary is
    computed once and shares the single exchange the rank window needs anyway.
    Without it, ``summary`` is to be a stored one: its totals are computed as one
    aggregate row and put on every row as constants.  ``partition_by``
    computes totals per group with a window partitioned on the group columns
    (a NULL value forms its own group).
    """
    units = F.sum("sales_quantity")
    amount = F.sum(F.col("sales_amount").try_cast("decimal(38,2)"))
    if partition_by or gather:
        w = Window.partitionBy(*(partition_by or []))
        return summary.withColumns({
            "total_quantity": units.over(w).cast("bigint"),
            "total_sales_amount": amount.over(w).cast("double"),
        })
    totals = summary.agg(
        units.cast("bigint").alias("total_quantity"), amount.cast("double").alias("total_sales_amount")
    ).first()
    return summary.withColumns({
        "total_quantity": F.lit(totals["total_quantity"]).cast("bigint"),
        "total_sales_amount": F.lit(totals["total_sales_amount"]).cast("double"),
    })


def add_shares(summary_with_totals: DataFrame) -> DataFrame:
    """quantity_ratio and sales_amount_ratio from attached totals, exact then rounded."""
    return summary_with_totals.withColumns({
        "quantity_ratio": rounded_percent("sales_quantity", "total_quantity"),
        "sales_amount_ratio": rounded_money_percent("sales_amount", "total_sales_amount"),
    })


def share_report(
    summary: DataFrame,
    key: str = "category_name_en",
    tier: str = "label",
    ranking: str = "local",
    partition_by: list[str] | None = None,
    core_max: int = 10,
    support_max: int = 30,
) -> DataFrame:
    """Shares, revenue rank and tier over a per-key summary.

    ``tier`` is 'label' (column category_type), 'code' (category_type_code) or
    None.  ``partition_by`` computes totals, shares and ranks per group (for
    instance per month), which keeps each window's input to one group.
    """
    parts = partition_by or []
    order = rank_order("sales_amount", key)
    tiers = {
        "label": ("category_type", lambda rank: tier_label(rank, core_max, support_max)),
        "code": ("category_type_code", lambda rank: tier_code(rank, core_max, support_max)),
    }
    if ranking == "global" and not parts:
        ranked = global_row_number(summary, order, "sales_amount_rank")
        ranked = add_shares(attach_totals(ranked, gather=False)).drop("total_quantity", "total_sales_amount")
        if tier:
            name, build = tiers[tier]
            ranked = ranked.withColumn(name, build(F.col("sales_amount_rank")))
        return ranked
    # One window pass for the totals, then one projection for shares, rank and tier.
    with_totals = attach_totals(summary, parts)
    rank = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
    columns = list(summary.columns) + [
        rounded_percent("sales_quantity", "total_quantity").alias("quantity_ratio"),
        rounded_money_percent("sales_amount", "total_sales_amount").alias("sales_amount_ratio"),
        rank.alias("sales_amount_rank"),
    ]
    if tier:
        name, build = tiers[tier]
        columns.append(build(rank).alias(name))
    return with_totals.select(*columns)
