"""Exact medians per group without gathering a group into one task.

Values are first counted per (group, value) with a map-side combine, so a
value repeated across a third of all rows becomes one weighted row. The
distinct values are then ranked within their group by the distributed
numbering operator, each standing for as many positions as its count; the
median is the mean of the values at the one or two middle positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.operators.ids import number_rows


def group_medians(df: DataFrame, group_col: str, value_col: str, out: str) -> DataFrame:
    """``group_col, out, n``: the exact median of ``value_col`` per group (NULL values ignored)."""
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = number_rows(counted, order_by=[value_col], id_col="_first", group_by=[group_col], weight="_c")
    sizes = ranked.groupBy(group_col).agg(F.sum("_c").alias("n"))
    with_n = ranked.join(sizes, group_col)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    last = F.col("_first") + F.col("_c") - 1

    def holds(pos):
        return (F.col("_first") <= pos) & (pos <= last)

    middle = with_n.where(holds(lo) | holds(hi)).select(
        group_col,
        "n",
        F.when(holds(lo), F.col(value_col)).alias("_lo"),
        F.when(holds(hi), F.col(value_col)).alias("_hi"),
    )
    return middle.groupBy(group_col).agg(
        ((F.max("_lo") + F.max("_hi")) / 2).alias(out), F.first("n").cast("long").alias("n")
    )


def group_lower_medians(df: DataFrame, group_cols: list[str], value_col: str, out: str) -> DataFrame:
    """``group_cols, out``: the smallest value that at least half of the group's values do not exceed.

    NULL values are ignored. Unlike ``group_medians`` the result is always a value that occurs.
    """
    counted = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = number_rows(counted, order_by=[value_col], id_col="_first", group_by=group_cols, weight="_c")
    sizes = ranked.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    reached = (F.col("_first") + F.col("_c") - 1) * 2 >= F.col("_n")
    return ranked.join(sizes, group_cols).where(reached).groupBy(*group_cols).agg(F.min(value_col).alias(out))
