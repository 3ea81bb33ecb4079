"""Incremental loading steps: register-once rows, stubs for new parents,
one-off corrections and batch purges. Each returns the rows to add or the
next state of a table; writing is left to the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.operators.lookups import not_in


def register_once(table: DataFrame, row: DataFrame, key: str = "id") -> DataFrame:
    """The row(s) of ``row`` whose key is not yet in ``table`` (``NOT EXISTS``)."""
    return not_in(row, F.col(key), table, F.col(key))


def missing_children(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str, out: str) -> DataFrame:
    """One row per distinct parent key that no child refers to; NULL child keys block nothing."""
    keys = parent.select(F.col(parent_key).alias(out)).where(F.col(out).isNotNull()).distinct()
    return not_in(keys, F.col(out), child, F.col(child_key))


def rescale_units(bill_line: DataFrame, bill: DataFrame, batch_ids: list[int], divisor: int = 100,
                  units: str = "units", type_: str = "decimal(19,4)") -> DataFrame:
    """Next state of ``bill_line``: units divided by ``divisor`` on lines of bills in ``batch_ids``.

    Lines of other bills, and orphans, keep their units. The correction is not
    idempotent; callers record that it ran.
    """
    chosen = bill.where(F.col("batch_id").isin(*batch_ids)).select(F.col("id").alias("_hit")).distinct()
    joined = bill_line.join(chosen, F.col("bill_id") == F.col("_hit"), "left")
    hit = F.col("_hit").isNotNull()
    fixed = F.when(hit, (F.col(units) / F.lit(divisor)).cast(type_)).otherwise(F.col(units))
    return joined.select(*[fixed.alias(c) if c == units else F.col(c) for c in bill_line.columns])


def batch_members(bill: DataFrame, batch_id: int) -> DataFrame:
    """Ids of the bills in one batch."""
    return bill.where(F.col("batch_id") == batch_id).select(F.col("id").alias("_purged")).distinct()


def without_members(table: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``key`` is not a member; NULL keys stay."""
    return table.join(members, F.col(key) == F.col("_purged"), "left_anti")
