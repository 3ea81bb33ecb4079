"""Lookups and membership: resolving keys, semi/anti filters and update-by-lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions import text_key


def lowest_id_per_key(lookup: DataFrame, key: Column, id_col: str = "id", out: str = "matched_id") -> DataFrame:
    """One row per key with the smallest id; the winner when several rows share a key."""
    return lookup.groupBy(key.alias("_lk")).agg(F.min(id_col).alias(out))


def resolve_by_key(df: DataFrame, df_key: Column, lookup: DataFrame, lookup_key: Column, id_col: str = "id", out: str = "matched_id") -> DataFrame:
    """Attach ``out`` from ``lookup`` by key (lowest id wins); unmatched rows keep NULL.

    The lookup is reduced to one row per key before the join, so the join can
    never add rows.
    """
    reduced = lowest_id_per_key(lookup, lookup_key, id_col, out)
    return df.withColumn("_lk", df_key).join(reduced, "_lk", "left").drop("_lk")


def with_parent(df: DataFrame, parent: DataFrame, child_key: str, parent_key: str = "id") -> DataFrame:
    """Semi join: children whose key is present in the parent; NULL keys never match."""
    return df.join(parent.select(F.col(parent_key).alias("_pk")), F.col(child_key) == F.col("_pk"), "left_semi")


def without_parent(df: DataFrame, parent: DataFrame, child_key: str, parent_key: str = "id") -> DataFrame:
    """Children whose key is NULL or absent from the parent."""
    present = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk"))
    return df.join(present, F.col(child_key) == F.col("_pk"), "left_anti")


def not_in(df: DataFrame, df_key: Column, other: DataFrame, other_key: Column) -> DataFrame:
    """Rows whose key does not occur among the other table's non-NULL keys.

    Unlike SQL ``NOT IN``, a NULL among the other keys does not empty the result.
    """
    keys = other.select(other_key.alias("_nk")).where(F.col("_nk").isNotNull())
    return df.withColumn("_dk", df_key).join(keys, F.col("_dk") == F.col("_nk"), "left_anti").drop("_dk")


def update_from(target: DataFrame, source: DataFrame, target_key: str, source_key: str, assignments: dict[str, Column], matched_only: bool = True) -> DataFrame:
    """Set columns on target rows that have a match in ``source``.

    ``source`` must hold at most one row per key (reduce it first). Assignment
    expressions refer to source columns, which are prefixed ``src_``.
    """
    renamed = source.select(*[F.col(c).alias(f"src_{c}") for c in source.columns])
    joined = target.join(renamed, F.col(target_key) == F.col(f"src_{source_key}"), "left")
    matched = F.col(f"src_{source_key}").isNotNull()
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(matched, assignments[c]).otherwise(F.col(c)).alias(c) if matched_only else assignments[c].alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def text_equals(c, value: str) -> Column:
    """Identifier equality ignoring case and trailing spaces."""
    return text_key(c) == F.lit(value.rstrip(" ").upper())
