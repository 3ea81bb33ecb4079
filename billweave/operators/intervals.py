"""Overlapping date ranges by equality joins on time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_DAYS = 32


def overlapping_pairs(ranges: DataFrame, group: str, start: str, end: str, id_col: str, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Pairs of rows of one ``group`` where each range begins before the other ends: structs ``a`` and ``b``.

    Every pair is found once, with the earlier beginning in ``a`` (ties by
    ``id_col``, which must differ between rows). A range is listed in each bucket
    of days that it covers and looked up by the bucket of its beginning, so rows
    that lie far apart never meet, however many a group has. Ranges that end
    before they begin overlap nothing.
    """
    rows = ranges.where(F.col(start) <= F.col(end)).select(F.col(group).alias("_group"), F.struct("*").alias("row"))
    bucket = lambda day: F.floor(F.unix_date(day) / bucket_days)
    covered = rows.select("_group", F.col("row").alias("a"), F.explode(F.sequence(
        bucket(F.col(f"row.{start}")), bucket(F.col(f"row.{end}")))).alias("_bucket"))
    begun = rows.select("_group", F.col("row").alias("b"), bucket(F.col(f"row.{start}")).alias("_bucket"))
    a_start, a_end, b_start, b_end = F.col(f"a.{start}"), F.col(f"a.{end}"), F.col(f"b.{start}"), F.col(f"b.{end}")
    first = (a_start < b_start) | ((a_start == b_start) & (F.col(f"a.{id_col}") < F.col(f"b.{id_col}")))
    return covered.join(begun, ["_group", "_bucket"]).where(first & (b_start < a_end) & (a_start < b_end)).select("a", "b")
