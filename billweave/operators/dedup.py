"""De-duplication under a comparison key, keeping a deterministic survivor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.functions import text_key


def distinct_by_key(df: DataFrame, columns: list[str], key: dict[str, Column] | None = None, count_as: str | None = None) -> DataFrame:
    """One row per distinct key over ``columns``; the smallest original row survives.

    Text columns compare by ``text_key`` (case-insensitive, trailing spaces
    ignored) unless ``key`` gives another expression; other types compare as
    they are. NULLs are equal to each other. The survivor is the smallest row
    by code point, columns in the given order, NULL first. Exact repeats are
    removed first by a hash aggregation with a map-side combine (a hot key is
    combined before the shuffle); only the remaining distinct spellings go
    through the case-blind grouping.
    """
    key = key or {}
    types = {f.name: f.dataType for f in df.schema.fields}
    keys = []
    for i, c in enumerate(columns):
        if c in key:
            k = key[c]
        elif isinstance(types[c], T.StringType):
            k = text_key(c)
        else:
            k = F.col(c)
        keys.append(k.alias(f"_dk{i}"))
    # the survivor struct carries the exact pre-aggregation's row count as a last
    # field (it never decides: exact rows are distinct). Referencing it keeps the
    # hash pre-aggregation in the plan, which a bare distinct under a
    # duplicate-insensitive min would not survive, so the sort-based survivor
    # pick runs over the distinct spellings only
    survivor = F.min(F.struct(*[F.col(c) for c in columns], F.col("_dk_rows"))).alias("_row")
    exact = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_dk_rows"))
    out = exact.groupBy(*keys).agg(survivor, F.sum("_dk_rows").alias("_dk_total"))
    cols = [F.col(f"_row.{c}").alias(c) for c in columns]
    if count_as:
        cols.append(F.col("_dk_total").cast("long").alias(count_as))
    return out.select(*cols)
