"""Typed record layouts and the unique column names they yield.

A layout row defines one field: name, length, type code, usage and 1-based
inclusive start and end offsets, all as text. Column names drop spaces, ``-``
and ``/`` from the field name. Definitions whose names agree once those three
characters are read as ``_`` are numbered by start offset, ties in file order,
and the second and later get their number appended.

The layout is a control table of a few dozen rows; ``layout_fields`` collects
it to build one projection over the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """One parsed layout definition."""

    column_name: str
    field_name: str
    start: int
    end: int
    length: int
    attribute: str
    position: int


def _offset(c: str):
    return F.trim(F.col(c)).try_cast("int")


def typed_layout(layout: DataFrame) -> DataFrame:
    """Layout rows with integer offsets, the unique ``column_name`` and ``width_ok``."""
    ordered = layout.withColumn("_file_order", F.monotonically_increasing_id())
    typed = ordered.select(
        "field_name",
        _offset("length").alias("length"),
        "attribute",
        "usage",
        _offset("start_byte").alias("start_byte"),
        _offset("end_byte").alias("end_byte"),
        "_file_order",
        F.translate("field_name", " -/", "___").alias("_norm"),
        F.translate("field_name", " -/", "").alias("_bare"),
    )
    w = Window.partitionBy("_norm").orderBy("start_byte", "_file_order")
    numbered = typed.withColumn("_n", F.row_number().over(w))
    return numbered.select(
        "field_name",
        F.when(F.col("_n") == 1, F.col("_bare"))
        .otherwise(F.concat(F.col("_bare"), F.col("_n").cast("string")))
        .alias("column_name"),
        "length",
        "attribute",
        "usage",
        "start_byte",
        "end_byte",
        (F.col("length") == F.col("end_byte") - F.col("start_byte") + 1).alias("width_ok"),
        "_file_order",
    )


def field_names(layout: DataFrame) -> DataFrame:
    """Unique column names with their 1-based position by start offset, then name."""
    typed = typed_layout(layout)
    w = Window.orderBy("start_byte", "column_name")
    return typed.select(
        F.row_number().over(w).cast("int").alias("position"),
        "column_name",
        "start_byte",
        "end_byte",
    )


def validate_widths(typed: DataFrame) -> None:
    """Fail when a definition's length disagrees with its offsets."""
    bad = typed.where(~F.coalesce(F.col("width_ok"), F.lit(False))).select("column_name").limit(5).collect()
    if bad:
        names = ", ".join(r[0] for r in bad)
        raise ValueError(f"layout fields whose length does not match their offsets: {names}")


def layout_fields(layout: DataFrame) -> list[Field]:
    """Collect the typed layout in file order for building projections."""
    typed = typed_layout(layout)
    rows = typed.orderBy("_file_order").collect()
    fields = []
    for i, r in enumerate(rows):
        if r["start_byte"] is None or r["end_byte"] is None:
            raise ValueError(f"layout field {r['field_name']!r} has no readable offsets")
        fields.append(
            Field(
                column_name=r["column_name"],
                field_name=r["field_name"],
                start=int(r["start_byte"]),
                end=int(r["end_byte"]),
                length=int(r["length"]) if r["length"] is not None else int(r["end_byte"]) - int(r["start_byte"]) + 1,
                attribute=r["attribute"],
                position=i + 1,
            )
        )
    return fields


def fields_by_name(fields: list[Field]) -> dict[str, Field]:
    return {f.column_name: f for f in fields}
