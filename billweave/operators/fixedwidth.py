"""Fixed-width parsing driven by a layout.

* ``parse_wide`` cuts every layout field in one projection: no shuffle.
* ``parse_long`` is the debug form, one row per record and field. Instead of a
  cross join with the layout it builds an array of (name, value, type) structs
  per record and explodes it, so each record is read once and the layout never
  leaves the driver-built expression.
* ``pivot_fields`` turns the long form back into columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions import slice_field
from billweave.operators.layout import Field
from billweave.operators.records import BYTE_VIEW, SINGLE_BYTE, with_byte_view


def field_slice(value: Column | str, field: Field) -> Column:
    """The trimmed slice of one field (the frame must carry the byte view)."""
    return slice_field(value, field.start, field.end - field.start + 1, BYTE_VIEW, SINGLE_BYTE)


def wide_columns(fields: list[Field], value: str = "value") -> list[Column]:
    """One trimmed text column per layout definition, in layout order."""
    return [field_slice(value, f).alias(f.column_name) for f in fields]


def parse_wide(records: DataFrame, fields: list[Field], keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """One row per record, one text column per field (blank slices stay ``''``)."""
    keep = keep or []
    return with_byte_view(records, value).select(*keep, *wide_columns(fields, value))


def parse_long(records: DataFrame, fields: list[Field], keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """One row per record and field: ``column_name, parsed_value, attribute``."""
    keep = keep or []
    cells = F.array(
        *[
            F.struct(
                F.lit(f.column_name).alias("column_name"),
                field_slice(value, f).alias("parsed_value"),
                F.lit(f.attribute).alias("attribute"),
            )
            for f in fields
        ]
    )
    return with_byte_view(records, value).select(*keep, F.inline(cells))


def pivot_fields(long: DataFrame, fields: list[Field], id_cols: list[str]) -> DataFrame:
    """Back from the long form to one column per field, in layout order."""
    names = [f.column_name for f in fields]
    pivoted = long.groupBy(*id_cols).pivot("column_name", names).agg(F.max("parsed_value"))
    return pivoted.select(*id_cols, *names)
