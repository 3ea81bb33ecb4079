"""Landing extract lines as records.

A *line* is one ``(source_file, line_no)``; a file landed twice repeats whole
rows, which count once. A *record* is a line whose value is not NULL and not
empty after removing trailing spaces (a tab or a carriage return is content).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.operators.ids import number_rows
from billweave.operators.lineage import cut_lineage

LINE_KEY = ["source_file", "line_no"]
BYTE_VIEW, SINGLE_BYTE = "_value_bytes", "_value_ascii"


def is_record(value="value") -> Column:
    """True for a non-blank line: not NULL and something other than spaces."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & (F.length(F.rtrim(v)) > 0)


def with_byte_view(df: DataFrame, value: str = "value") -> DataFrame:
    """Add a fixed-width byte form of the record and its ASCII flag, once per record.

    ASCII records keep their UTF-8 bytes (one byte per character); others are
    re-encoded as UTF-32 (four bytes per character). Either way a slice is a
    constant-time byte cut instead of a scan of the record per slice. The two
    columns are added in their own projection so that the optimizer does not
    inline the conversion into every slice.
    """
    v = F.col(value)
    ascii_flag = F.octet_length(v) == F.length(v)
    return df.select("*", ascii_flag.alias(SINGLE_BYTE)).select(
        "*",
        F.when(F.col(SINGLE_BYTE), v.cast("binary")).otherwise(F.encode(v, "UTF-32")).alias(BYTE_VIEW),
    )


def drop_blank_records(lines: DataFrame) -> DataFrame:
    """Keep records only: NULL, empty and all-space lines are dropped."""
    return lines.where(is_record())


def one_row_per_line(lines: DataFrame) -> DataFrame:
    """``lines`` with one row per line: of copies that differ, the one with the smallest value.

    Which files hold a line twice is found from the line keys alone. Only the text of those
    files is shuffled; all other rows pass as they are.
    """
    repeated = lines.groupBy(*LINE_KEY).count().where("count > 1").select(F.col("source_file").alias("_file")).distinct()
    repeated = cut_lineage(repeated, "repeated-files")
    if repeated.isEmpty():
        return lines
    in_repeated = F.col("source_file").eqNullSafe(F.col("_file"))
    once = lines.join(F.broadcast(repeated), in_repeated, "left_anti")
    again = lines.join(F.broadcast(repeated), in_repeated, "left_semi").groupBy(*LINE_KEY).agg(F.min("value").alias("value"))
    return once.select(*LINE_KEY, "value").unionByName(again)


def slice_records(lines: DataFrame, columns: list[Column]) -> DataFrame:
    """Records projected to ``columns``, copies of lines included.

    For jobs that only ask which values occur: without the line key, repeats
    combine before any shuffle.
    """
    return with_byte_view(lines.where(is_record())).select(*columns)


def project_records(lines: DataFrame, columns: list[Column], keep_key: bool = True) -> DataFrame:
    """Records projected to ``columns``, one row per line.

    The projection runs before the de-duplication so that only the projected
    slices, not the full record text, cross the shuffle. Copies of a line are
    whole-row repeats, so an exact ``distinct`` over the line key and the
    projection removes them; it runs as a hash aggregation with a map-side
    combine, which also absorbs a file that was landed twice.
    """
    projected = with_byte_view(lines.where(is_record())).select(*LINE_KEY, *columns).distinct()
    return projected if keep_key else projected.drop(*LINE_KEY)


def land_records(lines: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Number records 1..N without gaps by ``source_file, line_no, value`` (binary order).

    Values are copied unchanged, trailing spaces, tabs and carriage returns included.
    """
    numbered = number_rows(drop_blank_records(lines), order_by=[*LINE_KEY, "value"], id_col=id_col, distinct_on=LINE_KEY)
    return numbered.select(id_col, "source_file", "line_no", "value")


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: distinct lines, records among them and dropped blank lines."""
    per_line = lines.select(*LINE_KEY, is_record().alias("_is_record")).dropDuplicates(LINE_KEY)
    return per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_is_record"), 1)).alias("records"),
        F.count(F.when(~F.col("_is_record"), 1)).alias("dropped"),
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Per file, lines landed more than once, the extra rows and copies that disagree.

    Copies are compared through two independent 64- and 32-bit hashes of the
    value, kept as minimum and maximum per line, so the aggregation carries a
    few fixed-width numbers per line instead of the record text. Copies that
    differ show different hashes except with probability about 2^-96; a NULL
    next to a value is told apart by counting NULLs.
    """
    v = F.col("value")
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(v).alias("_filled"),
        F.min(F.xxhash64(v)).alias("_x0"), F.max(F.xxhash64(v)).alias("_x1"),
        F.min(F.hash(v)).alias("_h0"), F.max(F.hash(v)).alias("_h1"),
    )
    differs = (
        ((F.col("_filled") > 0) & (F.col("_filled") < F.col("_rows")))
        | (F.col("_x0") != F.col("_x1"))
        | (F.col("_h0") != F.col("_h1"))
    )
    repeated = per_line.where(F.col("_rows") > 1)
    return repeated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("repeated_lines"),
        F.sum(F.col("_rows") - 1).cast("long").alias("extra_rows"),
        F.count(F.when(differs, 1)).alias("conflicting_lines"),
    )


def record_text_key(value="value") -> Column:
    """Record text with trailing spaces and a final carriage return ignored.

    Only records that end in a carriage return pay for the cut; no regular
    expression runs over the record.
    """
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v)
    return F.when(trimmed.endswith("\r"), F.rtrim(F.left(trimmed, F.length(trimmed) - 1))).otherwise(trimmed)
