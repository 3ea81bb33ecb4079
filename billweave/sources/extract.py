"""Extract sources: delivered fixed-width text, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.sources.delivered_text import RANGE_BYTES, DeliveredText

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed extract lines (``source_file, line_no, value``) with an explicit schema."""
    return spark.read.schema(EXTRACT_LINES_SCHEMA).parquet(path)


def read_text_extract(spark: SparkSession, path: str, encoding: str | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read delivered text files into ``source_file, line_no, value``.

    Only a line feed ends a line; carriage returns belong to the text. File
    names are kept as delivered and say nothing about the content. ``encoding`` names a
    single-byte encoding such as ``ISO-8859-1``; without it files are UTF-8.

    Line numbers count from 1 within each file. Files are read in ranges of
    ``range_bytes``; a first pass only counts the lines of each, so that texts are neither
    shuffled nor written and no file goes through one task. There is one count per
    range, which is small enough to broadcast.
    """
    spark.dataSource.register(DeliveredText)
    source = spark.read.format("delivered_text").option("rangeBytes", str(range_bytes))
    earlier = Window.partitionBy("source_file").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = source.option("count", "true").load(path).select(
        "source_file", "range_start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("_before")
    )
    value = F.col("value").cast("string") if encoding is None else F.decode("value", encoding)
    lines = source.option("count", "false").load(path).join(F.broadcast(ranges), ["source_file", "range_start"])
    return lines.select("source_file", (F.col("_before") + F.col("place") + 1).alias("line_no"), value.alias("value"))
