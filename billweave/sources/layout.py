"""Record layout source: one row per fixed-width field definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Offsets and lengths arrive as text ('017' is 17); typing happens in the layout operator.
RAW_LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("field_name", T.StringType()),
        T.StructField("length", T.StringType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("usage", T.StringType()),
        T.StructField("start_byte", T.StringType()),
        T.StructField("end_byte", T.StringType()),
    ]
)


def read_layout(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load field definitions with an explicit all-text schema.

    ``fmt='csv'`` reads a layout file with a header line; quoted usage text may
    hold commas.
    """
    reader = spark.read.schema(RAW_LAYOUT_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("quote", '"').option("escape", '"').csv(path)
    return reader.parquet(path)
