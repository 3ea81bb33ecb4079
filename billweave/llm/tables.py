"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def packed(docs: DataFrame, **added: Column) -> DataFrame:
    """``row``, a struct of all columns of ``docs``, next to the ``added`` columns.

    Whatever the columns of ``docs`` are called, none clashes with those a job
    adds; ``select("row.*")`` gives them back unchanged.
    """
    return docs.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in added.items()])
