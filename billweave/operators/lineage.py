"""Cutting lineage with tables written to the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from billweave.session import checkpoint_dir


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Later actions read the written Parquet instead of recomputing the plan, so
    values fixed by one computation (sampled range bounds, row positions,
    generated ids) stay the same for every consumer, also after an executor is
    lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
