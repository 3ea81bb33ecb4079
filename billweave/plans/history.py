"""Reading the headers that earlier import runs archived as periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.sources import SCHEMAS, read_table

VALUES = [f.name for f in SCHEMAS["archived_headers"].fields if f.name not in ("id", "archived_at", "bill_number")]


def header_periods(archived: DataFrame) -> DataFrame:
    """One row per bill number and unbroken stretch of runs in which its header stays the same.

    ``valid_from`` is the stretch's first run and ``valid_to`` the run after its last
    (NULL if there is none). A run without the bill ends a stretch. Of several
    headers in one run the lowest id counts. Windows hold one row per run, so no bill is a hot group.
    """
    runs = archived.select("archived_at").distinct()
    in_time = Window.orderBy("archived_at")  # one row per run of the import
    runs = runs.select("archived_at", F.row_number().over(in_time).alias("_run"), F.lead("archived_at").over(in_time).alias("_next"))
    headers = archived.groupBy("bill_number", "archived_at").agg(F.min(F.struct("id", *VALUES)).alias("_h")).select(
        "bill_number", "archived_at", F.struct(*[f"_h.{c}" for c in VALUES]).alias("_values")
    ).join(runs, "archived_at")
    of_bill = Window.partitionBy("bill_number").orderBy("_run")
    goes_on = (F.lag("_run").over(of_bill) == F.col("_run") - 1) & F.lag("_values").over(of_bill).eqNullSafe(F.col("_values"))
    marked = headers.withColumn("_begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    stretches = marked.withColumn("_stretch", F.sum("_begins").over(of_bill)).groupBy("bill_number", "_stretch").agg(
        F.min("archived_at").alias("valid_from"), F.max(F.struct("_run", "_next")).alias("_last"), F.first("_values").alias("_values")
    )
    return stretches.select("bill_number", "valid_from", F.col("_last._next").alias("valid_to"), "_values.*")


def headers_as_of(periods: DataFrame, moments: DataFrame, at: str, bill_number: str = "bill_number") -> DataFrame:
    """``moments`` with the header of its bill as it stood at ``at``; NULLs where the bill had none.

    The two join on the bill number; a bill has at most one period around a moment.
    """
    then = periods.withColumnRenamed("bill_number", "_bill")
    around = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    return moments.join(then, (F.col(bill_number) == F.col("_bill")) & around, "left").drop("_bill")


def bill_header_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bill header with the runs between which it was valid."""
    return header_periods(read_table(spark, data_dir, "archived_headers"))


BILL_HEADER_TIMELINE_SQL = f"""WITH runs AS (
    SELECT archived_at, row_number() OVER (ORDER BY archived_at) AS run, lead(archived_at) OVER (ORDER BY archived_at) AS next
    FROM (SELECT DISTINCT archived_at FROM archived_headers)
), headers AS (
    SELECT h.*, r.run, r.next FROM archived_headers h JOIN runs r USING (archived_at)
    QUALIFY row_number() OVER (PARTITION BY bill_number, archived_at ORDER BY id) = 1
), islands AS (
    SELECT *, run - row_number() OVER (PARTITION BY bill_number, {', '.join(VALUES)} ORDER BY run) AS island FROM headers
)
SELECT bill_number, min(archived_at) AS valid_from, arg_max(struct_pack(n := next), run).n AS valid_to, {', '.join(VALUES)}
FROM islands GROUP BY bill_number, island, {', '.join(VALUES)}"""
