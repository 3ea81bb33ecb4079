"""Stage line-level detail continuously as extract files land.

Delivered files arrive in a landing folder as Parquet with the extract-line
schema (``source_file, line_no, value``). A Structured Streaming query reads
new files oldest first, one or more per micro-batch, and for each batch:

1. keeps records (non-blank lines) and removes repeats inside the batch;
2. drops lines already staged: the anti join reads only the output
   partitions of the files in the batch, so a redelivered file costs a scan
   of its own partition, never of the whole output;
3. appends the staged columns, partitioned by ``source_file``.

Progress lives in the query's checkpoint; because step 2 makes every batch
idempotent, a batch replayed after a restart adds nothing twice. The output
therefore equals staging the whole extract once, keyed by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.operators.records import LINE_KEY, project_records
from billweave.plans.staging import Slicer
from billweave.sources import EXTRACT_LINES_SCHEMA, path_exists

BATCH_BYTES = 1 << 30  # each batch has a fixed cost, so their number follows the size of the files and not how many there are
STREAM_COLUMNS = ["BillID", "BillIDSequenceID", "Charges", "DateofService"]


def staged_columns(slicer: Slicer):
    return [slicer.raw("BillID").alias("BillID"), slicer.raw("BillIDSequenceID").alias("BillIDSequenceID"),
            slicer.raw("Charges").alias("Charges"), slicer.column("DateofService").alias("DateofService")]


def _writer(output: str, slicer: Slicer):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = project_records(batch, staged_columns(slicer), keep_key=True).dropDuplicates(LINE_KEY)
        if path_exists(spark, output):
            files = [r[0] for r in batch.select("source_file").distinct().collect()]
            done = spark.read.parquet(output).where(F.col("source_file").isin(files)).select(*LINE_KEY)
            staged = staged.join(done, LINE_KEY, "left_anti")
        # without it every task writes a file into every folder
        staged = staged.hint("rebalance", "source_file")
        staged.write.mode("append").partitionBy("source_file").parquet(output)

    return write_batch


def start_detail_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        slicer: Slicer | None = None, files_per_batch: int | None = None, available_now: bool = True):
    """Start the streaming query from ``landing`` into ``output``; returns the ``StreamingQuery``.

    A micro-batch takes files up to ``BATCH_BYTES`` together, or ``files_per_batch`` of them.

    With ``available_now`` the query processes what has landed and stops,
    which suits scheduled runs; otherwise it keeps polling.
    """
    slicer = slicer or Slicer()
    stream = (
        spark.readStream.schema(EXTRACT_LINES_SCHEMA)
        .option(*(("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)))
        .option("latestFirst", False)
        .parquet(landing)
    )
    writer = stream.writeStream.foreachBatch(_writer(output, slicer)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_staged_stream(spark: SparkSession, output: str) -> DataFrame:
    """The staged lines written so far: line key first, then the staged columns."""
    found = spark.read.parquet(output).schema
    # a file name such as 00123 is a partition value that Spark would read as a number
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "source_file" else f.dataType) for f in found])
    return spark.read.schema(schema).parquet(output).select("source_file", "line_no", *STREAM_COLUMNS)
