"""Maintenance of the target tables: batch registration, extension stubs,
the unit correction, batch purges and client tags.

Jobs that change tables work on a ``TableSet`` under a fresh run folder that
starts from the data folder's tables; all changes of a job are committed
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.operators.incremental import batch_members, missing_children, register_once, rescale_units, without_members
from billweave.operators.lookups import update_from
from billweave.session import new_run_dir
from billweave.sources import SCHEMAS, TableSet, read_table

TARGETS = ["import_batch", "bill", "bill_ext", "bill_line", "bill_note"]

IMPORT_BATCH = {
    "id": -25,
    "client_id": 3,
    "employer_id": None,
    "status": 99,
    "document_reference": "History load: BRX_20170401-20250228_bylist",
}
UNIT_FIX_BATCHES = [-9, -10]
UNIT_FIX_DIVISOR = 100


def open_targets(spark: SparkSession, data_dir: str, name: str, root: str | None = None) -> TableSet:
    """Target tables for a job: ``root`` if given, else a fresh run folder seeded from ``data_dir``."""
    return TableSet.open_from(spark, root or new_run_dir(spark, name), data_dir, TARGETS)


def batch_row(spark: SparkSession, batch: dict) -> DataFrame:
    return spark.createDataFrame([tuple(batch[f.name] for f in SCHEMAS["import_batch"].fields)], SCHEMAS["import_batch"])


def register_batch(targets: TableSet, batch: dict) -> DataFrame:
    """Stage the batch row unless its id exists; returns the rows added (zero or one)."""
    new = register_once(targets.read("import_batch"), batch_row(targets.spark, batch))
    if new.limit(1).count():
        return targets.spark.read.schema(SCHEMAS["import_batch"]).parquet(targets.append("import_batch", new))
    return new.limit(0)


def register_import_batch(spark: SparkSession, data_dir: str, batch: dict | None = None, root: str | None = None) -> DataFrame:
    """Add this import's batch row unless a batch with its id exists; returns the next batch table."""
    targets = open_targets(spark, data_dir, "register_batch", root)
    register_batch(targets, batch or IMPORT_BATCH)
    targets.commit("register import batch")
    return targets.read("import_batch")


REGISTER_IMPORT_BATCH_SQL = """SELECT * FROM import_batch
UNION ALL
SELECT -25, 3, NULL, 99, 'History load: BRX_20170401-20250228_bylist' WHERE NOT EXISTS (SELECT 1 FROM import_batch WHERE id = -25)"""


def backfill_extensions(targets: TableSet) -> DataFrame:
    """Stage a stub for every bill, in any batch, without one; returns the stubs."""
    stubs = missing_children(targets.read("bill"), targets.read("bill_ext"), "id", "bill_id", "bill_id")
    written = targets.append("bill_ext", stubs)
    return targets.spark.read.schema(SCHEMAS["bill_ext"]).parquet(written)


def backfill_bill_extensions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add an extension stub for every bill that has none, and return the stubs added."""
    targets = open_targets(spark, data_dir, "backfill", root)
    stubs = backfill_extensions(targets)
    targets.commit("backfill extension stubs")
    return stubs


BACKFILL_BILL_EXTENSIONS_SQL = """SELECT DISTINCT id AS bill_id FROM bill
WHERE id NOT IN (SELECT bill_id FROM bill_ext WHERE bill_id IS NOT NULL)"""


UNIT_FIX_NOTE = "unit correction: batch {batch}"


def correct_units(targets: TableSet, batch_ids=None, divisor: int = UNIT_FIX_DIVISOR) -> DataFrame:
    """Stage the corrected line table; fails if any of the batches was corrected before."""
    batch_ids = list(batch_ids or UNIT_FIX_BATCHES)
    markers = [UNIT_FIX_NOTE.format(batch=b) for b in sorted(set(batch_ids))]
    if done := set(markers) & set(targets.notes()):
        raise RuntimeError(f"{', '.join(sorted(done))} has already run on these tables")
    fixed = rescale_units(targets.read("bill_line"), targets.read("bill"), batch_ids, divisor)
    targets.replace("bill_line", fixed)
    for marker in markers:
        targets.note(marker)
    return targets.read("bill_line")


def correct_batch_units(spark: SparkSession, data_dir: str, batch_ids=None, divisor: int = UNIT_FIX_DIVISOR,
                        root: str | None = None) -> DataFrame:
    """One-off correction of units on lines of the chosen batches; returns each line's new units."""
    targets = open_targets(spark, data_dir, "unit_fix", root)
    lines = correct_units(targets, batch_ids, divisor)
    targets.commit()
    return lines.select("id", "bill_id", "units")


CORRECT_BATCH_UNITS_SQL = """SELECT l.id, l.bill_id,
       CASE WHEN l.bill_id IN (SELECT id FROM bill WHERE batch_id IN (-9, -10)) THEN CAST(l.units / 100 AS DECIMAL(19,4)) ELSE l.units END AS units
FROM bill_line l"""


PURGE_BATCH = -7


def purge_batch(targets: TableSet, batch_id: int) -> DataFrame:
    """Stage the removal of a batch: its bills, their stubs, lines and notes, and the batch row."""
    spark = targets.spark
    members = batch_members(targets.read("bill"), batch_id)
    removed = {}
    for name, key in (("bill", "id"), ("bill_ext", "bill_id"), ("bill_line", "bill_id"), ("bill_note", "bill_id")):
        current = targets.read(name)
        removed[name] = current.join(members, F.col(key) == F.col("_purged"), "left_semi").count()
        targets.replace(name, without_members(current, key, members))
    batches = targets.read("import_batch")
    removed["import_batch"] = batches.where(F.col("id") == batch_id).count()
    targets.replace("import_batch", batches.where(~F.col("id").eqNullSafe(F.lit(batch_id))))
    return spark.createDataFrame(list(removed.items()), "target string, rows bigint")


def purge_import_batch(spark: SparkSession, data_dir: str, batch_id: int = PURGE_BATCH, root: str | None = None) -> DataFrame:
    """Remove one import batch completely; the five table changes become visible together."""
    targets = open_targets(spark, data_dir, "purge", root)
    report = purge_batch(targets, batch_id)
    targets.commit(f"purge batch {batch_id}")
    return report


PURGE_IMPORT_BATCH_SQL = """WITH p AS (SELECT id FROM bill WHERE batch_id = -7)
SELECT 'bill' AS target, count(*) AS rows FROM bill WHERE id IN (SELECT id FROM p)
UNION ALL SELECT 'bill_ext', count(*) FROM bill_ext WHERE bill_id IN (SELECT id FROM p)
UNION ALL SELECT 'bill_line', count(*) FROM bill_line WHERE bill_id IN (SELECT id FROM p)
UNION ALL SELECT 'bill_note', count(*) FROM bill_note WHERE bill_id IN (SELECT id FROM p)
UNION ALL SELECT 'import_batch', count(*) FROM import_batch WHERE id = -7"""


def tag_client_bills(spark: SparkSession, data_dir: str, client_id: int = 15, tag: str = "FLAGGED") -> DataFrame:
    """Tag each bill whose claim belongs to ``client_id``; others get NULL."""
    bill = read_table(spark, data_dir, "bill").select("id", "claim_id")
    claims = read_table(spark, data_dir, "claim").where(F.col("client_id") == client_id).select("id").distinct()
    tagged = update_from(
        bill.withColumn("comment", F.lit(None).cast(T.StringType())), claims, "claim_id", "id", {"comment": F.lit(tag)}
    )
    return tagged.select("id", "comment")


TAG_CLIENT_BILLS_SQL = """SELECT b.id, CASE WHEN b.claim_id IN (SELECT id FROM claim WHERE client_id = 15) THEN 'FLAGGED' END AS comment
FROM bill b"""
