"""The whole bill import, from extract lines to reconciled target tables.

Steps, in order: stage detail and headers, sync the provider registry,
publish new providers, assign bill ids, resolve claims, register the batch,
load bills, backfill extension stubs, load lines and notes for the bills just
added, reconcile the batch, and archive this run's staging as history.

The record text is parsed once: every detail and header column of every
record is written as one staging table, and detail, headers, providers and
source totals all derive from it.

Every target lives in one ``TableSet``: all writes go to fresh paths and one
commit publishes them together, so a run that stops midway changes nothing
and simply runs again. A run id that was already committed is not applied a
second time. Staging is written once per run, so ids and every later step
see the same rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.operators.audit import any_pair_differs, duplicate_keys
from billweave.operators.ids import number_rows
from billweave.plans.audits import reconcile_batch, source_allowed, source_allowed_from_detail
from billweave.plans.bills import (
    ImportConfig,
    assign_ids,
    bill_rows,
    line_rows,
    new_bill_headers,
    note_rows,
    source_totals,
)
from billweave.plans.claims import resolve_claims
from billweave.plans.maintenance import backfill_extensions, register_batch
from billweave.plans.providers import distinct_providers, master_rows, providers_from_records, sync_registry
from billweave.plans.staging import (
    ExtractSource,
    detail_from_records,
    header_from_records,
    stage_detail,
    stage_header,
    stage_records,
)
from billweave.session import new_run_dir
from billweave.sources import SCHEMAS, TableSet, materialize

INPUT_TABLES = ["provider_registry", "provider", "import_batch", "bill", "bill_ext", "bill_line", "bill_note"]
HISTORY_TABLES = ["header_history", "detail_history"]
TARGETS = INPUT_TABLES + HISTORY_TABLES


def _history_schema(staged: T.StructType) -> T.StructType:
    return T.StructType(list(staged.fields) + [T.StructField("run_id", T.StringType())])


@dataclass
class ImportResult:
    """Rows added per target and the two reports of a run."""

    rows_added: DataFrame
    missing_claims: DataFrame
    reconciliation: DataFrame
    version: int
    key_collisions: DataFrame | None = None


def archive(targets: TableSet, name: str, staged: DataFrame, run_id: str) -> int:
    """Stage ``staged`` as the history partition of ``run_id``; a run id already present is refused."""
    partition = f"run_id={quote(run_id, safe='')}"
    if targets.has_partition(name, partition):
        raise ValueError(f"{name} already holds run {run_id!r}")
    return _rows(targets, targets.append(name, staged.withColumn("run_id", F.lit(run_id)), partition=partition))


def _rows(targets: TableSet, path: str | None) -> int:
    """Rows written to one staged path (read from the Parquet footers)."""
    return 0 if path is None else targets.spark.read.parquet(path).count()


def open_import_targets(spark: SparkSession, data_dir: str, root: str, staged_schemas: dict) -> TableSet:
    schemas = {n: _history_schema(s) for n, s in staged_schemas.items()}
    ts = TableSet(spark, root, schemas)
    if ts.version == 0:
        ts = TableSet.open_from(spark, root, data_dir, INPUT_TABLES, schemas)
    return ts


ADDED = "rows added by "


def rows_added_by(notes: list[str], run_id: str) -> dict | None:
    """Rows added per target, and headers held, as the run ``run_id`` noted them; None if it was not committed."""
    start = ADDED + json.dumps(run_id)
    return next((json.loads(n[len(start):]) for n in notes if n.startswith(start)), None)


def run_import(spark: SparkSession, data_dir: str, root: str, cfg: ImportConfig | None = None, lines: DataFrame | None = None) -> ImportResult:
    """Run the import of ``data_dir``'s extract, or of those ``lines`` of it, into the target tables under ``root``."""
    cfg = cfg or ImportConfig()
    if f"import run {cfg.run_id}" in TableSet(spark, root).notes():
        raise ValueError(f"import run {cfg.run_id!r} is already committed under {root}")
    src = ExtractSource(spark, data_dir, use_layout=True)
    slicer = src.slicer()
    work = f"{root.rstrip('/')}/_staging/{quote(cfg.run_id, safe='')}-{new_run_dir(spark, 'x').rsplit('-', 1)[1]}"

    records = materialize(stage_records(src.lines if lines is None else lines, slicer), f"{work}/records")
    detail = detail_from_records(records)
    header = materialize(header_from_records(records), f"{work}/header")
    targets = open_import_targets(spark, data_dir, root, {"header_history": header.schema, "detail_history": detail.schema})
    added = {}

    # providers
    registry = sync_registry(
        distinct_providers(providers_from_records(records)), targets.read("provider_registry"), targets.read("provider")
    )
    targets.replace("provider_registry", registry)
    new_registry = targets.read("provider_registry").where(F.col("is_new") == 1)
    added["provider_registry"] = new_registry.count()
    added["provider"] = _rows(targets, targets.append("provider", master_rows(new_registry, targets.read("provider"))))

    # bills
    bill = targets.read("bill")
    ided = materialize(assign_ids(header, bill), f"{work}/header_ids")
    headers = materialize(
        resolve_claims(ided, spark.read.schema(SCHEMAS["claim"]).parquet(f"{data_dir.rstrip('/')}/claim.parquet"),
                       cfg.source_code, cfg.employer_id),
        f"{work}/header_enriched",
    )
    added["import_batch"] = register_batch(targets, cfg.batch).count()
    new_headers = materialize(new_bill_headers(headers, bill, source_totals(detail), cfg), f"{work}/new_headers")
    if not cfg.allow_repeated_bills:
        repeated = duplicate_keys(new_headers, F.col("BillID"), "bill_id").limit(5).collect()
        if repeated:
            raise ValueError(f"{len(repeated)}+ bill numbers have conflicting headers; set allow_repeated_bills to load them")
    added["bill"] = _rows(targets, targets.append("bill", bill_rows(new_headers, cfg)))
    added["bill_ext"] = backfill_extensions(targets).count()
    added["bill_line"] = _rows(targets, targets.append("bill_line", line_rows(new_headers, detail, targets.read("bill_line"))))
    added["bill_note"] = _rows(targets, targets.append("bill_note", note_rows(new_headers, cfg)))

    # reports and history
    reconciliation = reconcile_batch(
        source_allowed_from_detail(detail), targets.read("bill"), targets.read("bill_line"), cfg.batch_id, sort=True
    )
    reconciliation = materialize(reconciliation, f"{work}/reconciliation")
    missing = materialize(
        headers.where(F.col("missing_data"))
        .select("ClaimID", "ClaimantFirstName", "ClaimantLastName", "ClaimantDateofInjury").distinct(),
        f"{work}/missing_claims",
    )
    added["header_history"] = archive(targets, "header_history", header, cfg.run_id)
    added["detail_history"] = archive(targets, "detail_history", detail, cfg.run_id)

    collisions = materialize(
        duplicate_keys(targets.read("provider"), F.trim("tax_id"), "id").withColumnRenamed("_shown", "tax_id"),
        f"{work}/provider_key_collisions",
    )
    held = headers.where("missing_data").count()
    targets.note(ADDED + json.dumps(cfg.run_id) + json.dumps({**added, "headers_held": held}))
    version = targets.commit(f"import run {cfg.run_id}")
    report = spark.createDataFrame([(n, int(added[n])) for n in TARGETS], "target string, rows_added bigint")
    return ImportResult(report, missing, reconciliation, version, collisions)


def run_bill_import(spark: SparkSession, data_dir: str, cfg: ImportConfig | None = None, root: str | None = None) -> DataFrame:
    """Run the whole import into a fresh target folder seeded from ``data_dir``; rows added per target."""
    return run_import(spark, data_dir, root or new_run_dir(spark, "import"), cfg).rows_added


def first_bill_import(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Import into target tables that do not exist yet: they are created empty first; rows added per target.

    Tables that ``root`` already holds are kept, so a later start adds history only.
    """
    root = root or new_run_dir(spark, "first-import")
    targets = TableSet(spark, root)
    run_id = f"r{targets.version + 1}"
    targets.create_missing(INPUT_TABLES)
    targets.commit()
    return run_import(spark, data_dir, root, ImportConfig(run_id=run_id)).rows_added


def reconcile_import_run(spark: SparkSession, data_dir: str, cfg: ImportConfig | None = None, root: str | None = None) -> DataFrame:
    """One report of a run: rows added per target, then the bills of its batch whose allowed totals disagree.

    The extract, the bill and its lines each give a total; lines count for all
    bills of the batch with the same account and control number. ``position``
    numbers the report's rows: targets first, then bills by account number and id.
    """
    cfg, root = cfg or ImportConfig(), root or new_run_dir(spark, "import")
    added = [(r.target, r.rows_added) for r in run_import(spark, data_dir, root, cfg).rows_added.collect()]
    targets, src = TableSet(spark, root), ExtractSource(spark, data_dir)
    bills = targets.read("bill").where(F.col("batch_id") == cfg.batch_id).select(
        F.col("id").alias("bill_id"), "account_number", "control_number", F.col("total_allowed").alias("bill_allowed")
    )
    per_account = targets.read("bill_line").select("bill_id", "final_allowance").join(bills, "bill_id").groupBy(
        F.col("account_number").alias("_account"), F.col("control_number").alias("_control")
    ).agg(F.sum("final_allowance").cast("decimal(19,4)").alias("line_allowed"))
    checked = bills.join(source_allowed(src.lines, src.slicer()), F.col("control_number") == F.col("bill_number")).join(
        per_account, F.col("account_number").eqNullSafe(F.col("_account")) & (F.col("control_number") == F.col("_control")), "left"
    ).where(any_pair_differs(F.col("source_allowed"), F.col("bill_allowed"), F.col("line_allowed")))
    shown = ["bill_id", "bill_number", "source_allowed", "bill_allowed", "line_allowed"]
    disagreeing = number_rows(
        checked.select("account_number", *shown), order_by=["account_number", "bill_id"], id_col="position", start=len(added) + 1
    ).drop("account_number")
    counts = spark.createDataFrame([(i + 1, *a) for i, a in enumerate(added)], "position long, target string, rows_added long")
    report = counts.unionByName(disagreeing, allowMissingColumns=True).select("position", "target", "rows_added", *shown)
    return report.orderBy("position")


def rerun_bill_import_idempotent(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the import twice on the same input; the second run may only add a history snapshot."""
    root = root or new_run_dir(spark, "import")
    run_import(spark, data_dir, root, ImportConfig(run_id="r1"))
    second = run_import(spark, data_dir, root, ImportConfig(run_id="r2"))
    ts = TableSet(spark, root)
    still_new = ts.read("provider_registry").where(F.col("is_new") != 0).count()
    if still_new:
        raise AssertionError(f"{still_new} registry rows are still new after the second run")
    return second.rows_added


def archive_staging_snapshot(spark: SparkSession, data_dir: str, run_id: str = "r1", root: str | None = None) -> DataFrame:
    """Keep this run's staged headers and detail as a history snapshot under ``run_id``."""
    src = ExtractSource(spark, data_dir, use_layout=True)
    root = root or new_run_dir(spark, "history")
    header = stage_header(src.lines, src.slicer())
    detail = stage_detail(src.lines, src.slicer())
    schemas = {"header_history": _history_schema(header.schema), "detail_history": _history_schema(detail.schema)}
    ts = TableSet(spark, root, schemas)
    counts = [
        ("header_history", run_id, archive(ts, "header_history", header, run_id)),
        ("detail_history", run_id, archive(ts, "detail_history", detail, run_id)),
    ]
    ts.commit(f"archive {run_id}")
    return spark.createDataFrame(counts, "target string, run_id string, rows_written bigint")


def _counts_sql():
    from billweave.plans.bills import _NEW_CTE
    from billweave.plans.plain_sql import header_ctes
    from billweave.plans.providers import PROVIDER_PARTS_CTE, UNSEEN_CTE

    base = f"WITH {_NEW_CTE}, {PROVIDER_PARTS_CTE}, {UNSEEN_CTE}"
    rows = """SELECT 'provider_registry' AS target, (SELECT count(*) FROM unseen) AS rows_added
UNION ALL SELECT 'provider', (SELECT count(*) FROM unseen)
UNION ALL SELECT 'import_batch', CASE WHEN EXISTS (SELECT 1 FROM import_batch WHERE id = -25) THEN 0 ELSE 1 END
UNION ALL SELECT 'bill', (SELECT count(*) FROM new_headers)
UNION ALL SELECT 'bill_ext', (SELECT count(*) FROM new_headers)
    + (SELECT count(DISTINCT id) FROM bill WHERE id NOT IN (SELECT bill_id FROM bill_ext WHERE bill_id IS NOT NULL))
UNION ALL SELECT 'bill_line', (SELECT count(*) FROM new_headers i JOIN records r ON trim(substr(r.value, 360, 22), ' ') = i.BillID)
UNION ALL SELECT 'bill_note', (SELECT count(*) FROM new_headers)
UNION ALL SELECT 'header_history', (SELECT count(*) FROM headers)
UNION ALL SELECT 'detail_history', (SELECT count(*) FROM records)"""
    archive = f"""WITH {header_ctes()}
SELECT 'header_history' AS target, 'r1' AS run_id, count(*) AS rows_written FROM headers
UNION ALL SELECT 'detail_history', 'r1', count(*) FROM records"""
    return f"{base}\n{rows}", archive


RUN_BILL_IMPORT_SQL, ARCHIVE_STAGING_SNAPSHOT_SQL = _counts_sql()


def _rerun_sql():
    from billweave.plans.plain_sql import header_ctes

    zero = "\nUNION ALL ".join(
        f"SELECT '{t}' AS target, CAST(0 AS BIGINT) AS rows_added" if i == 0 else f"SELECT '{t}', 0"
        for i, t in enumerate(INPUT_TABLES)
    )
    return f"""WITH {header_ctes()}
{zero}
UNION ALL SELECT 'header_history', (SELECT count(*) FROM headers)
UNION ALL SELECT 'detail_history', (SELECT count(*) FROM records)"""


RERUN_BILL_IMPORT_IDEMPOTENT_SQL = _rerun_sql()
