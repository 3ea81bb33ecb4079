"""Imports of many delivered files at once, with the result of one import run per file.

What a run finds depends on the earlier ones only through a few facts: a provider or an account
belongs to the first file that can add it, and ids go on where the previous run stopped. These
follow from all files together, so the number of Spark jobs does not grow with the number of files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import text_key
from billweave.operators.audit import duplicate_keys
from billweave.operators.dedup import distinct_by_key
from billweave.operators.ids import next_id_seed, number_rows
from billweave.plans.audits import reconcile_batch, source_allowed_from_detail
from billweave.plans.bills import (
    ImportConfig,
    StagedRuns,
    bill_rows,
    header_order,
    line_columns,
    not_yet_loaded,
    note_rows,
    source_totals,
)
from billweave.plans.claims import resolve_claims
from billweave.plans.import_run import ADDED, TARGETS, open_import_targets
from billweave.plans.maintenance import backfill_extensions, register_batch
from billweave.plans.providers import PROVIDER_COLUMNS, master_rows, providers_from_records, sync_registry
from billweave.plans.staging import DETAIL_COLUMNS, HEADER_COLUMNS, ExtractSource, stage_records
from billweave.session import new_run_dir
from billweave.sources import SCHEMAS, materialize

TURN = "_turn"


def _per_turn(df: DataFrame, *measures) -> dict:
    """The measures of each turn, a row per file."""
    return {r[0]: r for r in df.groupBy(TURN).agg(*(measures or [F.count(F.lit(1))])).collect()}


class ImportTurns:
    """One import run for each of ``files``, in their order, staged into the tables under ``root``.

    ``runs`` is what the search for late lines needs. ``commit`` publishes all runs together.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str, files: list[str], cfg: ImportConfig | None = None):
        self.spark, self.files, self.cfg = spark, files, cfg or ImportConfig()
        src = ExtractSource(spark, data_dir, use_layout=True)
        self.work = f"{root.rstrip('/')}/_staging/{new_run_dir(spark, 'x').rsplit('-', 1)[1]}"
        turns = F.broadcast(spark.createDataFrame(list(enumerate(files)), f"{TURN} int, run_id string"))
        lines = src.lines.where(F.col("source_file").between(files[0], files[-1]))
        staged = stage_records(lines, src.slicer()).join(turns, F.col("source_file") == F.col("run_id"))
        records = materialize(staged, f"{self.work}/records")
        self.detail = records.select(TURN, "run_id", *DETAIL_COLUMNS)
        header = distinct_by_key(records.select(TURN, *HEADER_COLUMNS), [TURN, *HEADER_COLUMNS])
        self.targets = targets = open_import_targets(spark, data_dir, root, {
            "header_history": header.drop(TURN).schema, "detail_history": self.detail.drop(TURN, "run_id").schema})
        self.added = {name: {} for name in TARGETS}

        self._add_providers(records)
        self.bill_before = targets.read("bill")
        claim = spark.read.schema(SCHEMAS["claim"]).parquet(f"{data_dir.rstrip('/')}/claim.parquet")
        numbered = number_rows(header, order_by=[TURN, *header_order()], id_col="_place", start=0)
        headers = materialize(resolve_claims(numbered, claim, self.cfg.source_code, self.cfg.employer_id), f"{self.work}/header_enriched")
        new_headers = self._add_bills(headers)
        materialize(headers.where("missing_data").select(
            TURN, "ClaimID", "ClaimantFirstName", "ClaimantLastName", "ClaimantDateofInjury").distinct(), f"{self.work}/missing_claims")
        targets.append("header_history", headers.join(turns, TURN))
        targets.append("detail_history", self.detail)
        self.added["detail_history"] = {t: r[1] for t, r in _per_turn(self.detail).items()}

        heads = new_headers.select(TURN, "BillID", "bill_id", "ICD9code1")
        lines_added = line_columns(self.detail.join(heads, [TURN, "BillID"]), keep=[TURN])
        known = sorted(r[0] for r in src.lines.select("source_file").distinct().collect())
        due = [(f, next(i for i, name in enumerate(files) if name >= f)) for f in known if f <= files[-1]]
        landed = spark.createDataFrame(due, f"source_file string, {TURN} int")
        self.runs = StagedRuns(targets, landed, new_headers, materialize(lines_added, f"{self.work}/new_lines"))

    def _add_providers(self, records: DataFrame) -> None:
        targets = self.targets
        providers = distinct_by_key(providers_from_records(records, keep=[TURN]), [TURN, *PROVIDER_COLUMNS])
        registry = materialize(
            sync_registry(providers, targets.read("provider_registry"), targets.read("provider"), turn=TURN), f"{self.work}/registry")
        last = (F.coalesce(TURN, F.lit(-1)) == len(self.files) - 1).cast("int")
        targets.replace("provider_registry", registry.withColumn("is_new", last))
        fresh = registry.where(F.col(TURN).isNotNull())
        targets.append("provider", master_rows(fresh, targets.read("provider")))
        self.added["provider_registry"] = self.added["provider"] = {t: r[1] for t, r in _per_turn(fresh).items()}

    def _add_bills(self, headers: DataFrame) -> DataFrame:
        """Stage the new bills with their stubs and notes; their headers."""
        targets, cfg = self.targets, self.cfg
        loadable = headers.where(F.col("claim_id").isNotNull()).withColumn("bill_id", F.lit(None).cast("long"))
        fresh = not_yet_loaded(loadable, self.bill_before, cfg.account_suffix)
        first = fresh.groupBy(text_key("account_number").alias("_account")).agg(F.min(TURN).alias("_first"))
        fresh = fresh.join(first, (text_key("account_number") == F.col("_account")) & (F.col(TURN) == F.col("_first")), "left_semi")
        fresh = materialize(fresh.drop("bill_id").join(source_totals(self.detail, [TURN, "BillID"]), [TURN, "BillID"]), f"{self.work}/new_headers")

        # every header takes an id, and the next run goes on below the smallest id that was used
        all_headers = _per_turn(headers, F.min("_place"), F.count(F.lit(1)), F.count(F.when(F.col("missing_data"), 1)))
        loaded = _per_turn(fresh, F.max("_place"), F.count(F.lit(1)))
        seed, tops = next_id_seed(self.bill_before), []
        for turn in sorted(loaded):
            top = seed + all_headers[turn][1]
            tops.append((turn, top))
            seed = top - loaded[turn][1] - 1
        tops = F.broadcast(self.spark.createDataFrame(tops, f"{TURN} int, _top long"))
        new_headers = fresh.join(tops, TURN).withColumn("bill_id", F.col("_top") - F.col("_place")).drop("_top")

        self.added["import_batch"] = {0: register_batch(targets, cfg.batch).count()}
        targets.append("bill", bill_rows(new_headers, cfg))
        stubs = backfill_extensions(targets).count()
        targets.append("bill_note", note_rows(new_headers, cfg))
        bills = {t: r[2] for t, r in loaded.items()}
        self.added["bill"] = self.added["bill_note"] = bills
        self.added["bill_ext"] = {**bills, 0: bills.get(0, 0) + stubs - sum(bills.values())}  # the first run also fills old gaps
        self.added["header_history"] = {t: r[2] for t, r in all_headers.items()}
        self.held = {t: r[3] for t, r in all_headers.items()}
        return new_headers

    def _reconcile(self, lines: DataFrame) -> None:
        """Write the three-way check of each run: its file against the bills and lines that it left."""
        keyed = lambda c: F.concat_ws(":", F.col("_run"), F.col(c)).alias(c)
        batch = self.bill_before.where(F.col("batch_id") == self.cfg.batch_id).withColumn("_since", F.lit(0)).unionByName(
            bill_rows(self.runs.new_headers, self.cfg).join(self.runs.new_headers.select(F.col("bill_id").alias("id"), F.col(TURN).alias("_since")), "id"))
        named = self.detail.select(F.col(TURN).alias("_run"), F.col("BillID").alias("control_number")).distinct()
        bills = materialize(batch.join(named, "control_number").where("_since <= _run").select(
            "_run", F.col("id").alias("bill_id"), keyed("id"), keyed("control_number"), "batch_id", "account_number", "total_allowed"),
            f"{self.work}/reconciled_bills")
        old = self.targets.read("bill_line", committed=True).select("bill_id", "final_allowance", F.lit(0).alias("_since"))
        # late lines follow the check of their run
        seen = old.unionByName(lines.select("bill_id", "final_allowance", (F.col(TURN) + F.col("_late").cast("int")).alias("_since")))
        lines_then = seen.join(bills.select("bill_id", "_run"), "bill_id").where("_since <= _run").select(keyed("bill_id"), "final_allowance")
        source = source_allowed_from_detail(self.detail.withColumn("BillID", F.concat_ws(":", TURN, "BillID")))
        report = reconcile_batch(source, bills.drop("bill_id"), lines_then, self.cfg.batch_id)
        number = F.substring_index("bill_number", ":", 1)
        materialize(report.select(number.cast("int").alias(TURN), F.substr("bill_number", F.length(number) + 2).alias("bill_number"),
                                  "source_allowed", "bill_allowed", "line_allowed"), f"{self.work}/reconciliation")

    def commit(self, lines: DataFrame, late_note: str) -> None:
        """Publish the runs with the ``lines`` that they and the searches for late lines added, and note what each file added."""
        self._reconcile(lines)
        materialize(duplicate_keys(self.targets.read("provider"), F.trim("tax_id"), "id").withColumnRenamed("_shown", "tax_id"),
                    f"{self.work}/provider_key_collisions")
        counts = _per_turn(lines, F.count(F.when(~F.col("_late"), 1)), F.count(F.when(F.col("_late"), 1)))
        self.added["bill_line"] = {t: r[1] for t, r in counts.items()}
        for turn, name in enumerate(self.files):
            added = {table: n.get(turn, 0) for table, n in self.added.items()}
            self.targets.note(ADDED + json.dumps(name) + json.dumps({**added, "headers_held": self.held.get(turn, 0)}))
            self.targets.note(f"{late_note}{json.dumps(name)}{counts[turn][2] if turn in counts else 0}")
            self.targets.note(f"import run {name}")
        self.targets.commit()
