"""Loading bills, lines and notes from the staged extract.

A staged header becomes a new bill when its claim resolved, its id and
account are not yet in the bill table, and its bill number has source totals.
Ids descend from one below the smallest bill id, assigned in a reproducible
order (bill number, then the other header columns) by the distributed
numbering operator. Lines and notes are built only for the bills just added.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import (
    compose_text,
    default_if_null,
    fit_width,
    load_timestamp,
    pre_discount_allowed,
    text_key,
    to_amount,
    to_integer,
)
from billweave.operators.ids import next_id_after, next_id_seed, number_rows, sort_key
from billweave.operators.lineage import cut_lineage
from billweave.operators.lookups import not_in
from billweave.plans.claims import EMPLOYER_ID, SOURCE_CODE, resolve_claims
from billweave.plans.maintenance import IMPORT_BATCH, open_targets
from billweave.plans.plain_sql import header_ctes, totals_cte
from billweave.plans.staging import (
    DETAIL_COLUMNS,
    HEADER_COLUMNS,
    ExtractSource,
    detail_from_records,
    header_from_records,
    stage_detail,
    stage_header,
    stage_records,
)
from billweave.session import new_run_dir
from billweave.sources import SCHEMAS, TableSet, read_table

MONEY = "decimal(19,4)"


@dataclass
class ImportConfig:
    """Site parameters of one import."""

    source_code: str = SOURCE_CODE
    employer_id: int = EMPLOYER_ID
    batch: dict = field(default_factory=lambda: dict(IMPORT_BATCH))
    account_suffix: str = "-01"
    inserted_by: str = "imp_svc"
    note_author: str = "imp_svc"
    load_time: str | None = "2025-03-03 06:00:00"
    provider_id: int = -1
    run_id: str = "r1"
    allow_repeated_bills: bool = True

    @property
    def batch_id(self) -> int:
        return int(self.batch["id"])


@dataclass
class StagedRuns:
    """Imports of several files, staged together. ``_turn`` counts them from 0."""

    targets: TableSet
    landed: DataFrame  # source_file and the first _turn whose late lines may come from it
    new_headers: DataFrame  # headers of the bills added, with bill_id and _turn
    lines: DataFrame  # lines of these bills, without ids


def header_order() -> list:
    """Bill number first, then the remaining header columns, ascending with NULLs first."""
    rest = [c for c in HEADER_COLUMNS if c != "BillID"]
    return sort_key(["BillID"] + rest)


def assign_ids(headers: DataFrame, bill: DataFrame, id_col: str = "bill_id") -> DataFrame:
    """Every header gets a new bill id, descending without gaps from the seed."""
    return number_rows(headers, order_by=header_order(), id_col=id_col, start=next_id_seed(bill), step=-1)


def not_yet_loaded(headers: DataFrame, bill: DataFrame, suffix: str = "-01") -> DataFrame:
    """Headers whose id is not a bill id and whose account is not a bill account."""
    fresh = not_in(headers, F.col("bill_id"), bill, F.col("id"))
    account = F.concat(F.col("BillID"), F.lit(suffix))
    return not_in(fresh.withColumn("account_number", account), text_key("account_number"), bill, text_key("account_number"))


def source_totals(detail: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per bill number (or the columns ``by``): summed charges and allowed of its detail rows."""
    return detail.groupBy(*(by or ["BillID"])).agg(
        F.sum(to_amount("Charges")).cast(MONEY).alias("total_charges"),
        F.sum(to_amount("RecommendedAllowance")).cast(MONEY).alias("total_allowed"),
    )


def new_bill_headers(headers: DataFrame, bill: DataFrame, totals: DataFrame, cfg: ImportConfig) -> DataFrame:
    """Headers that load as new bills, with their totals."""
    loadable = headers.where(F.col("claim_id").isNotNull())
    fresh = not_yet_loaded(loadable, bill, cfg.account_suffix)
    return fresh.join(totals, "BillID", "inner")


def bill_rows(new_headers: DataFrame, cfg: ImportConfig) -> DataFrame:
    """The 29 bill columns for each new bill header."""
    last, first = F.col("ProviderLastName"), F.col("ProviderFirstName")
    source_name = compose_text(last, F.lit(" "), first)
    address = F.rtrim(compose_text(F.col("ProviderAddress1"), F.lit(" "), default_if_null("ProviderAddress2", "")))
    tax = fit_width("ProviderTaxID", 9)
    none = F.lit(None)
    return new_headers.select(
        F.col("bill_id").alias("id"),
        F.lit(cfg.batch_id).cast("int").alias("batch_id"),
        F.concat(F.col("BillID"), F.lit(cfg.account_suffix)).alias("account_number"),
        F.col("claim_id").cast("long").alias("claim_id"),
        F.col("DateReceived1").alias("client_received_date"),
        F.lit(cfg.inserted_by).alias("inserted_by"),
        F.col("DateBilled").alias("date_inserted"),
        F.col("total_charges").cast(MONEY).alias("total_charges"),
        F.col("total_allowed").cast(MONEY).alias("total_allowed"),
        F.col("BOSDate").alias("service_from"),
        F.col("EOSDate").alias("service_to"),
        F.lit(cfg.provider_id).cast("long").alias("provider_id"),
        tax.alias("provider"),
        F.col("BillID").alias("control_number"),
        F.col("ClaimID").alias("source_claim_number"),
        fit_width(source_name, 80).alias("source_provider_name"),
        fit_width(source_name, 60).alias("source_practice_name"),
        fit_width(address, 50).alias("source_provider_address"),
        fit_width("ProviderCity", 50).alias("source_provider_city"),
        fit_width("ProviderState", 2).alias("source_provider_state"),
        fit_width("ProviderZipCode", 5).alias("source_provider_zip"),
        tax.alias("source_provider_tax_id"),
        none.cast("string").alias("check_number"),
        none.cast("date").alias("check_date"),
        F.col("total_allowed").cast(MONEY).alias("check_amount"),
        none.cast("string").alias("attachment_info"),
        F.lit(0).alias("is_duplicate"),
        F.col("ReviewStateClaim").alias("reviewed_state"),
        none.cast("string").alias("patient_account"),
    )


def line_rows(new_headers: DataFrame, detail: DataFrame, bill_line: DataFrame) -> DataFrame:
    """One bill line per (new bill header, detail record of its bill); ids above the table's largest."""
    heads = new_headers.select("BillID", "bill_id", "ICD9code1")
    return number_lines(line_columns(detail.join(heads, "BillID", "inner")), bill_line)


def line_columns(joined: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bill lines without ids from detail columns, ``bill_id`` and ``ICD9code1``; the columns ``keep`` stay."""
    allowed = to_amount("RecommendedAllowance")
    discount = to_amount("PPOReduction")
    none = F.lit(None)
    return joined.select(
        *(keep or []),
        F.concat(F.col("BillID"), F.col("BillIDSequenceID")).alias("control_number"),
        F.col("bill_id").cast("long").alias("bill_id"),
        to_integer("BillIDSequenceID").alias("line_no"),
        F.col("DateofService").alias("date_of_service"),
        fit_width("OriginalProcedureCode", 11).alias("billed_code"),
        F.col("OriginalProcedureCode").alias("cpt_code"),
        "Modifier1",
        "Modifier2",
        to_amount("NumberDone").alias("units"),
        to_amount("Charges").alias("charges"),
        allowed.alias("final_allowance"),
        none.cast("string").alias("place_of_service"),
        none.cast("string").alias("cpt_description"),
        none.cast("string").alias("additional_note"),
        F.col("ReviewReductionCode01").alias("eob"),
        pre_discount_allowed(allowed, discount).alias("allowed"),
        pre_discount_allowed(allowed, discount).alias("fee_schedule"),
        fit_width("ICD9code1", 10).alias("icd9_1"),
        none.cast("int").alias("rx_days_supply"),
        discount.alias("ppo_discount"),
    ).withColumnsRenamed({"Modifier1": "modifier1", "Modifier2": "modifier2"})


def number_lines(rows: DataFrame, bill_line: DataFrame, first_by: list[str] | None = None) -> DataFrame:
    """Give new lines ids above the largest of ``bill_line``, in the order of the columns ``first_by``, which stay, and of their own."""
    first_by = first_by or []
    order = sort_key([*first_by, *LINE_ORDER])
    numbered = number_rows(rows, order_by=order, id_col="id", start=next_id_after(bill_line))
    return numbered.select(*first_by, *[f.name for f in SCHEMAS["bill_line"].fields])


LINE_ORDER = [
    "bill_id", "control_number", "line_no", "date_of_service", "billed_code", "cpt_code", "modifier1", "modifier2",
    "units", "charges", "final_allowance", "eob", "allowed", "ppo_discount", "icd9_1",
]

NOTE_TEMPLATE = ("BillType: ", "\r\n", "PPO Network: ")


def note_rows(new_headers: DataFrame, cfg: ImportConfig) -> DataFrame:
    """One locked, two-line note per new bill: its bill type and network."""
    text = F.concat(
        F.lit(NOTE_TEMPLATE[0]), default_if_null("BillTypeCode", ""), F.lit(NOTE_TEMPLATE[1]),
        F.lit(NOTE_TEMPLATE[2]), default_if_null("PPOID", ""),
    )
    return new_headers.select(
        F.col("bill_id").cast("long").alias("id"),
        load_timestamp(cfg.load_time).alias("date"),
        F.col("bill_id").cast("long").alias("bill_id"),
        F.lit(1).alias("is_locked"),
        text.alias("notes"),
        F.lit(cfg.note_author).alias("uuid"),
    )


def missing_lines(detail: DataFrame, bills: DataFrame, known: DataFrame) -> DataFrame:
    """Lines without ids that ``detail`` holds for ``bills`` (``bill_id, _control, _turn``) and ``known`` (``bill_id, control_number``) lacks.

    Of several records for one line, the first by file and line counts. A line is due in the first ``_turn``
    that has both its bill and a record of it.
    """
    line_number = F.concat("BillID", "BillIDSequenceID")
    joined = detail.withColumnRenamed("_turn", "_landed").join(bills, F.col("BillID") == F.col("_control")).withColumn("_line", line_number)
    missing = joined.join(known.select("bill_id", F.col("control_number").alias("_line")), ["bill_id", "_line"], "left_anti")
    first = missing.groupBy("bill_id", "_line").agg(
        F.greatest(F.min("_landed"), F.max("_turn")).alias("_turn"),
        F.min(F.struct("source_file", "line_no", *DETAIL_COLUMNS, "ICD9code1")).alias("_first"),
    )
    return line_columns(first.select("bill_id", "_turn", "_first.*"), keep=["_turn"])


def add_late_bill_lines(spark: SparkSession, data_dir: str, root: str | None = None, lines: DataFrame | None = None,
                        runs: StagedRuns | None = None) -> DataFrame:
    """Append the extract's lines that already loaded bills still lack; the lines added.

    A record belongs to every bill with its bill number as control number. Of
    several records for one missing line, the first by file and line counts.
    ``lines`` limits the search to part of the extract.

    With ``runs``, which are staged but not committed, each run is followed by a search of the files up to its own.
    All lines, those of the runs too, get the ids they would get one run after another, and are staged with them.
    The result then tells by ``_turn`` and ``_late`` when a line was added.
    """
    src = ExtractSource(spark, data_dir)
    s, turn = src.slicer(), F.lit(0).alias("_turn")
    detail = stage_detail(src.lines if lines is None else lines, s, [s.raw("ICD9code1").alias("ICD9code1")], keep_key=True).where("BillID != ''")
    if runs is None:
        targets = TableSet.open_from(spark, root or new_run_dir(spark, "late-lines"), data_dir, ["bill", "bill_line"])
    else:
        targets = runs.targets
    existing = targets.read("bill_line")
    known = existing.select("bill_id", "control_number")
    bills = targets.read("bill", committed=True).select(F.col("id").alias("bill_id"), F.col("control_number").alias("_control"), turn)
    if runs is None:
        path = targets.append("bill_line", number_lines(missing_lines(detail.select("*", turn), bills, known), existing))
        targets.commit("late bill lines")
        return spark.read.schema(SCHEMAS["bill_line"]).parquet(path)
    added = runs.new_headers.select("bill_id", F.col("BillID").alias("_control"), "_turn")
    late = missing_lines(detail.join(F.broadcast(runs.landed), "source_file"), bills.unionByName(added),
                         known.unionByName(runs.lines.select("bill_id", "control_number")))
    both = runs.lines.withColumn("_late", F.lit(False)).unionByName(late.withColumn("_late", F.lit(True)))
    numbered = number_lines(both, existing, first_by=["_turn", "_late"])
    targets.append("bill_line", numbered)
    return numbered


# -- jobs over a data folder -------------------------------------------------------


class Staged:
    """Staged headers (with claims and, unless ``ids`` is False, new bill ids) and detail of one extract.

    The record text is parsed once, into a table that headers, detail and totals are read from.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: ImportConfig, bill: DataFrame | None = None, ids: bool = True):
        src = ExtractSource(spark, data_dir)
        records = cut_lineage(stage_records(src.lines, src.slicer()), "staged-records")
        self.bill = bill if bill is not None else read_table(spark, data_dir, "bill")
        headers = header_from_records(records)
        headers = assign_ids(headers, self.bill) if ids else headers.withColumn("bill_id", F.lit(None).cast("long"))
        self.headers = resolve_claims(headers, read_table(spark, data_dir, "claim"), cfg.source_code, cfg.employer_id)
        self.detail = detail_from_records(records)
        self.totals = source_totals(self.detail)
        self.cfg = cfg

    def new_headers(self) -> DataFrame:
        return new_bill_headers(self.headers, self.bill, self.totals, self.cfg)


def assign_bill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible new bill id for every staged header, descending from the seed."""
    src = ExtractSource(spark, data_dir)
    ided = assign_ids(stage_header(src.lines, src.slicer()), read_table(spark, data_dir, "bill"))
    return ided.select("BillID", "bill_id")


def _header_order_sql():
    rest = [c for c in HEADER_COLUMNS if c != "BillID"]
    return ", ".join(f"{c} ASC NULLS FIRST" for c in ["BillID"] + rest)


_IDS_CTE = f"""ided AS (
    SELECT *, (SELECT least(coalesce(min(id) - 1, -1), -1) FROM bill) - row_number() OVER (ORDER BY {_header_order_sql()}) + 1 AS bill_id
    FROM headers
)"""

ASSIGN_BILL_IDS_SQL = f"""WITH {header_ctes()}, {_IDS_CTE}
SELECT BillID, CAST(bill_id AS BIGINT) AS bill_id FROM ided"""


def headers_not_yet_loaded(spark: SparkSession, data_dir: str, cfg: ImportConfig | None = None) -> DataFrame:
    """Staged headers whose id and account are not already in the bill table."""
    cfg = cfg or ImportConfig()
    src = ExtractSource(spark, data_dir)
    bill = read_table(spark, data_dir, "bill")
    ided = assign_ids(stage_header(src.lines, src.slicer()), bill)
    return not_yet_loaded(ided, bill, cfg.account_suffix).select("BillID", "bill_id", "account_number")


_NOT_LOADED = """NOT EXISTS (SELECT 1 FROM bill b WHERE b.id = i.bill_id)
      AND NOT EXISTS (SELECT 1 FROM bill b WHERE upper(rtrim(b.account_number, ' ')) = upper(rtrim(i.BillID || '-01', ' ')))"""

HEADERS_NOT_YET_LOADED_SQL = f"""WITH {header_ctes()}, {_IDS_CTE}
SELECT BillID, CAST(bill_id AS BIGINT) AS bill_id, BillID || '-01' AS account_number FROM ided i
WHERE {_NOT_LOADED}"""


def import_outcome_counts(spark: SparkSession, data_dir: str, cfg: ImportConfig | None = None) -> DataFrame:
    """Accounts for every staged header: loaded, held, already loaded or without totals."""
    cfg = cfg or ImportConfig()
    st = Staged(spark, data_dir, cfg)
    h = st.headers
    resolved = h.where(F.col("claim_id").isNotNull())
    fresh = not_yet_loaded(resolved, st.bill, cfg.account_suffix).select("bill_id")
    marked = (
        h.join(fresh.withColumn("_fresh", F.lit(True)), "bill_id", "left")
        .join(st.totals.select("BillID").withColumn("_totals", F.lit(True)), "BillID", "left")
    )
    held = F.col("claim_id").isNull()
    fresh_c = F.coalesce(F.col("_fresh"), F.lit(False))
    totals_c = F.coalesce(F.col("_totals"), F.lit(False))
    return marked.agg(
        F.count(F.lit(1)).alias("headers"),
        F.count(F.when(held, 1)).alias("held"),
        F.count(F.when(~held & ~fresh_c, 1)).alias("already_loaded"),
        F.count(F.when(~held & fresh_c & ~totals_c, 1)).alias("no_totals"),
        F.count(F.when(~held & fresh_c & totals_c, 1)).alias("loaded"),
    )


_NEW_CTE = f"""{header_ctes()}, {_IDS_CTE}, claim_lookup AS (
    SELECT upper(rtrim(claim_number, ' ')) AS claim_key, min(id) AS claim_id FROM claim
    WHERE upper(rtrim(source_code, ' ')) = 'EDIWCA' AND employer_id = 7 GROUP BY 1
), resolved AS (
    SELECT i.*, c.claim_id FROM ided i LEFT JOIN claim_lookup c ON upper(rtrim(i.ClaimID, ' ')) = c.claim_key
), {totals_cte()}, new_headers AS (
    SELECT i.*, t.total_charges, t.total_allowed FROM resolved i JOIN totals t ON t.BillID = i.BillID
    WHERE i.claim_id IS NOT NULL AND {_NOT_LOADED}
)"""

IMPORT_OUTCOME_COUNTS_SQL = f"""WITH {_NEW_CTE}, fresh AS (
    SELECT i.bill_id FROM resolved i WHERE i.claim_id IS NOT NULL AND {_NOT_LOADED}
)
SELECT count(*) AS headers, count(*) FILTER (WHERE claim_id IS NULL) AS held,
       count(*) FILTER (WHERE claim_id IS NOT NULL AND bill_id NOT IN (SELECT bill_id FROM fresh)) AS already_loaded,
       count(*) FILTER (WHERE claim_id IS NOT NULL AND bill_id IN (SELECT bill_id FROM fresh) AND BillID NOT IN (SELECT BillID FROM totals)) AS no_totals,
       count(*) FILTER (WHERE bill_id IN (SELECT bill_id FROM new_headers)) AS loaded
FROM resolved"""


def load_bills(spark: SparkSession, data_dir: str, cfg: ImportConfig | None = None, root: str | None = None) -> DataFrame:
    """Build one bill per loadable, not yet loaded header and append them to the bill table."""
    cfg = cfg or ImportConfig()
    targets = open_targets(spark, data_dir, "load_bills", root)
    st = Staged(spark, data_dir, cfg, bill=targets.read("bill"))
    path = targets.append("bill", bill_rows(st.new_headers(), cfg))
    targets.commit(f"load bills of batch {cfg.batch_id}")
    return spark.read.schema(SCHEMAS["bill"]).parquet(path)


def _sql_bill_columns():
    return """i.bill_id AS id, -25 AS batch_id, i.BillID || '-01' AS account_number, CAST(i.claim_id AS BIGINT) AS claim_id,
       i.DateReceived1 AS client_received_date, 'imp_svc' AS inserted_by, i.DateBilled AS date_inserted,
       CAST(i.total_charges AS DECIMAL(19,4)) AS total_charges, CAST(i.total_allowed AS DECIMAL(19,4)) AS total_allowed,
       i.BOSDate AS service_from, i.EOSDate AS service_to, CAST(-1 AS BIGINT) AS provider_id, left(i.ProviderTaxID, 9) AS provider,
       i.BillID AS control_number, i.ClaimID AS source_claim_number,
       left(i.ProviderLastName || ' ' || i.ProviderFirstName, 80) AS source_provider_name,
       left(i.ProviderLastName || ' ' || i.ProviderFirstName, 60) AS source_practice_name,
       left(rtrim(i.ProviderAddress1 || ' ' || coalesce(i.ProviderAddress2, ''), ' '), 50) AS source_provider_address,
       left(i.ProviderCity, 50) AS source_provider_city, left(i.ProviderState, 2) AS source_provider_state,
       left(i.ProviderZipCode, 5) AS source_provider_zip, left(i.ProviderTaxID, 9) AS source_provider_tax_id,
       CAST(NULL AS VARCHAR) AS check_number, CAST(NULL AS DATE) AS check_date,
       CAST(i.total_allowed AS DECIMAL(19,4)) AS check_amount, CAST(NULL AS VARCHAR) AS attachment_info, 0 AS is_duplicate,
       i.ReviewStateClaim AS reviewed_state, CAST(NULL AS VARCHAR) AS patient_account"""


LOAD_BILLS_SQL = f"""WITH {_NEW_CTE}
SELECT {_sql_bill_columns()} FROM new_headers i"""


def load_bill_lines(spark: SparkSession, data_dir: str, cfg: ImportConfig | None = None, root: str | None = None) -> DataFrame:
    """Build one bill line per detail record of each newly loaded bill and append them."""
    cfg = cfg or ImportConfig()
    targets = open_targets(spark, data_dir, "load_lines", root)
    st = Staged(spark, data_dir, cfg, bill=targets.read("bill"))
    path = targets.append("bill_line", line_rows(st.new_headers(), st.detail, targets.read("bill_line")))
    targets.commit("load bill lines")
    return spark.read.schema(SCHEMAS["bill_line"]).parquet(path)


def _detail_sql_cte():
    from billweave.plans.parsing import DETAIL_SELECT_SQL

    return f"detail AS ({DETAIL_SELECT_SQL})"


def _amount_sql(c):
    from billweave.plans.plain_sql import amount

    return amount(c)


LOAD_BILL_LINES_SQL = f"""WITH {_NEW_CTE}, {_detail_sql_cte()}, new_lines AS (
    SELECT d.BillID || d.BillIDSequenceID AS control_number, CAST(i.bill_id AS BIGINT) AS bill_id,
           (CASE WHEN d.BillIDSequenceID = '' THEN 0 WHEN regexp_full_match(d.BillIDSequenceID, '[0-9]+') THEN TRY_CAST(d.BillIDSequenceID AS INT) END) AS line_no,
           d.DateofService AS date_of_service, left(d.OriginalProcedureCode, 11) AS billed_code, d.OriginalProcedureCode AS cpt_code,
           d.Modifier1 AS modifier1, d.Modifier2 AS modifier2, {_amount_sql('d.NumberDone')} AS units, {_amount_sql('d.Charges')} AS charges,
           {_amount_sql('d.RecommendedAllowance')} AS final_allowance, CAST(NULL AS VARCHAR) AS place_of_service,
           CAST(NULL AS VARCHAR) AS cpt_description, CAST(NULL AS VARCHAR) AS additional_note, d.ReviewReductionCode01 AS eob,
           CAST({_amount_sql('d.PPOReduction')} + {_amount_sql('d.RecommendedAllowance')} AS DECIMAL(19,4)) AS allowed,
           CAST({_amount_sql('d.PPOReduction')} + {_amount_sql('d.RecommendedAllowance')} AS DECIMAL(19,4)) AS fee_schedule,
           left(i.ICD9code1, 10) AS icd9_1, CAST(NULL AS INT) AS rx_days_supply, {_amount_sql('d.PPOReduction')} AS ppo_discount
    FROM new_headers i JOIN detail d ON d.BillID = i.BillID
)
SELECT (SELECT coalesce(max(id), 0) FROM bill_line) + row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in LINE_ORDER)}) AS id, *
FROM new_lines"""


def load_bill_notes(spark: SparkSession, data_dir: str, cfg: ImportConfig | None = None, root: str | None = None) -> DataFrame:
    """Write one locked two-line note per newly loaded bill."""
    cfg = cfg or ImportConfig()
    targets = open_targets(spark, data_dir, "load_notes", root)
    st = Staged(spark, data_dir, cfg, bill=targets.read("bill"))
    path = targets.append("bill_note", note_rows(st.new_headers(), cfg))
    targets.commit("load bill notes")
    return spark.read.schema(SCHEMAS["bill_note"]).parquet(path)


LOAD_BILL_NOTES_SQL = f"""WITH {_NEW_CTE}
SELECT CAST(bill_id AS BIGINT) AS id, TIMESTAMP '2025-03-03 06:00:00' AS date, CAST(bill_id AS BIGINT) AS bill_id, 1 AS is_locked,
       'BillType: ' || coalesce(BillTypeCode, '') || chr(13) || chr(10) || 'PPO Network: ' || coalesce(PPOID, '') AS notes,
       'imp_svc' AS uuid
FROM new_headers"""


COMPARED_BILL_COLUMNS = [
    "claim_id", "client_received_date", "date_inserted", "total_charges", "total_allowed", "service_from",
    "service_to", "provider", "source_claim_number", "source_provider_name", "source_provider_address",
    "source_provider_city", "source_provider_state", "source_provider_zip", "reviewed_state",
]


def reloaded_bill_differences(spark: SparkSession, data_dir: str, cfg: ImportConfig | None = None) -> DataFrame:
    """For bills already loaded whose account reappears in the extract, the columns that would now differ.

    Each such header with a claim is rebuilt as the import would build it (claim
    resolved, totals from its records) and compared column by column with the loaded
    bill of the same account (case and trailing spaces ignored). A NULL on one
    side and a value on the other counts as a change. One row per changed
    column, values shown as text.
    """
    cfg = cfg or ImportConfig()
    st = Staged(spark, data_dir, cfg, ids=False)
    rebuilt = bill_rows(st.headers.where("claim_id is not null").join(st.totals, "BillID", "inner"), cfg)
    rebuilt = rebuilt.select(text_key("account_number").alias("_acct"), *[F.col(c).alias(f"x_{c}") for c in COMPARED_BILL_COLUMNS])
    loaded = st.bill.select("id", "account_number", text_key("account_number").alias("_acct"),
                            *[F.col(c).alias(f"b_{c}") for c in COMPARED_BILL_COLUMNS])
    joined = loaded.join(rebuilt, "_acct", "inner")
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"b_{c}").cast("string").alias("loaded_value"),
            F.col(f"x_{c}").cast("string").alias("extract_value"),
            (~F.col(f"b_{c}").eqNullSafe(F.col(f"x_{c}"))).alias("_changed"),
        )
        for c in COMPARED_BILL_COLUMNS
    ])
    out = joined.select("id", "account_number", F.inline(cells)).where("_changed")
    return out.select("id", "account_number", "column_name", "loaded_value", "extract_value")
