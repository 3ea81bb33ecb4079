"""Claim resolution for staged bill headers and the reports around it.

A header's claim is the lowest in-scope claim whose number equals the header's
claim number ignoring case and trailing spaces. In-scope claims carry the
import's EDI source code (same comparison) and employer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import text_key
from billweave.operators.lookups import resolve_by_key, text_equals
from billweave.operators.records import slice_records
from billweave.plans.staging import (
    ExtractSource,
    HEADER_COLUMNS,
    bill_totals,
    stage_header,
)
from billweave.sources import materialize, read_table
from billweave.session import new_run_dir

SOURCE_CODE = "EDIWCA"
EMPLOYER_ID = 7


def in_scope_claims(claim: DataFrame, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    return claim.where(text_equals("source_code", source_code) & (F.col("employer_id") == employer_id))


def resolve_claims(header: DataFrame, claim: DataFrame, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    """Header plus ``claim_id`` (NULL when unresolved) and ``missing_data``; never adds rows."""
    scoped = in_scope_claims(claim, source_code, employer_id)
    resolved = resolve_by_key(header, text_key("ClaimID"), scoped, text_key("claim_number"), "id", "claim_id")
    return resolved.withColumn("missing_data", F.col("claim_id").isNull())


def resolved_headers(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    src = ExtractSource(spark, data_dir)
    claim = read_table(spark, data_dir, "claim")
    return resolve_claims(stage_header(src.lines, src.slicer()), claim, source_code, employer_id)


def resolve_bill_claims(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    """Attach the in-scope claim to every staged header and flag the unresolved ones.

    Writes the enriched header staging table and returns its claim columns.
    """
    enriched = materialize(resolved_headers(spark, data_dir, source_code, employer_id), new_run_dir(spark, "header_enriched"))
    return enriched.select("BillID", "ClaimID", "claim_id", "missing_data")


def missing_claim_report(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    """Distinct claimants (claim number, names, injury date) of headers with no in-scope claim."""
    headers = resolved_headers(spark, data_dir, source_code, employer_id)
    return (
        headers.where(F.col("missing_data"))
        .select("ClaimID", "ClaimantFirstName", "ClaimantLastName", "ClaimantDateofInjury")
        .distinct()
    )


def claim_match_rate_by_file(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    """Per delivered file: headers carried, how many resolve to a claim and how many are held."""
    src = ExtractSource(spark, data_dir)
    slicer = src.slicer()
    proj = slice_records(src.lines, [F.col("source_file"), *[slicer.column(c).alias(c) for c in HEADER_COLUMNS]])
    types = dict(proj.dtypes)
    keys = [(text_key(c) if types[c] == "string" else F.col(c)).alias(f"_h{i}") for i, c in enumerate(HEADER_COLUMNS)]
    claim_pos = HEADER_COLUMNS.index("ClaimID")
    per_file = proj.select("source_file", *keys).distinct()
    scoped = in_scope_claims(read_table(spark, data_dir, "claim"), source_code, employer_id)
    resolved = resolve_by_key(per_file, F.col(f"_h{claim_pos}"), scoped, text_key("claim_number"), "id", "claim_id")
    return resolved.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("headers"),
        F.count("claim_id").alias("resolved"),
        F.count(F.when(F.col("claim_id").isNull(), 1)).alias("held"),
    ).withColumn("match_rate", F.col("resolved") / F.col("headers"))


def loadable_totals(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Resolved headers with their bill's source totals; a bill with several headers repeats them."""
    return headers.where(F.col("claim_id").isNotNull()).join(totals, "BillID", "inner")


def loadable_bill_totals(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    """What was charged and allowed on each loadable bill: claim resolved, totals from its records."""
    src = ExtractSource(spark, data_dir)
    claim = read_table(spark, data_dir, "claim")
    headers = resolve_claims(stage_header(src.lines, src.slicer()), claim, source_code, employer_id)
    totals = bill_totals(src.lines, src.slicer())
    return loadable_totals(headers, totals).select(
        "BillID",
        "claim_id",
        F.col("total_charges").cast("decimal(19,4)").alias("total_charges"),
        F.col("total_allowed").cast("decimal(19,4)").alias("total_allowed"),
    )


def ambiguous_claim_numbers(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    """Claim numbers held by several in-scope claims: the lowest id wins, the others are listed."""
    scoped = in_scope_claims(read_table(spark, data_dir, "claim"), source_code, employer_id)
    grouped = scoped.where(F.col("claim_number").isNotNull()).groupBy(text_key("claim_number").alias("claim_number")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.min("id").alias("chosen_id"),
        F.array_sort(F.collect_list("id")).alias("_ids"),
    )
    return grouped.where(F.col("claims") >= 2).select(
        "claim_number", "claims", "chosen_id", F.slice("_ids", 2, F.size("_ids") - 1).alias("other_ids")
    )


def client_by_source_code(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE) -> DataFrame:
    """Clients registered under the import's EDI source code."""
    return read_table(spark, data_dir, "edi_client").where(text_equals("source_code", source_code))


def _sql():
    from billweave.plans.plain_sql import claim_lookup_cte, header_ctes, totals_cte

    return header_ctes(), claim_lookup_cte(), totals_cte()


_H, _C, _T = _sql()

LOADABLE_BILL_TOTALS_SQL = f"""WITH {_H}, {_C}, {_T}
SELECT r.BillID, r.claim_id, CAST(t.total_charges AS DECIMAL(19,4)) AS total_charges,
       CAST(t.total_allowed AS DECIMAL(19,4)) AS total_allowed
FROM resolved r JOIN totals t ON r.BillID = t.BillID
WHERE r.claim_id IS NOT NULL"""

RESOLVE_BILL_CLAIMS_SQL = f"""WITH {_H}, {_C}
SELECT BillID, ClaimID, claim_id, claim_id IS NULL AS missing_data FROM resolved"""

MISSING_CLAIM_REPORT_SQL = f"""WITH {_H}, {_C}
SELECT DISTINCT ClaimID, ClaimantFirstName, ClaimantLastName, ClaimantDateofInjury
FROM resolved WHERE claim_id IS NULL"""

AMBIGUOUS_CLAIM_NUMBERS_SQL = """SELECT upper(rtrim(claim_number, ' ')) AS claim_number, count(*) AS claims,
       min(id) AS chosen_id, list_sort(list(id))[2:] AS other_ids
FROM claim
WHERE upper(rtrim(source_code, ' ')) = 'EDIWCA' AND employer_id = 7 AND claim_number IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

CLIENT_BY_SOURCE_CODE_SQL = """SELECT * FROM edi_client WHERE upper(rtrim(source_code, ' ')) = 'EDIWCA'"""

CLAIM_MATCH_RATE_BY_FILE_SQL = f"""WITH {_H}, {_C}, per_file AS (
    SELECT DISTINCT source_file, BillIDDate, upper(ClaimID) AS claim, upper(BillID), upper(ICD9code1), upper(ICD9code2),
           upper(ICD9code3), upper(ICD9code4), upper(PPOID), DateBilled, DateReceived1, DatePaid, upper(ProviderID),
           upper(ProviderTaxID), upper(ProviderLastName), upper(ProviderFirstName), upper(ProviderMI),
           upper(ProviderAddress1), upper(ProviderAddress2), upper(ProviderCity), upper(ProviderState),
           upper(ProviderZipCode), upper(ReviewStateClaim), upper(AdjustmentReasonCode), upper(DRGCode), AdmissionDate,
           BOSDate, EOSDate, upper(BillTypeCode), form_type, upper(DischargeStatus), upper(PatientAccountID),
           upper(ClaimantLastName), upper(ClaimantFirstName), ClaimantDateofInjury, ClaimantDateofBirth
    FROM proj
)
SELECT source_file, count(*) AS headers, count(c.claim_id) AS resolved, count(*) - count(c.claim_id) AS held,
       count(c.claim_id) / count(*) AS match_rate
FROM per_file p LEFT JOIN claim_lookup c ON rtrim(p.claim, ' ') = c.claim_key
GROUP BY source_file"""
