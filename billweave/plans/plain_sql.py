"""Building blocks for the plain-SQL statements of what the jobs compute.

The statements run on any engine that has views named after the tables (they
are written for DuckDB). The test suite runs them next to the Spark jobs and
compares results, so each job has an independent, declarative statement of
its expected output. Slices follow the same rule as the parser: 1-based
characters, spaces trimmed at both ends, ``''`` past the end.
"""

from __future__ import annotations

from billweave.plans.bill_layout import STANDARD_POSITIONS


def sl(name: str, value: str = "value") -> str:
    """SQL for the trimmed slice of a standard field."""
    start, end = STANDARD_POSITIONS[name]
    return f"trim(substr({value}, {start}, {end - start + 1}), ' ')"


def amount(expr: str, type_: str = "DECIMAL(19,4)") -> str:
    """Signed literal decimal; blank 0; anything else NULL."""
    return (
        f"(CASE WHEN {expr} = '' THEN CAST(0 AS {type_}) "
        f"WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({expr} AS {type_}) END)"
    )


def valid_date(expr: str) -> str:
    """Eight digits forming a calendar date from 1753 on, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND CAST(substr({expr}, 1, 4) AS INT) >= 1753 "
        f"THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END)"
    )


def required_date(expr: str) -> str:
    return f"(CASE WHEN {expr} = '' THEN DATE '1900-01-01' ELSE {valid_date(expr)} END)"


RECORDS_CTE = """lines AS (
    SELECT source_file, line_no, min(value) AS value FROM extract_lines GROUP BY source_file, line_no
), records AS (
    SELECT * FROM lines WHERE value IS NOT NULL AND length(rtrim(value, ' ')) > 0
)"""

_HEADER_TEXT = [
    "ClaimID", "BillID", "ICD9code1", "ICD9code2", "ICD9code3", "ICD9code4", "PPOID",
    "ProviderID", "ProviderLastName", "ProviderFirstName", "ProviderMI", "ProviderAddress1",
    "ProviderAddress2", "ProviderCity", "ProviderState", "ProviderZipCode", "ReviewStateClaim",
    "BillTypeCode", "DischargeStatus", "PatientAccountID", "ClaimantLastName", "ClaimantFirstName",
]


def _header_expr(name: str) -> str:
    if name in ("BillIDDate", "ClaimantDateofInjury", "ClaimantDateofBirth"):
        return required_date(sl(name))
    if name in ("DateBilled", "DateReceived1", "DatePaid", "AdmissionDate", "BOSDate", "EOSDate"):
        return valid_date(sl(name))
    if name == "ProviderTaxID":
        return f"replace({sl(name)}, '-', '')"
    if name in ("AdjustmentReasonCode", "DRGCode"):
        return f"nullif({sl(name)}, '000')"
    if name == "form_type":
        return f"(CASE WHEN upper({sl('IPOPFlag')}) IN ('IP', 'OP') THEN 'UB04' ELSE 'HCFA' END)"
    return sl(name)


def header_ctes() -> str:
    """CTEs ``proj`` (35 header columns per record) and ``headers`` (distinct, case-blind)."""
    from billweave.plans.staging import HEADER_COLUMNS

    cols = ",\n        ".join(f"{_header_expr(c)} AS {c}" for c in HEADER_COLUMNS)
    keys = ", ".join(
        f"upper({c})" if (c in _HEADER_TEXT or c in ("ProviderTaxID", "AdjustmentReasonCode", "DRGCode", "form_type")) else c
        for c in HEADER_COLUMNS
    )
    struct = ", ".join(f"{c} := {c}" for c in HEADER_COLUMNS)
    unpack = ", ".join(f"r.{c} AS {c}" for c in HEADER_COLUMNS)
    return f"""{RECORDS_CTE}, proj AS (
    SELECT source_file, line_no,
        {cols}
    FROM records
), headers AS (
    SELECT {unpack} FROM (
        SELECT min(struct_pack({struct})) AS r FROM proj GROUP BY {keys}
    )
)"""


def claim_lookup_cte(source_code: str = "EDIWCA", employer_id: int = 7) -> str:
    return f"""claim_lookup AS (
    SELECT upper(rtrim(claim_number, ' ')) AS claim_key, min(id) AS claim_id
    FROM claim
    WHERE upper(rtrim(source_code, ' ')) = '{source_code}' AND employer_id = {employer_id}
    GROUP BY 1
), resolved AS (
    SELECT h.*, c.claim_id FROM headers h LEFT JOIN claim_lookup c ON upper(rtrim(h.ClaimID, ' ')) = c.claim_key
)"""


def totals_cte(type_: str = "DECIMAL(19,4)") -> str:
    return f"""totals AS (
    SELECT {sl('BillID')} AS BillID, count(*) AS records,
        sum({amount(sl('Charges'), type_)}) AS total_charges,
        sum({amount(sl('RecommendedAllowance'), type_)}) AS total_allowed
    FROM records GROUP BY 1
)"""
