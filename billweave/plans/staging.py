"""Staging of the extract: line-level detail and distinct bill headers.

Records are sliced once into narrow typed columns; only those columns cross
the de-duplication shuffle, never the 2,800-character record text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import (
    classify_form,
    join_reason_codes,
    null_if_sentinel,
    parse_date,
    slice_field,
    strip_chars,
    to_amount,
    to_integer,
)
from billweave.operators.dedup import distinct_by_key
from billweave.operators.layout import layout_fields
from billweave.operators.records import BYTE_VIEW, SINGLE_BYTE, project_records, slice_records
from billweave.plans.bill_layout import STANDARD_POSITIONS, positions_from_layout
from billweave.sources import read_extract_lines, read_layout, table_path

DETAIL_COLUMNS = [
    "DateofService", "ProcedureCodeorServiceCode", "Modifier1", "Modifier2", "POS",
    "NumberDone", "Charges", "ReviewReductions", "RecommendedAllowance", "PPOReduction",
    "OriginalProcedureCode", "UBRevenueCode", "BillID", "ClaimID", "CustomerLineNumber",
    "BillIDSequenceID", "ReviewReductionCode01", "state_codes",
]

HEADER_COLUMNS = [
    "BillIDDate", "ClaimID", "BillID", "ICD9code1", "ICD9code2", "ICD9code3", "ICD9code4",
    "PPOID", "DateBilled", "DateReceived1", "DatePaid", "ProviderID", "ProviderTaxID",
    "ProviderLastName", "ProviderFirstName", "ProviderMI", "ProviderAddress1",
    "ProviderAddress2", "ProviderCity", "ProviderState", "ProviderZipCode",
    "ReviewStateClaim", "AdjustmentReasonCode", "DRGCode", "AdmissionDate", "BOSDate",
    "EOSDate", "BillTypeCode", "form_type", "DischargeStatus", "PatientAccountID",
    "ClaimantLastName", "ClaimantFirstName", "ClaimantDateofInjury", "ClaimantDateofBirth",
]

# Date policy of each staged date column.
DATE_POLICIES = {
    "DateofService": "valid",
    "BillIDDate": "required",
    "ClaimantDateofInjury": "required",
    "ClaimantDateofBirth": "required",
    "DateBilled": "positive",
    "DateReceived1": "positive",
    "DatePaid": "positive",
    "AdmissionDate": "positive",
    "BOSDate": "positive",
    "EOSDate": "positive",
}
HYPHENLESS = {"ProcedureCodeorServiceCode", "OriginalProcedureCode", "ProviderTaxID"}
SENTINELS = {"Modifier1": "00", "Modifier2": "00", "AdjustmentReasonCode": "000", "DRGCode": "000"}
STATE_CODE_SLOTS = [f"StateCode{i}" for i in range(1, 7)]


class Slicer:
    """Builds slice expressions for named fields from a position map.

    Expressions refer to the byte view added by ``with_byte_view``; the
    record projections of this module add it before slicing.
    """

    def __init__(self, positions: dict[str, tuple[int, int]] | None = None, value: str = "value"):
        self.positions = positions or STANDARD_POSITIONS
        self.value = value

    def raw(self, name: str) -> Column:
        start, end = self.positions[name]
        return slice_field(self.value, start, end - start + 1, BYTE_VIEW, SINGLE_BYTE)

    def column(self, name: str) -> Column:
        """The staged form of a column: typed, cleaned or derived as the import reads it."""
        if name == "state_codes":
            return join_reason_codes([self.raw(s) for s in STATE_CODE_SLOTS])
        if name == "form_type":
            return classify_form(self.raw("IPOPFlag"))
        c = self.raw(name)
        if name in DATE_POLICIES:
            return parse_date(c, DATE_POLICIES[name], field=name)
        if name in HYPHENLESS:
            c = strip_chars(c, "-")
        if name in SENTINELS:
            c = null_if_sentinel(c, SENTINELS[name])
        if name == "CustomerLineNumber":
            c = to_integer(c, "bigint")
        return c

    def amount(self, name: str, type_: str = "decimal(19,4)") -> Column:
        return to_amount(self.raw(name), type_, field=name)


class ExtractSource:
    """The extract lines of a data folder and the field positions to cut them by."""

    def __init__(self, spark: SparkSession, data_dir: str, use_layout: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.lines = read_extract_lines(spark, table_path(data_dir, "extract_lines"))
        self._use_layout = use_layout
        self._fields = None

    def layout(self) -> DataFrame:
        return read_layout(self.spark, table_path(self.data_dir, "record_layout"))

    def fields(self):
        if self._fields is None:
            self._fields = layout_fields(self.layout())
        return self._fields

    def slicer(self) -> Slicer:
        if self._use_layout:
            return Slicer(positions_from_layout(self.fields()))
        return Slicer()


def stage_detail(lines: DataFrame, slicer: Slicer, extra: list[Column] | None = None, keep_key: bool = False) -> DataFrame:
    """One typed line-level row per record; repeats on other lines are kept."""
    cols = [slicer.column(c).alias(c) for c in DETAIL_COLUMNS] + list(extra or [])
    return project_records(lines, cols, keep_key=keep_key)


def stage_header(lines: DataFrame, slicer: Slicer) -> DataFrame:
    """Distinct bill headers: text compares ignoring case, NULLs equal, smallest spelling survives.

    Records of one bill that disagree on any header field give several headers.
    """
    return distinct_by_key(slice_records(lines, [slicer.column(c).alias(c) for c in HEADER_COLUMNS]), HEADER_COLUMNS)


RECORD_COLUMNS = DETAIL_COLUMNS + [c for c in HEADER_COLUMNS if c not in DETAIL_COLUMNS]


def stage_records(lines: DataFrame, slicer: Slicer) -> DataFrame:
    """Every detail and header column of every record, with its line key: the one parse of the text.

    Detail, headers, providers and totals can all be derived from this frame,
    so a job that needs several of them reads the record text once.
    """
    return project_records(lines, [slicer.column(c).alias(c) for c in RECORD_COLUMNS], keep_key=True)


def detail_from_records(records: DataFrame) -> DataFrame:
    return records.select(*DETAIL_COLUMNS)


def header_from_records(records: DataFrame) -> DataFrame:
    return distinct_by_key(records.select(*HEADER_COLUMNS), HEADER_COLUMNS)


def bill_totals(lines: DataFrame, slicer: Slicer, type_: str = "decimal(19,4)") -> DataFrame:
    """Per bill number: record count and summed charges and allowed (unreadable amounts skipped)."""
    records = project_records(
        lines,
        [
            slicer.raw("BillID").alias("BillID"),
            slicer.amount("Charges", type_).alias("_charges"),
            slicer.amount("RecommendedAllowance", type_).alias("_allowed"),
        ],
        keep_key=False,
    )
    return records.groupBy("BillID").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_charges").alias("total_charges"),
        F.sum("_allowed").alias("total_allowed"),
    )
