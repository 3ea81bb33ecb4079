"""Review jobs and layout parsing on small extracts, with expected rows worked out by hand.

All names, numbers and codes below are made up for the test.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from billweave.plans import bills, import_run, reviews
from billweave.sources import SCHEMAS, TableSet
from tests.render import render

BILL = [f.name for f in SCHEMAS["bill"].fields]
LINE = [f.name for f in SCHEMAS["bill_line"].fields]


def row(columns, **values):
    return tuple(values.get(c) for c in columns)


def record(bill, claim, seq="000001", charges="+00000010.00", units="002", code="C1", date="20240102", **more):
    return render(dict(BillID=bill, ClaimID=claim, BillIDSequenceID=seq, Charges=charges, NumberDone=units,
                       ProcedureCodeorServiceCode=code, OriginalProcedureCode=code, DateofService=date, ReviewStateClaim="TX", **more))


@pytest.fixture(scope="module")
def folder(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name, rows, table=None):
        spark.createDataFrame(rows, SCHEMAS[table or name]).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))

    records = [
        record("B1", "known", DateReceived1="20240301"),
        record("B1", "known", "000002", charges="+00000030.00"),
        record("B2", "else", charges="12.00-", DateReceived1="20230230"),
        record("B3", "ELSE", charges="", DateReceived1="20230228"),
        record("B4", "staff", charges="+00000050.00", units="001"),
        record("B5", "", units="000"),
        record("B6", "nobody", units="x"),
        record("B7", "KNOWN"),
    ]
    lines = [("F", i, v) for i, v in enumerate(records, 1)]
    write("extract_lines", lines + lines[:1] + [("F", 99, " "), ("F", 100, None)])
    write("record_layout", [("Bill-ID", "22", "AN", None, "360", "381"), ("Charges", "12", "SN9.2", None, "55", "66"),
                            ("Bill/ID", "022", "AN", None, "0384", "0405"), ("Date of Service", "8", "DT", "x", "9", "16")])
    write("claim", [(1, "KNOWN ", "EDIWCA", 7, 1), (2, "Else", "OTHER", 7, 1), (3, "staff", "ediwca", 8, 1), (4, None, None, None, 1)])
    write("bill", [
        row(BILL, id=-1, control_number="B1", account_number="B1-01", source_claim_number="known", provider_id=-1,
            source_provider_tax_id=" 11 ", source_provider_name="LEE  ANN"),
        row(BILL, id=5, control_number="N", account_number="n-9 ", source_claim_number="Known", provider_id=3),
        row(BILL, id=-2, provider_id=-1, source_provider_tax_id="11"),
    ])
    write("bill_line", [
        row(LINE, id=7, bill_id=-1, control_number="B1000001", date_of_service=dt.date(2024, 1, 2), cpt_code="C1"),
        row(LINE, id=8, bill_id=5, control_number="N1", date_of_service=dt.date(2024, 1, 2), cpt_code="C1"),
    ])
    provider = [f.name for f in SCHEMAS["provider"].fields]
    write("provider", [row(provider, id=4, tax_id="11-0001", practice_name="Ann Lee"), row(provider, id=3, tax_id="11", practice_name="ann lee"),
                       row(provider, id=2, tax_id="11-1", practice_name="Ann Ann Lee"), row(provider, id=1, tax_id="11-2")])
    return base


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_held_bills_are_explained(spark, folder):
    assert rows(reviews.explain_held_bills(spark, folder)) == [
        ("", "blank", 1, 1, Decimal("10.0000"), None),
        ("ELSE", "other source", 2, 2, Decimal("0.0000"), dt.date(2023, 2, 28)),
        ("NOBODY", "unknown", 1, 1, Decimal("10.0000"), None),
        ("STAFF", "other employer", 1, 1, Decimal("50.0000"), None),
    ]


def test_usual_charges_are_values_that_occur(spark, folder):
    # charges per unit: 5 (two records), 15 and 50
    assert rows(reviews.usual_charges(spark, folder)) == [("TX", "C1", 4, Decimal("5.0000"), Decimal("50.0000"))]


def test_services_on_several_accounts(spark, folder):
    assert rows(reviews.services_billed_twice(spark, folder)) == [
        ("ELSE", dt.date(2024, 1, 2), "C1", ["B2-01", "B3-01"]),
        ("KNOWN", dt.date(2024, 1, 2), "C1", ["B1-01", "B7-01", "N-9"]),
    ]


def test_bills_find_their_provider(spark, folder):
    assert rows(reviews.link_bills_to_providers(spark, folder)) == [(-1, 3, 2), (-2, None, 0)]


def test_late_lines_are_added_once(spark, folder):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/targets"
    added = bills.add_late_bill_lines(spark, folder, root).collect()
    assert [(r.id, r.bill_id, r.control_number, r.line_no, r.charges) for r in added] == [(9, -1, "B1000002", 2, Decimal("30.0000"))]
    assert bills.add_late_bill_lines(spark, folder, root).count() == 0
    assert TableSet(spark, root).read("bill_line").count() == 3


def test_a_first_import_creates_its_tables_and_a_second_adds_history_only(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/targets"
    first = {r.target: r.rows_added for r in import_run.first_bill_import(spark, sf0001, root).collect()}
    assert first["bill"] == first["bill_ext"] == first["bill_note"] > 0 and first["import_batch"] == 1
    assert TableSet(spark, root).read("bill").agg({"id": "max"}).first()[0] <= -1
    again = {r.target: r.rows_added for r in import_run.first_bill_import(spark, sf0001, root).collect()}
    assert {t for t, n in again.items() if n} == {"header_history", "detail_history"}


def test_the_run_report_lists_targets_before_disagreements(spark, sf0001):
    report = import_run.reconcile_import_run(spark, sf0001).collect()
    assert [r.position for r in report] == list(range(1, len(report) + 1))
    assert [r.target for r in report[:9]] == import_run.TARGETS and all(r.bill_id and r.target is None for r in report[9:])
