"""Questions that bill reviewers ask of the extract and the loaded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.functions import is_signed_decimal, parse_date, strip_chars, text_key
from billweave.operators.audit import diff_tables
from billweave.operators.records import project_records
from billweave.plans.claims import EMPLOYER_ID, SOURCE_CODE
from billweave.plans.staging import ExtractSource
from billweave.sources import read_table, table_path


def explain_held_bills(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    """Why no claim matches, and how much is waiting, per claim number whose bills are held back.

    ``reason`` is ``blank`` (no number given), ``unknown`` (no claim has it),
    ``other source`` or ``other employer``.
    """
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    records = project_records(src.lines, [
        text_key(s.raw("ClaimID")).alias("claim_number"), s.raw("BillID").alias("_bill"),
        s.amount("Charges").alias("_charges"), parse_date(s.raw("DateReceived1")).alias("_received"),
    ])
    ours = F.coalesce(text_key("source_code") == text_key(F.lit(source_code)), F.lit(False))
    known = read_table(spark, data_dir, "claim").groupBy(text_key("claim_number").alias("_number")).agg(
        F.max(ours).alias("_source"), F.max(ours & F.coalesce(F.col("employer_id") == employer_id, F.lit(False))).alias("_matches")
    )
    # records are summed up by number first, so a hot number is one row in the join
    waiting = records.groupBy("claim_number").agg(
        F.count_distinct("_bill").alias("bills"), F.count(F.lit(1)).alias("records"),
        F.sum("_charges").cast("decimal(29,4)").alias("total_charges"), F.min("_received").alias("oldest_received"),
    )
    reason = (
        F.when(F.col("claim_number") == "", "blank").when(F.col("_source").isNull(), "unknown")
        .when(~F.col("_source"), "other source").otherwise("other employer")
    )
    held = waiting.join(known, F.col("claim_number") == F.col("_number"), "left").where(~F.coalesce("_matches", F.lit(False)))
    return held.select("claim_number", reason.alias("reason"), "bills", "records", "total_charges", "oldest_received")


def usual_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 80th percentile charge per unit, exact, by review state and procedure code.

    Equal unit charges are counted before they are ranked, so a common
    procedure costs as many rows as it has different charges.
    """
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    charges, units = s.raw("Charges"), s.raw("NumberDone")
    lines = project_records(src.lines, [
        s.raw("ReviewStateClaim").alias("state"), strip_chars(s.raw("ProcedureCodeorServiceCode"), "-").alias("code"),
        F.when(is_signed_decimal(charges), charges.try_cast("decimal(23,11)")).alias("_charges"),
        F.when(is_signed_decimal(units), units.try_cast("decimal(5,2)")).alias("_units"),
    ]).where("_charges > 0 and _units > 0")
    unit_charge = F.round(F.col("_charges") / F.col("_units"), 4).cast("decimal(19,4)")
    counts = lines.groupBy("state", "code", unit_charge.alias("_charge")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("state", "code")
    ranked = counts.withColumns({
        "_up_to": F.sum("_n").over(group.orderBy("_charge").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_all": F.sum("_n").over(group),
    })
    reached = lambda percent: F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col("_charge")))
    return ranked.groupBy("state", "code").agg(
        F.sum("_n").alias("lines"), reached(50).alias("median_charge"), reached(80).alias("p80_charge")
    )


def services_billed_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services with the same claim, date and procedure on several accounts, loaded or in the extract.

    A bill that is both loaded and in the extract is one account.
    """
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    extract = project_records(src.lines, [
        s.raw("ClaimID").alias("claim"), s.column("DateofService").alias("service_date"),
        s.column("OriginalProcedureCode").alias("code"), s.raw("BillID").alias("_bill"),
    ]).where("_bill != ''").select("claim", "service_date", "code", F.concat("_bill", F.lit("-01")).alias("account"))
    bill = read_table(spark, data_dir, "bill").select(
        F.col("id").alias("bill_id"), F.col("source_claim_number").alias("claim"), F.col("account_number").alias("account")
    )
    loaded = read_table(spark, data_dir, "bill_line").join(bill, "bill_id").select(
        "claim", F.col("date_of_service").alias("service_date"), F.col("cpt_code").alias("code"), "account"
    )
    services = extract.unionByName(loaded).select(
        text_key("claim").alias("claim_number"), "service_date", "code", text_key("account").alias("account")
    ).where("trim(claim_number) != '' and service_date is not null and trim(code) != '' and trim(account) != ''")
    accounts = services.groupBy("claim_number", "service_date", "code").agg(F.array_sort(F.collect_set("account")).alias("accounts"))
    return accounts.where(F.size("accounts") > 1)


def _words(name: str) -> Column:
    """The words of a name in one order, so that first and last name may be swapped; NULL for a blank name."""
    words = F.array_sort(F.filter(F.split(F.upper(name), " "), lambda w: w != ""))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def link_bills_to_providers(spark: SparkSession, data_dir: str, unlinked: int = -1) -> DataFrame:
    """The provider master row behind each imported bill, by tax id and the words of the name."""
    provider = read_table(spark, data_dir, "provider").select(
        "id", F.trim(F.regexp_replace("tax_id", r"-[^-]*\z", "")).alias("_tax"), _words("practice_name").alias("_name")
    )
    known = provider.where("_tax != '' and _name is not null").groupBy("_tax", "_name").agg(
        F.min("id").alias("provider_id"), F.count(F.lit(1)).alias("matches")
    )
    bills = read_table(spark, data_dir, "bill").where(F.col("provider_id") == unlinked).select(
        "id", F.trim("source_provider_tax_id").alias("_tax"), _words("source_provider_name").alias("_name")
    )
    return bills.join(known, ["_tax", "_name"], "left").select(
        "id", "provider_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )


def provider_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers that the last sync added, removed or changed, with both versions side by side."""
    after = read_table(spark, data_dir, "provider", path=table_path(data_dir, "provider_after"))
    return diff_tables(read_table(spark, data_dir, "provider"), after, "id")
