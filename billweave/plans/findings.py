"""Searches for what went wrong: payer differences, overlapping stays, unusual codes and shifted scales."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import parse_date, strip_chars, text_key
from billweave.operators.intervals import overlapping_pairs
from billweave.operators.lineage import cut_lineage
from billweave.operators.records import slice_records
from billweave.operators.robust import group_lower_medians
from billweave.plans.plain_sql import RECORDS_CTE, sl, valid_date
from billweave.plans.staging import ExtractSource
from billweave.session import new_run_dir
from billweave.sources import materialize, read_table

REPEATED, LEFT_OUT = "repeated", "left out"


def explaining_lines(differences: DataFrame, lines: DataFrame) -> DataFrame:
    """``bill_id, difference, line_ids, cause``: the one or two lines that add up to a difference.

    ``differences`` has distinct rows ``bill_id, difference``, ``lines`` has
    ``id, bill_id, amount``. One line goes before two, then the lowest ids win. Differences that no lines explain are left out.

    Lines of a bill with equal amounts are first reduced to their two lowest ids.
    Each amount then looks up the one amount that completes it, so pairs of lines are never listed.
    """
    by_amount = lines.where(F.col("amount").isNotNull()).groupBy("bill_id", "amount").agg(F.min("id").alias("lowest"))
    second = lines.join(by_amount, ["bill_id", "amount"]).where(F.col("id") != F.col("lowest")).groupBy("bill_id", "amount").agg(
        F.min("id").alias("second"))
    amounts = cut_lineage(by_amount.join(second, ["bill_id", "amount"], "left"), "line-amounts")
    sides = F.array(F.struct(F.lit(REPEATED).alias("cause"), F.col("difference").alias("total")),
                    F.struct(F.lit(LEFT_OUT).alias("cause"), (-F.col("difference")).alias("total")))
    wanted = differences.select("bill_id", "difference", F.inline(sides))
    one = wanted.join(amounts, (wanted.bill_id == amounts.bill_id) & (F.col("total") == F.col("amount"))).select(
        wanted.bill_id, "difference", "cause", F.array("lowest").alias("line_ids"))

    open_ = wanted.join(one.select("bill_id", "difference"), ["bill_id", "difference"], "left_anti")
    parts = open_.join(amounts, "bill_id").withColumn("rest", (F.col("total") - F.col("amount")).cast("decimal(29,4)"))
    halves = parts.where((F.col("amount") == F.col("rest")) & F.col("second").isNotNull()).select(
        "bill_id", "difference", "cause", F.array("lowest", "second").alias("line_ids"))
    others = amounts.select("bill_id", F.col("amount").cast("decimal(29,4)").alias("rest"), F.col("lowest").alias("other"))
    pairs = parts.where(F.col("amount") < F.col("rest")).join(others, ["bill_id", "rest"]).select(
        "bill_id", "difference", "cause", F.array(F.least("lowest", "other"), F.greatest("lowest", "other")).alias("line_ids"))
    found = one.unionByName(halves).unionByName(pairs)
    best = found.groupBy("bill_id", "difference").agg(F.min(F.struct("line_ids", "cause")).alias("_b"))
    return best.select("bill_id", "difference", "_b.*")


def explain_payer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows that disagree with their bill's lines, with the lines the payer counted twice or left out."""
    statement = read_table(spark, data_dir, "payer_statement").where("allowed is not null and bill_id is not null")
    lines = read_table(spark, data_dir, "bill_line").select("id", "bill_id", F.col("final_allowance").alias("amount"))
    sums = lines.groupBy("bill_id").agg(F.sum("amount").alias("_lines"))
    difference = (F.col("allowed") - F.coalesce("_lines", F.lit(0))).cast("decimal(29,4)")
    differing = cut_lineage(statement.join(sums, "bill_id", "left").select("id", "bill_id", difference.alias("difference")).where(
        "difference != 0"), "payer-differences")
    explained = explaining_lines(differing.select("bill_id", "difference").distinct(), lines)
    return differing.join(explained, ["bill_id", "difference"], "left").select("id", "bill_id", "difference", "line_ids", "cause")


EXPLAIN_PAYER_DIFFERENCES_SQL = """WITH sums AS (
    SELECT bill_id, sum(final_allowance) AS total FROM bill_line GROUP BY bill_id
), differing AS (
    SELECT s.id, s.bill_id, CAST(s.allowed - coalesce(t.total, 0) AS DECIMAL(29,4)) AS difference
    FROM payer_statement s LEFT JOIN sums t ON t.bill_id = s.bill_id
    WHERE s.allowed IS NOT NULL AND s.bill_id IS NOT NULL AND s.allowed != coalesce(t.total, 0)
), sets AS (
    SELECT d.id, 1 AS n, l.id AS a, NULL AS b, l.final_allowance AS total, d.difference FROM differing d JOIN bill_line l ON l.bill_id = d.bill_id
    UNION ALL
    SELECT d.id, 2, l.id, m.id, l.final_allowance + m.final_allowance, d.difference FROM differing d
    JOIN bill_line l ON l.bill_id = d.bill_id JOIN bill_line m ON m.bill_id = d.bill_id AND m.id > l.id
), best AS (
    SELECT * FROM sets WHERE abs(total) = abs(difference) QUALIFY row_number() OVER (PARTITION BY id ORDER BY n, a, b) = 1
)
SELECT d.*, CASE WHEN b.n = 1 THEN [b.a] WHEN b.n = 2 THEN [b.a, b.b] END AS line_ids,
       CASE WHEN b.total = b.difference THEN 'repeated' WHEN b.n > 0 THEN 'left out' END AS cause
FROM differing d LEFT JOIN best b ON b.id = d.id"""


def overlapping_hospital_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of inpatient stays of one claim at different hospitals that share days.

    A stay is all inpatient records of one claim, bill and tax id. A transfer, where one stay begins on the
    day the other ends, is no overlap.
    """
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    records = slice_records(src.lines, [
        text_key(s.raw("ClaimID")).alias("claim"), s.raw("BillID").alias("bill"), strip_chars(s.raw("ProviderTaxID"), "-").alias("tax_id"),
        parse_date(s.raw("AdmissionDate")).alias("_from"), parse_date(s.raw("EOSDate")).alias("_to"), F.upper(s.raw("IPOPFlag")).alias("_flag"),
    ]).where("_flag = 'IP' and _from is not null and _to is not null and trim(claim) != '' and bill != '' and trim(tax_id) != ''")
    stays = cut_lineage(records.groupBy("claim", "bill", "tax_id").agg(
        F.min("_from").alias("begins"), F.max("_to").alias("ends"), F.struct("bill", "tax_id").alias("stay")), "stays")
    pairs = overlapping_pairs(stays, "claim", "begins", "ends", "stay").where("a.bill != b.bill and a.tax_id != b.tax_id")
    in_order = F.col("a.bill") < F.col("b.bill")
    pick = lambda field, a, b: F.when(in_order, F.col(f"{a}.{field}")).otherwise(F.col(f"{b}.{field}"))
    return pairs.select(
        F.col("a.claim").alias("claim_number"),
        pick("bill", "a", "b").alias("first_bill"), pick("tax_id", "a", "b").alias("first_tax_id"),
        pick("bill", "b", "a").alias("second_bill"), pick("tax_id", "b", "a").alias("second_tax_id"),
        F.greatest("a.begins", "b.begins").alias("overlap_from"), F.least("a.ends", "b.ends").alias("overlap_to"),
    )


OVERLAPPING_HOSPITAL_STAYS_SQL = f"""WITH {RECORDS_CTE}, stays AS (
    SELECT upper({sl('ClaimID')}) AS claim, {sl('BillID')} AS bill, replace({sl('ProviderTaxID')}, '-', '') AS tax_id,
           min({valid_date(sl('AdmissionDate'))}) AS begins, max({valid_date(sl('EOSDate'))}) AS ends
    FROM records
    WHERE upper({sl('IPOPFlag')}) = 'IP' AND {valid_date(sl('AdmissionDate'))} IS NOT NULL AND {valid_date(sl('EOSDate'))} IS NOT NULL
    GROUP BY 1, 2, 3
), sound AS (SELECT * FROM stays WHERE trim(claim, ' ') != '' AND bill != '' AND trim(tax_id, ' ') != '' AND begins <= ends)
SELECT a.claim AS claim_number, a.bill AS first_bill, a.tax_id AS first_tax_id, b.bill AS second_bill, b.tax_id AS second_tax_id,
       greatest(a.begins, b.begins) AS overlap_from, least(a.ends, b.ends) AS overlap_to
FROM sound a JOIN sound b ON a.claim = b.claim AND a.bill < b.bill AND a.tax_id != b.tax_id AND a.begins < b.ends AND b.begins < a.ends"""


def usual_codes(bills: DataFrame, support_percent: int = 5, confidence_percent: int = 80) -> DataFrame:
    """``set_codes, usual_code, bills, exceptions`` of every rule that holds for enough of ``bills`` (``codes`` arrays).

    Frequent sets come from Spark's FP-growth. It compares rounded fractions, so it
    searches slightly below the limits and whole numbers decide.
    """
    total = bills.count()
    growth = FPGrowth(itemsCol="codes", minSupport=support_percent / 100 * (1 - 1e-9), minConfidence=1.0)
    sets = growth.fit(bills.select("codes")).freqItemsets if total else None
    if sets is None:
        return bills.sparkSession.createDataFrame([], "set_codes array<string>, usual_code string, bills long, exceptions long")
    sets = cut_lineage(sets.select(F.array_sort("items").alias("codes"), "freq").where(F.col("freq") * 100 >= total * support_percent), "code-sets")
    rules = sets.where(F.size("codes") > 1).select("codes", F.col("freq").alias("_both"), F.explode("codes").alias("usual_code")).select(
        F.array_remove("codes", F.col("usual_code")).alias("set_codes"), "usual_code", "_both")
    known = sets.select(F.col("codes").alias("set_codes"), F.col("freq").alias("bills"))
    usual = rules.join(known, "set_codes").where(F.col("_both") * 100 >= F.col("bills") * confidence_percent)
    return usual.select("set_codes", "usual_code", "bills", (F.col("bills") - F.col("_both")).alias("exceptions"))


def bills_without_usual_code(bills: DataFrame, rules: DataFrame) -> DataFrame:
    """``bill_number, codes, usual_code``: bills that hold a rule's codes but lack the usual one.

    Bills and rules meet on one code of the rule only, its rarest.
    """
    counts = rules.select(F.explode("set_codes").alias("code")).distinct().join(
        bills.select(F.explode("codes").alias("code")).groupBy("code").count(), "code")
    keyed = rules.where("exceptions > 0").select("set_codes", "usual_code", F.explode("set_codes").alias("code")).join(counts, "code").groupBy(
        "set_codes", "usual_code").agg(F.min(F.struct("count", "code")).alias("_k")).select("set_codes", "usual_code", "_k.code")
    held = bills.select("bill_number", F.col("codes").alias("held"), F.explode("codes").alias("code")).join(keyed, "code")
    lacking = (F.size(F.array_except("set_codes", "held")) == 0) & ~F.array_contains("held", F.col("usual_code"))
    return held.where(lacking).select("bill_number", F.col("set_codes").alias("codes"), "usual_code")


def codes_billed_together(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Codes that usually come together on a bill, and how many bills break each pattern.

    The bills that do are written to ``exceptions`` under ``root``: bill number, the codes it holds and the one it lacks.
    """
    root = root or new_run_dir(spark, "codes-together")
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    marked = lambda mark, code: F.when(code != "", F.concat(F.lit(mark), code))
    records = slice_records(src.lines, [
        s.raw("BillID").alias("bill_number"),
        F.array(marked("P:", s.column("ProcedureCodeorServiceCode")), marked("R:", s.raw("ReviewReductionCode01"))).alias("_codes"),
    ]).where("bill_number != ''")
    # NULL stands for a blank code, so that bills without any code still count
    single = records.select("bill_number", F.explode("_codes").alias("code")).distinct()
    bills = materialize(single.groupBy("bill_number").agg(F.collect_list("code").alias("codes")), f"{root}/bill_codes")
    rules = cut_lineage(usual_codes(bills), "code-rules")
    materialize(bills_without_usual_code(bills, rules), f"{root}/exceptions")
    return rules.select(F.array_join("set_codes", " + ").alias("codes"), "usual_code", "bills", "exceptions")


SCALED_COLUMNS = ["units", "charges", "final_allowance"]


def batches_with_shifted_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose units or amounts are a power of ten away from what other batches hold.

    A batch's median is compared with the median of all batches' medians, column by column. Only values above 0 count.
    """
    batch = read_table(spark, data_dir, "bill").where("batch_id is not null").select(F.col("id").alias("bill_id"), "batch_id")
    lines = read_table(spark, data_dir, "bill_line").select("bill_id", *SCALED_COLUMNS).join(batch, "bill_id")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SCALED_COLUMNS])
    values = lines.select("batch_id", F.inline(cells)).where("value > 0")
    medians = cut_lineage(group_lower_medians(values, ["batch_id", "column_name"], "value", "batch_median"), "batch-medians")
    usual = group_lower_medians(medians, ["column_name"], "batch_median", "usual_median")
    shift = F.round(F.log10(F.col("batch_median").cast("double") / F.col("usual_median").cast("double"))).cast("int")
    return medians.join(usual, "column_name").select("batch_id", "column_name", "batch_median", "usual_median", shift.alias("shift")).where("shift != 0")


BATCHES_WITH_SHIFTED_SCALE_SQL = """WITH cells AS (
    UNPIVOT (SELECT b.batch_id, l.units, l.charges, l.final_allowance FROM bill_line l JOIN bill b ON b.id = l.bill_id WHERE b.batch_id IS NOT NULL)
    ON units, charges, final_allowance INTO NAME column_name VALUE value
), medians AS (
    SELECT batch_id, column_name, quantile_disc(value, 0.5) AS batch_median FROM cells WHERE value > 0 GROUP BY ALL
), usual AS (SELECT column_name, quantile_disc(batch_median, 0.5) AS usual_median FROM medians GROUP BY ALL)
SELECT batch_id, column_name, batch_median, usual_median, CAST(round(log10(batch_median / usual_median)) AS INT) AS shift
FROM medians JOIN usual USING (column_name) WHERE round(log10(batch_median / usual_median)) != 0"""
