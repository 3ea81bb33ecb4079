"""Reports over the landed extract: line accounting, duplicates, volumes and code statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.functions import fit_width, parse_date, strip_chars
from billweave.operators.lineage import cut_lineage
from billweave.operators.records import (
    LINE_KEY,
    line_counts,
    project_records,
    record_text_key,
    redelivered_lines,
)
from billweave.plans.plain_sql import (
    RECORDS_CTE,
    amount,
    header_ctes,
    sl,
    totals_cte,
    valid_date,
)
from billweave.plans.staging import ExtractSource, bill_totals, stage_header
from billweave.sources import read_table

WIDE = "decimal(29,4)"


def _records(spark, data_dir, cols):
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    return project_records(src.lines, [c(s) for c in cols], keep_key=True)


def drop_blank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: distinct lines, kept records and dropped blank lines."""
    return line_counts(ExtractSource(spark, data_dir).lines)


DROP_BLANK_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE value IS NOT NULL AND length(rtrim(value, ' ')) > 0) AS records,
       count(*) FILTER (WHERE value IS NULL OR length(rtrim(value, ' ')) = 0) AS dropped
FROM lines GROUP BY source_file"""


def duplicate_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record texts on two or more lines (trailing spaces and a final carriage return ignored).

    Texts are told apart by their SHA-256 digests, so the record text itself
    is never shuffled.
    """
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    recs = project_records(
        src.lines,
        [F.unhex(F.sha2(record_text_key(), 256)).alias("_digest"), s.raw("BillID").alias("bill_number"),
         s.raw("BillIDSequenceID").alias("sequence_id")],
        keep_key=True,
    )
    grouped = recs.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct("source_file", "line_no", "bill_number", "sequence_id")).alias("_first"),
    )
    return grouped.where(F.col("occurrences") >= 2).select(
        F.col("_first.bill_number").alias("bill_number"),
        F.col("_first.sequence_id").alias("sequence_id"),
        "occurrences",
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
    )


DUPLICATE_EXTRACT_RECORDS_SQL = f"""WITH {RECORDS_CTE}, keyed AS (
    SELECT source_file, line_no, rtrim(regexp_replace(rtrim(value, ' '), '\\r$', ''), ' ') AS txt,
           {sl('BillID')} AS bill_number, {sl('BillIDSequenceID')} AS sequence_id
    FROM records
)
SELECT r.bill_number, r.sequence_id, r.n AS occurrences, r.source_file AS first_file, r.line_no AS first_line_no
FROM (
    SELECT txt, count(*) AS n,
           arg_min(bill_number, struct_pack(f := source_file, l := line_no)) AS bill_number,
           arg_min(sequence_id, struct_pack(f := source_file, l := line_no)) AS sequence_id,
           min(struct_pack(f := source_file, l := line_no)).f AS source_file,
           min(struct_pack(f := source_file, l := line_no)).l AS line_no
    FROM keyed GROUP BY txt HAVING count(*) >= 2
) r"""


def redelivered_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines landed more than once, surplus rows, and lines whose copies disagree."""
    return redelivered_lines(ExtractSource(spark, data_dir).lines)


REDELIVERED_EXTRACT_LINES_SQL = """WITH per_line AS (
    SELECT source_file, line_no, count(*) AS n, count(DISTINCT coalesce(value, chr(0) || 'null')) AS v
    FROM extract_lines GROUP BY source_file, line_no
)
SELECT source_file, count(*) AS repeated_lines, sum(n - 1)::BIGINT AS extra_rows,
       count(*) FILTER (WHERE v > 1) AS conflicting_lines
FROM per_line WHERE n > 1 GROUP BY source_file"""


def record_count_per_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per bill number, plus a NULL-keyed row with the total (one rollup)."""
    recs = _records(spark, data_dir, [lambda s: s.raw("BillID").alias("bill_number")])
    return recs.rollup("bill_number").agg(F.count(F.lit(1)).alias("records"))


RECORD_COUNT_PER_BILL_SQL = f"""WITH {RECORDS_CTE}
SELECT {sl('BillID')} AS bill_number, count(*) AS records FROM records GROUP BY ROLLUP (1)"""


def bill_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bill number: records and summed charges and allowed from the staged detail."""
    src = ExtractSource(spark, data_dir)
    t = bill_totals(src.lines, src.slicer())
    return t.select(
        F.col("BillID").alias("bill_number"),
        "records",
        F.col("total_charges").cast("decimal(19,4)").alias("total_charges"),
        F.col("total_allowed").cast("decimal(19,4)").alias("total_allowed"),
    )


BILL_SOURCE_TOTALS_SQL = f"""WITH {RECORDS_CTE}, {totals_cte()}
SELECT BillID AS bill_number, records, CAST(total_charges AS DECIMAL(19,4)) AS total_charges,
       CAST(total_allowed AS DECIMAL(19,4)) AS total_allowed FROM totals"""


def extract_bills_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target bills whose control number appears again as a bill number in this extract."""
    recs = _records(spark, data_dir, [lambda s: s.raw("BillID").alias("bill_number")])
    counts = recs.groupBy("bill_number").agg(F.count(F.lit(1)).alias("records"))
    bill = read_table(spark, data_dir, "bill")
    joined = bill.join(counts, F.trim(bill["control_number"]) == counts["bill_number"], "inner")
    return joined.select("id", "account_number", "batch_id", "records")


EXTRACT_BILLS_ALREADY_LOADED_SQL = f"""WITH {RECORDS_CTE}, counts AS (
    SELECT {sl('BillID')} AS bill_number, count(*) AS records FROM records GROUP BY 1
)
SELECT b.id, b.account_number, b.batch_id, c.records
FROM bill b JOIN counts c ON trim(b.control_number, ' ') = c.bill_number"""


def _tax_id(s):
    return fit_width(strip_chars(s.raw("ProviderTaxID"), "-"), 9)


def provider_bill_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider tax id: distinct bills, records, charges and allowed."""
    recs = _records(
        spark,
        data_dir,
        [
            lambda s: _tax_id(s).alias("tax_id"),
            lambda s: s.raw("BillID").alias("bill_number"),
            lambda s: s.amount("Charges").alias("_c"),
            lambda s: s.amount("RecommendedAllowance").alias("_a"),
        ],
    )
    return recs.groupBy("tax_id").agg(
        F.countDistinct("bill_number").alias("bills"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_c").cast(WIDE).alias("total_charges"),
        F.sum("_a").cast(WIDE).alias("total_allowed"),
    )


PROVIDER_BILL_VOLUME_SQL = f"""WITH {RECORDS_CTE}
SELECT left(replace({sl('ProviderTaxID')}, '-', ''), 9) AS tax_id, count(DISTINCT {sl('BillID')}) AS bills,
       count(*) AS records, CAST(sum({amount(sl('Charges'))}) AS DECIMAL(29,4)) AS total_charges,
       CAST(sum({amount(sl('RecommendedAllowance'))}) AS DECIMAL(29,4)) AS total_allowed
FROM records GROUP BY 1"""


def _code(s):
    return strip_chars(s.raw("ProcedureCodeorServiceCode"), "-")


def _code_amounts(spark, data_dir):
    return _records(
        spark,
        data_dir,
        [
            lambda s: _code(s).alias("code"),
            lambda s: s.amount("Charges").alias("_c"),
            lambda s: s.amount("RecommendedAllowance").alias("_a"),
        ],
    )


def procedure_reduction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure code: lines, charged, allowed and the share of charges reduced in review."""
    agg = _code_amounts(spark, data_dir).groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_c").cast(WIDE).alias("total_charges"),
        F.sum("_a").cast(WIDE).alias("total_allowed"),
    )
    rate = F.when(
        F.col("total_charges").isNotNull() & (F.col("total_charges") != 0),
        F.lit(1.0) - F.col("total_allowed").cast("double") / F.col("total_charges").cast("double"),
    )
    return agg.withColumn("reduction_rate", rate)


PROCEDURE_REDUCTION_STATS_SQL = f"""WITH {RECORDS_CTE}, agg AS (
    SELECT replace({sl('ProcedureCodeorServiceCode')}, '-', '') AS code, count(*) AS lines,
           CAST(sum({amount(sl('Charges'))}) AS DECIMAL(29,4)) AS total_charges,
           CAST(sum({amount(sl('RecommendedAllowance'))}) AS DECIMAL(29,4)) AS total_allowed
    FROM records GROUP BY 1
)
SELECT *, CASE WHEN total_charges <> 0 THEN 1 - CAST(total_allowed AS DOUBLE) / CAST(total_charges AS DOUBLE) END
       AS reduction_rate FROM agg"""


def top_procedure_codes_by_allowed(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` procedure codes with the largest total allowed; ties by code."""
    agg = _code_amounts(spark, data_dir).groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_a").cast(WIDE).alias("total_allowed")
    )
    order = [F.col("total_allowed").desc_nulls_last(), F.col("code").asc()]
    top = agg.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "code", "lines", "total_allowed"
    )


TOP_PROCEDURE_CODES_BY_ALLOWED_SQL = f"""WITH {RECORDS_CTE}, agg AS (
    SELECT replace({sl('ProcedureCodeorServiceCode')}, '-', '') AS code, count(*) AS lines,
           CAST(sum({amount(sl('RecommendedAllowance'))}) AS DECIMAL(29,4)) AS total_allowed
    FROM records GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_allowed DESC NULLS LAST, code) AS INT) AS rank, code, lines, total_allowed
FROM agg ORDER BY total_allowed DESC NULLS LAST, code LIMIT 20"""


def monthly_allowed_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and allowed amounts per review state and month of service."""
    recs = _records(
        spark,
        data_dir,
        [
            lambda s: s.raw("ReviewStateClaim").alias("state"),
            lambda s: F.trunc(parse_date(s.raw("DateofService"), "valid"), "month").alias("month"),
            lambda s: s.amount("RecommendedAllowance").alias("_a"),
        ],
    )
    return recs.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_a").cast(WIDE).alias("total_allowed")
    )


MONTHLY_ALLOWED_BY_STATE_SQL = f"""WITH {RECORDS_CTE}
SELECT {sl('ReviewStateClaim')} AS state, CAST(date_trunc('month', {valid_date(sl('DateofService'))}) AS DATE) AS month,
       count(*) AS lines, CAST(sum({amount(sl('RecommendedAllowance'))}) AS DECIMAL(29,4)) AS total_allowed
FROM records GROUP BY 1, 2"""


def _bill_file_records(spark, data_dir):
    recs = _records(
        spark,
        data_dir,
        [lambda s: s.raw("BillID").alias("bill_number"), lambda s: s.raw("BillIDSequenceID").alias("sequence_id")],
    )
    return recs.where(F.col("bill_number") != "")


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered in a later file than the first file carrying their bill.

    The first file per bill comes from an aggregate joined back, not a window,
    so a bill with very many lines is not pulled into one task.
    """
    recs = _bill_file_records(spark, data_dir)
    first = recs.groupBy("bill_number").agg(F.min("source_file").alias("first_file"))
    joined = recs.join(first, "bill_number")
    return joined.where(F.col("source_file") > F.col("first_file")).select(
        "source_file", "line_no", "bill_number", "sequence_id", "first_file"
    )


LATE_ARRIVING_LINES_SQL = f"""WITH {RECORDS_CTE}, r AS (
    SELECT source_file, line_no, {sl('BillID')} AS bill_number, {sl('BillIDSequenceID')} AS sequence_id FROM records
), f AS (SELECT bill_number, min(source_file) AS first_file FROM r WHERE bill_number <> '' GROUP BY 1)
SELECT r.source_file, r.line_no, r.bill_number, r.sequence_id, f.first_file
FROM r JOIN f USING (bill_number) WHERE r.source_file > f.first_file"""


def split_bill_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills whose records lie in two or more delivered files."""
    recs = _bill_file_records(spark, data_dir)
    agg = recs.groupBy("bill_number").agg(
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )
    return agg.where(F.col("files") >= 2)


SPLIT_BILL_ACROSS_FILES_SQL = f"""WITH {RECORDS_CTE}, r AS (
    SELECT source_file, {sl('BillID')} AS bill_number FROM records
)
SELECT bill_number, count(DISTINCT source_file) AS files, count(*) AS records,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM r WHERE bill_number <> '' GROUP BY 1 HAVING count(DISTINCT source_file) >= 2"""


WINDOW_END = "2025-02-28"


def header_date_anomalies(spark: SparkSession, data_dir: str, window_end: str = WINDOW_END) -> DataFrame:
    """Headers whose dates are out of order or after the extract window."""
    src = ExtractSource(spark, data_dir)
    h = stage_header(src.lines, src.slicer())
    flags = h.select(
        "BillID",
        F.coalesce(F.col("EOSDate") < F.col("BOSDate"), F.lit(False)).alias("service_reversed"),
        F.coalesce(F.col("DateReceived1") < F.col("DateBilled"), F.lit(False)).alias("received_before_billed"),
        F.coalesce(F.col("BillIDDate") > F.lit(window_end).cast("date"), F.lit(False)).alias("after_window"),
    )
    return flags.where(F.col("service_reversed") | F.col("received_before_billed") | F.col("after_window"))


HEADER_DATE_ANOMALIES_SQL = f"""WITH {header_ctes()}, f AS (
    SELECT BillID, coalesce(EOSDate < BOSDate, false) AS service_reversed,
           coalesce(DateReceived1 < DateBilled, false) AS received_before_billed,
           coalesce(BillIDDate > DATE '2025-02-28', false) AS after_window
    FROM headers
)
SELECT * FROM f WHERE service_reversed OR received_before_billed OR after_window"""


def conflicting_bill_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill numbers whose records disagree on a header field and so give several headers."""
    src = ExtractSource(spark, data_dir, use_layout=True)
    s = src.slicer()
    headers = stage_header(src.lines, s).groupBy("BillID").agg(F.count(F.lit(1)).alias("headers"))
    multi = headers.where(F.col("headers") >= 2)
    recs = project_records(src.lines, [s.raw("BillID").alias("BillID")], keep_key=False)
    counts = recs.join(multi.select("BillID"), "BillID", "left_semi").groupBy("BillID").agg(
        F.count(F.lit(1)).alias("records")
    )
    return multi.join(counts, "BillID").select("BillID", "headers", "records")


CONFLICTING_BILL_HEADERS_SQL = f"""WITH {header_ctes()}, h AS (
    SELECT BillID, count(*) AS headers FROM headers GROUP BY 1 HAVING count(*) >= 2
), c AS (SELECT {sl('BillID')} AS BillID, count(*) AS records FROM records GROUP BY 1)
SELECT h.BillID, h.headers, c.records FROM h JOIN c USING (BillID)"""


def approx_distinct_claimants_by_provider(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per provider tax id: exact record count and an estimate of its distinct claims."""
    recs = _records(
        spark,
        data_dir,
        [lambda s: _tax_id(s).alias("tax_id"), lambda s: F.upper(s.raw("ClaimID")).alias("_claim")],
    )
    return recs.groupBy("tax_id").agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("_claim", rsd).alias("claims")
    )


def approx_heavy_procedure_codes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Procedure codes making up at least ``share`` of the extract's records."""
    recs = _records(spark, data_dir, [lambda s: _code(s).alias("code")])
    counts = cut_lineage(recs.groupBy("code").agg(F.count(F.lit(1)).alias("records")), "code-counts")
    total = counts.agg(F.sum("records")).first()[0] or 0
    return counts.where(F.col("records") >= share * total).withColumn("share", F.col("records") / F.lit(float(total or 1)))


APPROX_HEAVY_PROCEDURE_CODES_SQL = f"""WITH {RECORDS_CTE}, c AS (
    SELECT replace({sl('ProcedureCodeorServiceCode')}, '-', '') AS code, count(*) AS records FROM records GROUP BY 1
)
SELECT code, records, records / (SELECT sum(records) FROM c) AS share FROM c
WHERE records >= 0.01 * (SELECT sum(records) FROM c)"""


def received_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of days from service start to receipt, per form type."""
    src = ExtractSource(spark, data_dir)
    h = stage_header(src.lines, src.slicer())
    lags = h.where(F.col("DateReceived1").isNotNull() & F.col("BOSDate").isNotNull()).select(
        "form_type", F.datediff("DateReceived1", "BOSDate").alias("lag")
    )
    q = F.percentile_approx("lag", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = lags.groupBy("form_type").agg(F.count(F.lit(1)).alias("headers"), q.alias("_q"))
    return agg.select(
        "form_type", "headers", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]
    )


def changed_loaded_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded bills that reappear in the extract with totals that now differ."""
    src = ExtractSource(spark, data_dir)
    totals = bill_totals(src.lines, src.slicer())
    bill = read_table(spark, data_dir, "bill")
    j = bill.join(totals, bill["control_number"] == totals["BillID"], "inner").select(
        bill["id"], bill["control_number"], bill["total_charges"], bill["total_allowed"],
        totals["total_charges"].cast(WIDE).alias("_sc"), totals["total_allowed"].cast(WIDE).alias("_sa"),
    )
    return j.where(
        ~F.col("total_charges").eqNullSafe(F.col("_sc")) | ~F.col("total_allowed").eqNullSafe(F.col("_sa"))
    ).select(
        "id", "control_number", F.col("total_charges").alias("bill_charges"), F.col("_sc").alias("source_charges"),
        F.col("total_allowed").alias("bill_allowed"), F.col("_sa").alias("source_allowed"),
    )


CHANGED_LOADED_BILLS_SQL = f"""WITH {RECORDS_CTE}, {totals_cte()}
SELECT b.id, b.control_number, b.total_charges AS bill_charges, CAST(t.total_charges AS DECIMAL(29,4)) AS source_charges,
       b.total_allowed AS bill_allowed, CAST(t.total_allowed AS DECIMAL(29,4)) AS source_allowed
FROM bill b JOIN totals t ON b.control_number = t.BillID
WHERE b.total_charges IS DISTINCT FROM t.total_charges OR b.total_allowed IS DISTINCT FROM t.total_allowed"""
