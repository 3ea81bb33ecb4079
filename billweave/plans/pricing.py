"""Pricing analytics over loaded lines: allowed-ratio outliers and a model
that prices extract lines before review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.functions import fit_width, is_signed_decimal, parse_date, strip_chars
from billweave.operators.records import project_records
from billweave.operators.robust import group_medians
from billweave.plans.staging import ExtractSource
from billweave.sources import read_table

MIN_LINES = 20
DEVIATIONS = 5


def ratio_outliers(lines: DataFrame, min_lines: int = MIN_LINES, k: float = DEVIATIONS) -> DataFrame:
    """Lines whose allowed-to-charged ratio lies more than ``k`` median deviations from their code's median."""
    usable = lines.where((F.col("charges") > 0) & F.col("final_allowance").isNotNull()).select(
        "id", "cpt_code", (F.col("final_allowance").cast("double") / F.col("charges").cast("double")).alias("ratio")
    )
    medians = group_medians(usable, "cpt_code", "ratio", "median_ratio").where(F.col("n") >= min_lines)
    dev = usable.join(medians.select("cpt_code", "median_ratio"), "cpt_code").withColumn(
        "_dev", F.abs(F.col("ratio") - F.col("median_ratio"))
    )
    mad = group_medians(dev, "cpt_code", "_dev", "_mad").select("cpt_code", "_mad")
    flagged = dev.join(mad, "cpt_code").where((F.col("_mad") > 0) & (F.col("_dev") > F.lit(k) * F.col("_mad")))
    return flagged.select("id", "cpt_code", "ratio", "median_ratio")


def line_allowed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded lines whose allowed-to-charged ratio is far from what their procedure code usually gets."""
    return ratio_outliers(read_table(spark, data_dir, "bill_line"))


LINE_ALLOWED_OUTLIERS_SQL = """WITH l AS (
    SELECT id, cpt_code, CAST(final_allowance AS DOUBLE) / CAST(charges AS DOUBLE) AS ratio FROM bill_line
    WHERE charges > 0 AND final_allowance IS NOT NULL
), m AS (SELECT cpt_code, median(ratio) AS median_ratio FROM l GROUP BY 1 HAVING count(*) >= 20),
d AS (SELECT l.*, m.median_ratio, abs(l.ratio - m.median_ratio) AS dev FROM l JOIN m USING (cpt_code)),
mad AS (SELECT cpt_code, median(dev) AS mad FROM d GROUP BY 1)
SELECT d.id, d.cpt_code, d.ratio, d.median_ratio FROM d JOIN mad USING (cpt_code) WHERE mad > 0 AND dev > 5 * mad"""


FEATURES = ["code_ratio", "state_ratio", "provider_ratio", "log_charges", "units"]


PRIOR_LINES = 20.0  # how many lines of average ratio a code, state or provider starts with


def training_lines(bill_line: DataFrame, bill: DataFrame) -> DataFrame:
    """Reviewed lines with their code, charges, units, state and provider, labelled by the allowed ratio."""
    b = bill.select(F.col("id").alias("_bid"), F.col("reviewed_state").alias("state"), F.col("provider").alias("provider"))
    lines = bill_line.join(b, F.col("bill_id") == F.col("_bid"))
    return lines.where((F.col("charges") > 0) & F.col("final_allowance").isNotNull()).select(
        "id",
        F.col("cpt_code").alias("code"),
        F.col("charges").cast("double").alias("charges"),
        F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("units"),
        "state",
        "provider",
        (F.col("final_allowance").cast("double") / F.col("charges").cast("double")).alias("ratio"),
    )


class AllowedModel:
    """Gradient-boosted trees on target-encoded code, state and provider plus charges and units.

    The label is the allowed-to-charged ratio, so predictions scale with the
    charge; the predicted allowed amount is ``charges * ratio``.
    """

    def __init__(self, max_iter: int = 30, max_depth: int = 5, seed: int = 7):
        self.max_iter, self.max_depth, self.seed = max_iter, max_depth, seed

    def fit(self, train: DataFrame) -> "AllowedModel":
        from pyspark.ml import Pipeline
        from pyspark.ml.feature import VectorAssembler
        from pyspark.ml.regression import GBTRegressor

        self.prior = float(train.agg(F.avg("ratio")).first()[0] or 0.0)
        self.sums = {
            key: train.groupBy(key).agg(F.sum("ratio").alias("_sum"), F.count(F.lit(1)).alias("_lines"))
            for key in ("code", "state", "provider")
        }
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        gbt = GBTRegressor(labelCol="ratio", featuresCol="features", maxIter=self.max_iter, maxDepth=self.max_depth, seed=self.seed)
        self.model = Pipeline(stages=[assembler, gbt]).fit(self._features(train, training=True))
        return self

    def _features(self, df: DataFrame, training: bool = False) -> DataFrame:
        """Mean ratio of the lines with the same code, state and provider; a training line's own ratio stays out."""
        out = df
        for key, sums in self.sums.items():
            own, one = (F.col("ratio"), F.lit(1)) if training else (F.lit(0.0), F.lit(0))
            mean = (F.col("_sum") - own + self.prior * PRIOR_LINES) / (F.col("_lines") - one + PRIOR_LINES)
            out = out.join(sums, key, "left").withColumn(f"{key}_ratio", F.coalesce(mean, F.lit(self.prior))).drop("_sum", "_lines")
        return out.withColumn("log_charges", F.log1p(F.greatest(F.col("charges"), F.lit(0.0))))

    def price(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_ratio`` and ``predicted_allowed`` (never negative)."""
        scored = self.model.transform(self._features(df))
        ratio = F.greatest(F.col("prediction"), F.lit(0.0))
        return scored.withColumn("predicted_ratio", ratio).withColumn("predicted_allowed", F.col("charges") * ratio).drop(
            "features", "prediction"
        )


def extract_lines_to_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract's records as lines to price: code, charges, units, state and provider tax id."""
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    recs = project_records(
        src.lines,
        [
            strip_chars(s.raw("OriginalProcedureCode"), "-").alias("code"),
            s.amount("Charges").cast("double").alias("charges"),
            F.coalesce(s.amount("NumberDone").cast("double"), F.lit(0.0)).alias("units"),
            s.raw("ReviewStateClaim").alias("state"),
            fit_width(strip_chars(s.raw("ProviderTaxID"), "-"), 9).alias("provider"),
            s.amount("RecommendedAllowance").cast("double").alias("reviewed_allowed"),
        ],
        keep_key=True,
    )
    return recs


def allowed_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every loaded, reviewed line and price every line of the extract before review.

    Returns one row per extract record with the predicted allowed amount next
    to the amount the review later allowed; the prediction is NULL where the
    charges are unreadable.
    """
    train = training_lines(read_table(spark, data_dir, "bill_line"), read_table(spark, data_dir, "bill"))
    model = AllowedModel().fit(train)
    lines = extract_lines_to_price(spark, data_dir)
    priced = model.price(lines.where(F.col("charges").isNotNull())).unionByName(
        lines.where(F.col("charges").isNull()), allowMissingColumns=True
    )
    return priced.select(
        "source_file", "line_no", "code", "charges", "units", "state", "provider",
        "predicted_ratio", "predicted_allowed", "reviewed_allowed",
    )


FULL_YEARS = (2018, 2024)  # the years that the extract covers from January to December


def project_totals(paid: DataFrame, first: int, last: int) -> DataFrame:
    """``injury_year, age, projected, total_allowed`` from sums by ``injury_year, age, allowed``.

    Totals run up with age. Ages that lie after ``last`` are projected: each grows by the factor by which the totals
    of all earlier injury years grew at that age. The grid has one row per year and age, so its windows are tiny.
    """
    years = F.sequence(F.lit(first), F.lit(last))
    grid = paid.sparkSession.range(1).select(F.explode(years).alias("injury_year")).select(
        "injury_year", F.explode(F.sequence(F.lit(0), F.lit(last - first))).alias("age"))
    early = paid.withColumn("age", F.greatest("age", F.lit(0))).groupBy("injury_year", "age").agg(F.sum("allowed").alias("allowed"))
    of_year = Window.partitionBy("injury_year").orderBy("age")
    known = grid.join(early, ["injury_year", "age"], "left").select(
        "injury_year", "age", (F.col("injury_year") + F.col("age") > last).alias("projected"),
        F.sum(F.coalesce("allowed", F.lit(0))).over(of_year).cast("double").alias("total")
    ).withColumn("before", F.lag("total").over(of_year))
    growth = known.groupBy("age").agg(
        F.sum(F.when(~F.col("projected"), F.col("total"))).alias("_now"), F.sum(F.when(~F.col("projected"), F.col("before"))).alias("_before"))
    factor = F.when(F.col("_before") != 0, F.col("_now") / F.col("_before")).otherwise(1.0)
    steps = F.collect_list(F.when(F.col("projected"), F.col("factor")).otherwise(F.col("total"))).over(of_year)
    settled = F.last(F.when(~F.col("projected"), F.size("steps")), ignorenulls=True).over(of_year)
    rows = known.join(growth.select("age", factor.alias("factor")), "age").withColumn("steps", steps).withColumn("settled", settled)
    grown = F.aggregate(F.slice("steps", F.col("settled") + 1, F.size("steps") - F.col("settled")), F.element_at("steps", F.col("settled")), lambda t, f: t * f)
    return rows.select("injury_year", "age", "projected", grown.alias("total_allowed"))


def project_claim_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the injuries of each year cost up to each age, projected where the extract ends.

    Services dated before the year of injury count as age 0.
    """
    src = ExtractSource(spark, data_dir)
    s = src.slicer()
    allowed = s.raw("RecommendedAllowance")
    first, last = FULL_YEARS
    records = project_records(src.lines, [
        F.year(parse_date(s.raw("ClaimantDateofInjury"))).alias("injury_year"), F.year(s.column("DateofService")).alias("_served"),
        F.when(is_signed_decimal(allowed), allowed.try_cast("decimal(23,11)")).alias("allowed"),
    ]).where(F.col("injury_year").between(first, last) & F.col("_served").between(first, last))
    paid = records.groupBy("injury_year", (F.col("_served") - F.col("injury_year")).alias("age")).agg(F.sum("allowed").alias("allowed"))
    return project_totals(paid, first, last)
