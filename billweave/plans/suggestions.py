"""Likely answers where exact matching finds none."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import text_key
from billweave.operators.lineage import cut_lineage
from billweave.operators.linkage import learn, level
from billweave.operators.spelling import nearest_spellings, shortened_spellings
from billweave.plans.claims import EMPLOYER_ID, SOURCE_CODE, in_scope_claims
from billweave.plans.plain_sql import RECORDS_CTE, sl
from billweave.plans.providers import PROVIDER_COLUMNS, unseen_providers
from billweave.plans.reviews import explain_held_bills
from billweave.sources import read_table


def suggest_held_claims(spark: SparkSession, data_dir: str, source_code: str = SOURCE_CODE, employer_id: int = EMPLOYER_ID) -> DataFrame:
    """Claims whose numbers are one or two typing errors from a number that holds bills back.

    Every held number is listed. It comes with all in-scope claims at the smallest
    distance found, or with NULLs if none is within two errors. Swapped characters
    count as two errors; case and trailing spaces do not matter.
    """
    held = cut_lineage(explain_held_bills(spark, data_dir, source_code, employer_id).select("claim_number"), "held-numbers")
    claims = in_scope_claims(read_table(spark, data_dir, "claim"), source_code, employer_id).select(
        text_key("claim_number").alias("near"), F.col("id").alias("claim_id")
    ).where("near != ''")
    near = nearest_spellings(held.where("claim_number != ''"), claims.select("near").distinct())
    found = near.join(claims, "near").select(F.col("text").alias("claim_number"), "claim_id", F.col("errors").alias("typing_errors"))
    return held.join(found, "claim_number", "left").select("claim_number", "claim_id", "typing_errors")


SUGGEST_HELD_CLAIMS_SQL = f"""WITH {RECORDS_CTE}, scoped AS (
    SELECT id, upper(rtrim(claim_number, ' ')) AS number FROM claim
    WHERE upper(rtrim(source_code, ' ')) = 'EDIWCA' AND employer_id = 7 AND claim_number IS NOT NULL
), held AS (
    SELECT DISTINCT upper({sl('ClaimID')}) AS claim_number FROM records
    WHERE upper({sl('ClaimID')}) NOT IN (SELECT number FROM scoped)
), pairs AS (
    SELECT claim_number, id, levenshtein(claim_number, number) AS errors FROM held, scoped
    WHERE claim_number != '' AND trim(number, ' ') != '' AND levenshtein(claim_number, number) <= 2
)
SELECT h.claim_number, p.id AS claim_id, CAST(p.errors AS INT) AS typing_errors FROM held h LEFT JOIN (
    SELECT * FROM pairs QUALIFY errors = min(errors) OVER (PARTITION BY claim_number)
) p ON p.claim_number = h.claim_number"""


COMMON_KEY = 100  # registry rows that may share a lookup key
LIKELY = 0.5
COMPARED = ["tax_id", "name", "address1", "zip"]
ADDRESS = ["address1", "city", "state", "zip"]


def _marked(c: str) -> Column:
    return F.when(F.col(f"k.{c}") != "", F.concat(F.lit(c + ":"), F.col(f"k.{c}")))


def _lookup_keys() -> Column:
    """What a provider is looked up by: every two and every three of its tax id, address, zip and words of its name."""
    words = F.array_distinct(F.filter(F.split("k.name", " +"), lambda w: w != ""))
    marks = F.array_sort(F.array_compact(F.concat(F.array(*[_marked(c) for c in COMPARED if c != "name"]), words)))
    after = lambda marks, mark: F.filter(marks, lambda m: m > mark)
    joined = lambda marks, mark: F.transform(after(marks, mark), lambda m: F.concat_ws("\n", mark, m))
    twos = F.flatten(F.transform(marks, lambda a: joined(marks, a)))
    threes = F.flatten(F.transform(marks, lambda a: F.flatten(F.transform(
        after(marks, a), lambda b: F.transform(after(marks, b), lambda c: F.concat_ws("\n", a, b, c))))))
    return F.transform(F.concat(twos, threes), lambda key: F.xxhash64(key))


def _near_name_keys() -> Column:
    """The whole address with every spelling of the name that lacks at most one letter."""
    whole = reduce(lambda a, b: a & b, [F.col(f"k.{c}") != "" for c in [*ADDRESS, "name"]])
    keys = F.transform(shortened_spellings(F.col("k.name"), 1), lambda name: F.xxhash64(*[F.col(f"k.{c}") for c in ADDRESS], name))
    return F.when(whole, keys)


def _value_counts(registry: DataFrame) -> DataFrame:
    """``registry`` with the number of its rows that share each compared value, as ``n_<column>``."""
    for c in COMPARED:
        counts = registry.groupBy(F.col(f"k.{c}").alias("_value")).agg(F.count(F.lit(1)).alias(f"n_{c}"))
        registry = registry.join(counts, F.col(f"k.{c}") == F.col("_value")).drop("_value")
    return registry


def match_providers(providers: DataFrame, registry: DataFrame) -> DataFrame:
    """``providers`` (the seven registry columns) with the registry row each one probably repeats and how likely that is.

    Pairs are compared only if they share two of tax id, first address line, zip and the
    words of the name. A combination held by over ``COMMON_KEY`` registry rows
    says too little; there, three have to agree. How much each agreement counts is learned from all these pairs.

    A provider without a tax id is taken for the one registry row at its address whose name is the
    same but for at most one letter. NULLs where nothing reaches ``LIKELY``.
    """
    keys = F.struct(*[F.upper(F.trim(F.coalesce(c, F.lit("")))).alias(c) for c in PROVIDER_COLUMNS])
    new = cut_lineage(providers.select(*PROVIDER_COLUMNS).withColumn("k", keys).withColumn(
        "new_id", F.xxhash64(*PROVIDER_COLUMNS)), "new-providers")
    known = cut_lineage(_value_counts(registry.select("id", keys.alias("k"))), "known-providers")

    listed = cut_lineage(known.select("id", F.explode(F.array_distinct(_lookup_keys())).alias("key")), "provider-keys")
    telling = listed.groupBy("key").count().where(F.col("count") <= COMMON_KEY).select("key")
    asked = new.select("new_id", F.explode(F.array_distinct(_lookup_keys())).alias("key")).join(telling, "key", "left_semi")
    alike = asked.join(listed, "key").select("new_id", "id").distinct()

    # rows that repeat name and address are one entry, so a name held very often stays one row here
    entries = known.groupBy(*[F.col(f"k.{c}").alias(c) for c in [*ADDRESS, "name"]]).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("rows")).select("id", "rows", F.struct(*ADDRESS, "name").alias("k"))
    at_address = new.select("new_id", F.col("k.name").alias("name"), F.explode(_near_name_keys()).alias("key")).join(
        entries.select("id", "rows", F.col("k.name").alias("near"), F.explode(_near_name_keys()).alias("key")), "key"
    ).where(F.levenshtein("name", "near") <= 1).select("new_id", "id", "rows").distinct()
    only = at_address.groupBy("new_id").agg(F.sum("rows").alias("_rows"), F.min("id").alias("only_id")).where("_rows = 1").drop("_rows")

    pairs = alike.union(at_address.select("new_id", "id")).distinct().join(
        new.select("new_id", F.col("k").alias("a")), "new_id").join(known.withColumnRenamed("k", "b"), "id")
    near = lambda a, b: F.levenshtein(a, b) * 4 <= F.least(F.length(a), F.length(b))
    same_town = (F.col("a.city") == F.col("b.city")) & (F.col("a.state") == F.col("b.state"))
    compared = {c: level(F.col(f"a.{c}"), F.col(f"b.{c}"), same_town if c == "zip" else near(F.col(f"a.{c}"), F.col(f"b.{c}"))) for c in COMPARED}
    pairs = cut_lineage(pairs.select("new_id", "id", *[v.alias(c) for c, v in compared.items()], *[f"n_{c}" for c in COMPARED]), "provider-pairs")

    rows = known.count()
    equal = known.agg(*[F.sum(F.when(F.col(f"k.{c}") != "", F.col(f"n_{c}"))).alias(c) for c in COMPARED]).first()
    model = learn(pairs, COMPARED, [(equal[c] or 0) / max(rows, 1) ** 2 for c in COMPARED], rows * new.count())
    score = model.likelihood([F.col(c) for c in COMPARED], [F.col(f"n_{c}") / F.lit(max(rows, 1)) for c in COMPARED])
    best = pairs.select("new_id", "id", score.alias("score")).groupBy("new_id").agg(
        F.max(F.struct("score", (-F.col("id")).alias("_id"))).alias("_best"))
    of_only = pairs.select("new_id", F.col("id").alias("only_id"), score.alias("only_score")).join(only, ["new_id", "only_id"])

    found = new.join(best, "new_id", "left").join(of_only, "new_id", "left")
    certain = (F.col("k.tax_id") == "") & F.col("only_id").isNotNull()
    likely = F.col("_best.score") >= LIKELY
    return found.select(
        *PROVIDER_COLUMNS,
        F.when(certain, F.col("only_id")).when(likely, -F.col("_best._id")).alias("registry_id"),
        F.when(certain, F.greatest("only_score", F.lit(LIKELY))).when(likely, F.col("_best.score")).alias("score"),
    )


def match_new_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers about to be registered, with the registry row each one probably repeats."""
    return match_providers(unseen_providers(spark, data_dir), read_table(spark, data_dir, "provider_registry"))
