"""Provider registry sync: providers named on bill headers, the unseen ones,
their per-tax-id suffixes, and publication to the provider master.

Registry widths: name 100 (first + ' ' + last), address lines 50, city 15,
state 2, zip 5, tax id 9 (hyphens removed). Text compares ignoring case and
trailing spaces; registry rows match on name, first address line and tax id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.functions import compose_text, fit_width, format_suffix, space_key, strip_chars, text_key
from billweave.operators.audit import missing_values
from billweave.operators.dedup import distinct_by_key
from billweave.operators.graph import key_components
from billweave.operators.ids import next_id_after, number_rows, sort_key
from billweave.operators.records import slice_records
from billweave.plans.plain_sql import RECORDS_CTE, sl
from billweave.plans.staging import ExtractSource
from billweave.session import new_run_dir
from billweave.sources import TableSet, read_table

PROVIDER_COLUMNS = ["name", "address1", "address2", "city", "state", "zip", "tax_id"]
MATCH_COLUMNS = ["name", "address1", "tax_id"]
NEW_PROVIDER_STATUS = 9
LOOKUP_TAX_ID = "190000001"


def header_providers(lines: DataFrame, slicer) -> DataFrame:
    """The seven registry columns of the provider named on each record."""
    first, last = slicer.raw("ProviderFirstName"), slicer.raw("ProviderLastName")
    cols = [
        fit_width(compose_text(first, F.lit(" "), last), 100).alias("name"),
        fit_width(slicer.raw("ProviderAddress1"), 50).alias("address1"),
        fit_width(slicer.raw("ProviderAddress2"), 50).alias("address2"),
        fit_width(slicer.raw("ProviderCity"), 15).alias("city"),
        fit_width(slicer.raw("ProviderState"), 2).alias("state"),
        fit_width(slicer.raw("ProviderZipCode"), 5).alias("zip"),
        fit_width(strip_chars(slicer.raw("ProviderTaxID"), "-"), 9).alias("tax_id"),
    ]
    return slice_records(lines, cols)


def providers_from_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The seven registry columns from staged record columns (one row per record), after the columns ``keep``."""
    return records.select(
        *(keep or []),
        fit_width(compose_text("ProviderFirstName", F.lit(" "), "ProviderLastName"), 100).alias("name"),
        fit_width("ProviderAddress1", 50).alias("address1"),
        fit_width("ProviderAddress2", 50).alias("address2"),
        fit_width("ProviderCity", 15).alias("city"),
        fit_width("ProviderState", 2).alias("state"),
        fit_width("ProviderZipCode", 5).alias("zip"),
        fit_width("ProviderTaxID", 9).alias("tax_id"),
    )


def distinct_providers(providers: DataFrame) -> DataFrame:
    """One row per provider under the case- and trailing-space-blind comparison."""
    return distinct_by_key(providers, PROVIDER_COLUMNS)


def unseen(providers: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct providers with no registry row of equal name, address 1 and tax id."""
    known = registry.select(*[text_key(c).alias(f"_r_{c}") for c in MATCH_COLUMNS])
    cond = [text_key(providers[c]) == F.col(f"_r_{c}") for c in MATCH_COLUMNS]
    return providers.join(known, cond, "left_anti")


def _sources(spark, data_dir):
    src = ExtractSource(spark, data_dir)
    return distinct_providers(header_providers(src.lines, src.slicer()))


def distinct_header_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct providers named on the extract's bill headers, cut to registry widths."""
    return _sources(spark, data_dir)


def _provider_sql():
    name = f"left({sl('ProviderFirstName')} || ' ' || {sl('ProviderLastName')}, 100)"
    cols = [
        f"{name} AS name",
        f"left({sl('ProviderAddress1')}, 50) AS address1",
        f"left({sl('ProviderAddress2')}, 50) AS address2",
        f"left({sl('ProviderCity')}, 15) AS city",
        f"left({sl('ProviderState')}, 2) AS state",
        f"left({sl('ProviderZipCode')}, 5) AS zip",
        f"left(replace({sl('ProviderTaxID')}, '-', ''), 9) AS tax_id",
    ]
    keys = ", ".join(f"upper(rtrim({c}, ' '))" for c in PROVIDER_COLUMNS)
    pack = ", ".join(f"{c} := {c}" for c in PROVIDER_COLUMNS)
    unpack = ", ".join(f"r.{c} AS {c}" for c in PROVIDER_COLUMNS)
    return f"""hp AS (
    SELECT {', '.join(cols)} FROM records
), providers AS (
    SELECT {unpack} FROM (SELECT min(struct_pack({pack})) AS r FROM hp GROUP BY {keys})
)"""


PROVIDER_PARTS_CTE = _provider_sql()
PROVIDERS_CTE = f"{RECORDS_CTE}, {PROVIDER_PARTS_CTE}"
UNSEEN_CTE = """unseen AS (
    SELECT p.* FROM providers p WHERE NOT EXISTS (
        SELECT 1 FROM provider_registry r
        WHERE upper(rtrim(r.name, ' ')) = upper(rtrim(p.name, ' ')) AND upper(rtrim(r.address1, ' ')) = upper(rtrim(p.address1, ' '))
          AND upper(rtrim(r.tax_id, ' ')) = upper(rtrim(p.tax_id, ' ')))
)"""
DISTINCT_HEADER_PROVIDERS_SQL = f"WITH {PROVIDERS_CTE}\nSELECT * FROM providers"


def unseen_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers on the extract's headers that the registry does not hold yet."""
    return unseen(_sources(spark, data_dir), read_table(spark, data_dir, "provider_registry"))


UNSEEN_PROVIDERS_SQL = f"""WITH {PROVIDERS_CTE}, {UNSEEN_CTE}
SELECT * FROM unseen"""


def base_suffixes(provider: DataFrame) -> DataFrame:
    """Per tax id prefix of the master's keys ``<tax_id>-<suffix>``: the next free suffix number."""
    parts = provider.select(
        F.regexp_extract("tax_id", r"^(.*)-([^-]*)$", 1).alias("_prefix"),
        F.regexp_extract("tax_id", r"^(.*)-([^-]*)$", 2).alias("_suffix"),
        F.col("tax_id").contains("-").alias("_keyed"),
    )
    numeric = parts.where(F.col("_keyed") & F.col("_suffix").rlike("^[0-9]+$"))
    return numeric.groupBy(F.col("_prefix").alias("_base_tax_id")).agg(
        (F.max(F.col("_suffix").try_cast("int")) + 1).alias("base_suffix")
    )


def with_suffixes(new_rows: DataFrame, provider: DataFrame, order_by: list, bases: DataFrame | None = None, turn: str | None = None) -> DataFrame:
    """Give new registry rows consecutive suffixes per tax id from each tax id's base.

    The rank within a tax id comes from the distributed numbering operator, so
    a tax id holding a large share of the providers is not ranked in one task.
    Rows of a later ``turn`` go on from the largest suffix that the earlier ones left.
    """
    bases = bases if bases is not None else base_suffixes(provider)
    ranked = number_rows(new_rows, order_by=order_by, id_col="_rank", group_by=["tax_id"])
    joined = ranked.join(bases, ranked["tax_id"] == bases["_base_tax_id"], "left")
    base, place = F.coalesce(F.col("base_suffix"), F.lit(0)), F.col("_rank") - 1
    if turn:
        earlier = F.min("_rank").over(Window.partitionBy("tax_id", turn)) - 1
        # suffixes have four digits, so none that is given here passes 9999
        base, place = F.greatest(base, F.least(base + earlier, F.lit(10_000))), place - earlier
    n = base + place
    return joined.withColumn("suffix", format_suffix(n)).drop("_rank", "_base_tax_id", "base_suffix")


def sync_registry(providers: DataFrame, registry: DataFrame, provider: DataFrame, turn: str | None = None) -> DataFrame:
    """Next registry: old rows marked old, unseen providers added as new with ids and suffixes.

    With ``turn``, a column of ``providers``, the result is that of one sync per turn. New rows keep their turn.
    """
    turns = [turn] if turn else []
    old = registry.withColumn("is_new", F.lit(0))
    fresh = unseen(providers, registry)
    if turn:  # a later sync finds in the registry what an earlier one added
        first = F.min(turn).over(Window.partitionBy(*[text_key(c) for c in MATCH_COLUMNS]))
        fresh = fresh.withColumn("_first", first).where(F.col(turn) == F.col("_first")).drop("_first")
    start = next_id_after(registry)
    numbered = number_rows(fresh, order_by=sort_key([*turns, *PROVIDER_COLUMNS]), id_col="id", start=start)
    suffixed = with_suffixes(numbered, provider, order_by=["id"], turn=turn)
    new = suffixed.select(
        "id", "tax_id", "name", F.lit(None).cast("string").alias("last_name"),
        F.lit(None).cast("string").alias("first_name"), "address1", "address2", "city", "state", "zip",
        "suffix", F.lit(1).alias("is_new"), *turns,
    )
    return old.unionByName(new, allowMissingColumns=True)


def sync_provider_registry(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compute and write the next provider registry version."""
    ts = TableSet.open_from(spark, root or new_run_dir(spark, "registry"), data_dir, ["provider_registry", "provider"])
    nxt = sync_registry(_sources(spark, data_dir), ts.read("provider_registry"), ts.read("provider"))
    ts.replace("provider_registry", nxt)
    ts.commit("provider registry sync")
    return ts.read("provider_registry")


def _new_registry_rows(spark, data_dir):
    return read_table(spark, data_dir, "provider_registry").where(F.col("is_new") == 1)


def provider_base_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting suffix for each tax id among the registry's new providers."""
    new = _new_registry_rows(spark, data_dir)
    counts = new.groupBy("tax_id").agg(F.count(F.lit(1)).alias("new_rows"))
    bases = base_suffixes(read_table(spark, data_dir, "provider"))
    joined = counts.join(bases, counts["tax_id"] == bases["_base_tax_id"], "left")
    return joined.select("tax_id", "new_rows", F.coalesce("base_suffix", F.lit(0)).cast("int").alias("base_suffix"))


_BASES_CTE = """bases AS (
    SELECT regexp_extract(tax_id, '^(.*)-([^-]*)$', 1) AS prefix,
           max(TRY_CAST(regexp_extract(tax_id, '^(.*)-([^-]*)$', 2) AS INT)) + 1 AS base_suffix
    FROM provider WHERE contains(tax_id, '-') AND regexp_full_match(regexp_extract(tax_id, '^(.*)-([^-]*)$', 2), '[0-9]+')
    GROUP BY 1
)"""

PROVIDER_BASE_SUFFIX_SQL = f"""WITH {_BASES_CTE}
SELECT r.tax_id, count(*) AS new_rows, CAST(coalesce(max(b.base_suffix), 0) AS INT) AS base_suffix
FROM provider_registry r LEFT JOIN bases b ON b.prefix = r.tax_id WHERE r.is_new = 1 GROUP BY r.tax_id"""


def resequence_provider_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive four-digit suffixes per tax id for the registry's new providers."""
    new = _new_registry_rows(spark, data_dir)
    out = with_suffixes(new, read_table(spark, data_dir, "provider"), order_by=["id"])
    return out.select("id", "tax_id", "suffix")


RESEQUENCE_PROVIDER_SUFFIXES_SQL = f"""WITH {_BASES_CTE}
SELECT r.id, r.tax_id,
       right('000' || CAST(coalesce(b.base_suffix, 0) + row_number() OVER (PARTITION BY r.tax_id ORDER BY r.id) - 1 AS VARCHAR), 4) AS suffix
FROM provider_registry r LEFT JOIN bases b ON b.prefix = r.tax_id WHERE r.is_new = 1"""


def master_rows(new_registry: DataFrame, provider: DataFrame, status: int = NEW_PROVIDER_STATUS) -> DataFrame:
    """Provider master rows for new registry rows, ids continuing after the master's largest."""
    start = next_id_after(provider)
    numbered = number_rows(new_registry, order_by=["id"], id_col="_pid", start=start)
    return numbered.select(
        F.col("_pid").alias("id"),
        F.col("id").alias("registry_id"),
        F.lit(None).cast("string").alias("license_no"),
        fit_width("name", 160).alias("practice_name"),
        fit_width("address1", 50).alias("billing_address1"),
        F.col("city").alias("billing_city"),
        F.col("state").alias("billing_state"),
        F.col("zip").alias("billing_zip"),
        fit_width("address1", 50).alias("contact_address1"),
        F.col("city").alias("contact_city"),
        F.col("state").alias("contact_state"),
        F.col("zip").alias("contact_zip"),
        F.concat(F.col("tax_id"), F.lit("-"), F.coalesce(F.col("suffix"), F.lit("0000"))).alias("tax_id"),
        F.lit(status).alias("status"),
        F.lit(0).alias("same_as_contact"),
    )


def publish_new_providers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the registry's new providers to the provider master and return the rows added."""
    ts = TableSet.open_from(spark, root or new_run_dir(spark, "publish"), data_dir, ["provider_registry", "provider"])
    rows = master_rows(ts.read("provider_registry").where(F.col("is_new") == 1), ts.read("provider"))
    path = ts.append("provider", rows)
    ts.commit("publish new providers")
    added = spark.read.parquet(path).select(F.col("id").alias("_id"))
    return rows.join(added, rows["id"] == added["_id"], "left_semi")


PUBLISH_NEW_PROVIDERS_SQL = """SELECT (SELECT coalesce(max(id), 0) FROM provider) + row_number() OVER (ORDER BY id) AS id, id AS registry_id,
       CAST(NULL AS VARCHAR) AS license_no, left(name, 160) AS practice_name, left(address1, 50) AS billing_address1,
       city AS billing_city, state AS billing_state, zip AS billing_zip, left(address1, 50) AS contact_address1,
       city AS contact_city, state AS contact_state, zip AS contact_zip, tax_id || '-' || coalesce(suffix, '0000') AS tax_id,
       9 AS status, 0 AS same_as_contact
FROM provider_registry WHERE is_new = 1"""


def providers_missing_tax_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry providers that lack a suffix or a usable tax id."""
    r = read_table(spark, data_dir, "provider_registry")
    missing_suffix = missing_values(r, "suffix")
    missing_tax = missing_values(r, "tax_id", blank=True)
    return r.where(missing_suffix | missing_tax).select(
        "id", "name", "tax_id", missing_suffix.alias("missing_suffix"), missing_tax.alias("missing_tax_id")
    )


PROVIDERS_MISSING_TAX_DATA_SQL = """SELECT id, name, tax_id, suffix IS NULL AS missing_suffix,
       (tax_id IS NULL OR trim(tax_id, ' ') = '') AS missing_tax_id
FROM provider_registry WHERE suffix IS NULL OR tax_id IS NULL OR trim(tax_id, ' ') = ''"""


def provider_by_tax_id(spark: SparkSession, data_dir: str, tax: str = LOOKUP_TAX_ID) -> DataFrame:
    """Registry rows of one tax id and the number of master keys sharing its nine digits."""
    r = read_table(spark, data_dir, "provider_registry").where(F.rtrim("tax_id") == F.lit(tax.rstrip(" ")))
    keys = read_table(spark, data_dir, "provider").where(F.left("tax_id", F.lit(9)) == F.lit(tax[:9])).count()
    return r.select("id", "name", "address1", "suffix", "is_new", F.lit(keys).cast("long").alias("master_keys"))


PROVIDER_BY_TAX_ID_SQL = """SELECT id, name, address1, suffix, is_new,
       (SELECT count(*) FROM provider WHERE left(tax_id, 9) = '190000001') AS master_keys
FROM provider_registry WHERE rtrim(tax_id, ' ') = '190000001'"""


def provider_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider master keys held by more than one provider row."""
    p = read_table(spark, data_dir, "provider").withColumn("_k", F.trim("tax_id"))
    grouped = p.where(F.col("_k").isNotNull()).groupBy(F.col("_k").alias("tax_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return grouped.where(F.col("rows") >= 2)


PROVIDER_KEY_COLLISIONS_SQL = """SELECT trim(tax_id, ' ') AS tax_id, count(*) AS rows, min(id) AS min_id, max(id) AS max_id
FROM provider WHERE tax_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""


def provider_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids whose providers are spelled several ways on the headers."""
    src = ExtractSource(spark, data_dir)
    pairs = header_providers(src.lines, src.slicer()).select("tax_id", "name", "address1").distinct()
    agg = pairs.groupBy("tax_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.countDistinct(text_key("name"), text_key("address1")).alias("providers"),
    )
    return agg.where(F.col("spellings") >= 2)


PROVIDER_SPELLING_VARIANTS_SQL = f"""WITH {PROVIDERS_CTE}, pairs AS (SELECT DISTINCT tax_id, name, address1 FROM hp)
SELECT tax_id, count(*) AS spellings, count(DISTINCT (upper(rtrim(name, ' ')), upper(rtrim(address1, ' ')))) AS providers
FROM pairs GROUP BY tax_id HAVING count(*) >= 2"""


def provider_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry providers grouped into practices linked by tax id or by name and address."""
    r = read_table(spark, data_dir, "provider_registry")
    tax = F.trim("tax_id")
    by_tax = r.where(tax.isNotNull() & (tax != "")).select("id", F.concat(F.lit("t:"), tax).alias("key"))
    name, address = space_key("name"), space_key("address1")
    by_name = r.where(name.isNotNull() & (name != "") & address.isNotNull()).select(
        "id", F.concat(F.lit("n:"), name, F.lit("\u0001"), address).alias("key")
    )
    return key_components(by_tax.unionByName(by_name), r)


PROVIDER_IDENTITY_CLUSTERS_SQL = """WITH RECURSIVE keys AS (
    SELECT id, 't:' || trim(tax_id, ' ') AS k FROM provider_registry WHERE trim(tax_id, ' ') <> ''
    UNION ALL
    SELECT id, 'n:' || upper(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) || chr(1)
                    || upper(regexp_replace(trim(address1, ' '), ' +', ' ', 'g'))
    FROM provider_registry WHERE upper(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) <> '' AND address1 IS NOT NULL
), pairs AS (
    SELECT a.id AS a, b.id AS b FROM keys a JOIN keys b ON a.k = b.k
), reach(a, b) AS (
    SELECT a, b FROM pairs
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
), labels AS (
    SELECT p.id, least(p.id, coalesce(min(r.b), p.id)) AS cluster_id
    FROM provider_registry p LEFT JOIN reach r ON r.a = p.id GROUP BY p.id
)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels"""


def update_provider_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence numbers for the registry's new providers, taken from the archived headers that name them.

    A header names a provider when first + ' ' + last name and tax id match
    (case and surrounding spaces ignored). The number on the latest such header
    that has one is taken; ``candidates`` says how many different numbers there were.
    """
    headers = read_table(spark, data_dir, "archived_headers").where("trim(provider_license_no) != ''")
    name = F.concat_ws(" ", "provider_first_name", "provider_last_name")
    known = headers.groupBy(F.upper(F.trim(name)).alias("_name"), F.upper(F.trim("provider_tax_id")).alias("_tax")).agg(
        F.max(F.struct("archived_at", "id", F.trim("provider_license_no").alias("license_no"))).alias("_latest"),
        F.count_distinct(F.trim("provider_license_no")).alias("candidates"),
    )
    new = _new_registry_rows(spark, data_dir)
    same = (F.upper(F.trim("name")) == F.col("_name")) & (F.upper(F.trim("tax_id")) == F.col("_tax"))
    return new.join(known, same, "left").select(
        "id", "name", "tax_id", "_latest.license_no", F.coalesce("candidates", F.lit(0)).alias("candidates")
    )


SYNC_PROVIDER_REGISTRY_SQL = f"""WITH {PROVIDERS_CTE}, {_BASES_CTE}, unseen AS (
    SELECT p.* FROM providers p WHERE NOT EXISTS (
        SELECT 1 FROM provider_registry r
        WHERE upper(rtrim(r.name, ' ')) = upper(rtrim(p.name, ' ')) AND upper(rtrim(r.address1, ' ')) = upper(rtrim(p.address1, ' '))
          AND upper(rtrim(r.tax_id, ' ')) = upper(rtrim(p.tax_id, ' ')))
), numbered AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM provider_registry)
              + row_number() OVER (ORDER BY name, address1, address2, city, state, zip, tax_id) AS id
    FROM unseen
)
SELECT id, tax_id, name, last_name, first_name, address1, address2, city, state, zip, suffix, 0 AS is_new FROM provider_registry
UNION ALL
SELECT n.id, n.tax_id, n.name, NULL, NULL, n.address1, n.address2, n.city, n.state, n.zip,
       right('000' || CAST(coalesce(b.base_suffix, 0) + row_number() OVER (PARTITION BY n.tax_id ORDER BY n.id) - 1 AS VARCHAR), 4),
       1
FROM numbered n LEFT JOIN bases b ON b.prefix = n.tax_id"""
