"""Jobs without a plain-SQL statement: brute-force comparisons and bounds."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from billweave.plans import extract_reports, pricing, providers
from billweave.sources import read_table
from tests.oracle import run_sql


def test_approx_distinct_claims_within_five_percent(spark, sf001):
    got = {r.tax_id: (r.records, r.claims) for r in extract_reports.approx_distinct_claimants_by_provider(spark, sf001).collect()}
    _, exact = run_sql(sf001, f"""WITH {extract_reports.RECORDS_CTE}
        SELECT left(replace(trim(substr(value, 484, 11), ' '), '-', ''), 9), count(*), count(DISTINCT upper(trim(substr(value, 241, 30), ' ')))
        FROM records GROUP BY 1""")
    assert set(got) == {r[0] for r in exact}
    for tax, records, claims in exact:
        assert got[tax][0] == records
        assert abs(got[tax][1] - claims) <= 0.05 * claims


def test_lag_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.form_type: r for r in extract_reports.received_lag_quantiles(spark, sf001).collect()}
    _, rows = run_sql(sf001, f"""WITH {extract_reports.header_ctes()}
        SELECT form_type, datediff('day', BOSDate, DateReceived1) FROM headers
        WHERE BOSDate IS NOT NULL AND DateReceived1 IS NOT NULL""")
    lags = defaultdict(list)
    for form, lag in rows:
        lags[form].append(lag)
    assert set(got) == set(lags)
    for form, values in lags.items():
        values.sort()
        n = len(values)
        assert got[form].headers == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = getattr(got[form], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_identity_clusters_match_union_find(spark, odd):
    reg = read_table(spark, odd, "provider_registry").collect()
    parent = {r.id: r.id for r in reg}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)

    def norm(s):
        return " ".join(s.split(" ")).strip(" ").upper() if s is not None else None

    import re

    def space(s):
        return None if s is None else re.sub(" +", " ", s.strip(" ")).upper()

    rows = list(reg)
    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            ta, tb = (a.tax_id or "").strip(" "), (b.tax_id or "").strip(" ")
            if ta and ta == tb:
                union(a.id, b.id)
            if space(a.name) and space(a.name) == space(b.name) and space(a.address1) == space(b.address1) and a.address1 is not None:
                union(a.id, b.id)
    size = defaultdict(int)
    for r in rows:
        size[find(r.id)] += 1
    got = {r.id: (r.cluster_id, r.cluster_size) for r in providers.provider_identity_clusters(spark, odd).collect()}
    assert got == {r.id: (find(r.id), size[find(r.id)]) for r in rows}


def test_license_numbers_come_from_the_latest_header_of_the_provider(spark, data_root):
    folder = f"{data_root}/sf0.1"
    headers = defaultdict(list)
    for r in read_table(spark, folder, "archived_headers").collect():
        if (r.provider_license_no or "").strip():
            name = f"{r.provider_first_name or ''} {r.provider_last_name or ''}".strip(" ").upper()
            headers[name, r.provider_tax_id].append((r.archived_at, r.id, r.provider_license_no))
    want = {}
    for r in read_table(spark, folder, "provider_registry").where("is_new = 1").collect():
        found = headers[(r.name or "").strip(" ").upper(), r.tax_id]
        want[r.id] = (max(found)[2] if found else None, len({f[2] for f in found}))
    got = {r.id: (r.license_no, r.candidates) for r in providers.update_provider_license(spark, folder).collect()}
    assert got == want and any(number for number, _ in want.values())


def test_pricing_model_beats_a_constant_ratio_on_held_out_lines(spark, sf001):
    lines = pricing.training_lines(read_table(spark, sf001, "bill_line"), read_table(spark, sf001, "bill"))
    train, test = lines.randomSplit([0.8, 0.2], seed=1)
    model = pricing.AllowedModel(max_iter=20).fit(train)
    scored = model.price(test).select(
        F.abs(F.col("predicted_allowed") - F.col("ratio") * F.col("charges")).alias("err"),
        F.abs(F.lit(model.prior) * F.col("charges") - F.col("ratio") * F.col("charges")).alias("base"),
    )
    err, base = scored.agg(F.avg("err"), F.avg("base")).first()
    assert err < base


def test_reloaded_bill_differences_show_loaded_values(spark, sf001):
    from billweave.plans import bills

    got = bills.reloaded_bill_differences(spark, sf001).collect()
    loaded = {r.id: r for r in read_table(spark, sf001, "bill").collect()}
    assert got, "some reloaded bills differ"
    for r in got:
        value = getattr(loaded[r.id], r.column_name)
        assert (None if value is None else str(value)) == r.loaded_value
        assert r.loaded_value != r.extract_value
