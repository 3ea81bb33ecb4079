"""Generic operators against brute-force versions on small frames built here."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from billweave.operators.dedup import distinct_by_key
from billweave.operators.fixedwidth import parse_long, parse_wide, pivot_fields
from billweave.operators.graph import key_components
from billweave.operators.ids import next_id_seed, number_rows
from billweave.operators.incremental import missing_children, rescale_units
from billweave.operators.layout import layout_fields, typed_layout
from billweave.operators.lookups import not_in, resolve_by_key
from billweave.operators.records import land_records, line_counts, redelivered_lines
from billweave.operators.robust import group_medians
from billweave.functions import text_key


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows_matches_a_global_row_number(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v int, u int")
    got = number_rows(df, order_by=["k", "v", "u"], id_col="id", start=-5, step=-1, partitions=partitions)
    want = df.withColumn("id", -5 - F.row_number().over(Window.orderBy("k", "v", "u")) + 1)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("partitions", [1, 4])
def test_grouped_numbering_restarts_per_group_even_for_a_hot_group(spark, partitions):
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = number_rows(df, order_by=["v"], id_col="r", group_by=["g"], partitions=partitions)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_next_id_seed(spark):
    assert next_id_seed(spark.createDataFrame([(-100,), (5,)], "id bigint")) == -101
    assert next_id_seed(spark.createDataFrame([(5,)], "id bigint")) == -1
    assert next_id_seed(spark.createDataFrame([], "id bigint")) == -1


def test_distinct_by_key_keeps_smallest_spelling(spark):
    df = spark.createDataFrame([("ann lee", "x"), ("ANN LEE", "x"), ("Ann Lee ", "x"), ("BO", None), ("bo", None)], "a string, b string")
    got = sorted(tuple(r) for r in distinct_by_key(df, ["a", "b"]).collect())
    assert got == [("ANN LEE", "x"), ("BO", None)]


def test_lines_and_records(spark):
    # made-up extract lines: blanks, a tab, a carriage return and a copied line
    rows = [("f1", 1, "A"), ("f1", 1, "A"), ("f1", 2, None), ("f1", 3, "   "), ("f1", 4, ""), ("f2", 1, "\t"), ("f2", 2, "\r")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    counts = {r[0]: tuple(r[1:]) for r in line_counts(lines).collect()}
    assert counts == {"f1": (4, 1, 3), "f2": (2, 2, 0)}
    landed = land_records(lines).orderBy("record_id").collect()
    assert [(r.record_id, r.source_file, r.line_no, r.value) for r in landed] == [
        (1, "f1", 1, "A"), (2, "f2", 1, "\t"), (3, "f2", 2, "\r")
    ]
    red = redelivered_lines(lines).collect()
    assert [tuple(r) for r in red] == [("f1", 1, 1, 0)]


def _layout(spark):
    rows = [
        ("Bill ID", "4", "AN", None, "1", "4"),
        ("Co-Pay", "3", "SN9.2", "u", "5", "7"),
        ("Procedure Code", "2", "AN", None, "8", "9"),
        ("Procedure Code", "02", "AN", None, "08", "09"),
        ("Date/Time", "2", "DT", None, "10", "11"),
    ]
    return spark.createDataFrame(rows, "field_name string, length string, attribute string, usage string, start_byte string, end_byte string")


def test_layout_names_and_widths(spark):
    typed = {r.column_name: r for r in typed_layout(_layout(spark)).collect()}
    assert set(typed) == {"BillID", "CoPay", "ProcedureCode", "ProcedureCode2", "DateTime"}
    assert typed["ProcedureCode2"].start_byte == 8 and all(r.width_ok for r in typed.values())


def test_wide_and_long_parses_agree(spark):
    fields = layout_fields(_layout(spark))
    # made-up fixed-width records, one with an accented letter and one cut short
    recs = spark.createDataFrame([(1, "B001+12PCé9"), (2, "B002 -1XY"), (3, "B0")], "record_id long, value string")
    wide = parse_wide(recs, fields, keep=["record_id"])
    pivoted = pivot_fields(parse_long(recs, fields, keep=["record_id"]), fields, ["record_id"])
    assert sorted(wide.collect()) == sorted(pivoted.collect())
    got = {r.record_id: r for r in wide.collect()}
    assert (got[1].CoPay, got[1].ProcedureCode, got[1].DateTime) == ("+12", "PC", "é9")
    assert (got[3].BillID, got[3].CoPay) == ("B0", "")


def test_resolve_by_key_lowest_id_and_no_new_rows(spark):
    heads = spark.createDataFrame([("c1",), ("C2",), ("zz",)], "claim string")
    claims = spark.createDataFrame([(9, "C1 "), (3, "c1"), (4, "c2")], "id long, claim_number string")
    got = dict(resolve_by_key(heads, text_key("claim"), claims, text_key("claim_number"), "id", "cid").collect())
    assert got == {"c1": 3, "C2": 4, "zz": None}


def test_not_in_ignores_null_keys(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    right = spark.createDataFrame([(1,), (None,)], "k long")
    assert [r[0] for r in not_in(left, F.col("k"), right, F.col("k")).collect()] == [2]


def test_missing_children_and_rescale(spark):
    bill = spark.createDataFrame([(-1, -9), (-2, -3), (-3, -10)], "id long, batch_id int")
    ext = spark.createDataFrame([(-1,), (None,), (-1,)], "bill_id long")
    assert sorted(r[0] for r in missing_children(bill, ext, "id", "bill_id", "bill_id").collect()) == [-3, -2]
    u = Decimal("150")
    lines = spark.createDataFrame([(1, -1, u), (2, -2, u), (3, -3, u), (4, 99, u)], "id long, bill_id long, units decimal(19,4)")
    got = {r.id: float(r.units) for r in rescale_units(lines, bill, [-9, -10]).collect()}
    assert got == {1: 1.5, 2: 150.0, 3: 1.5, 4: 150.0}


def test_group_medians_match_numpy(spark):
    rng = random.Random(5)
    rows = [("a", rng.random()) for _ in range(101)] + [("b", float(i)) for i in range(10)] + [("c", None)]
    got = {r[0]: r[1] for r in group_medians(spark.createDataFrame(rows, "g string, v double"), "g", "v", "m").collect()}
    assert got["a"] == pytest.approx(np.median([v for g, v in rows if g == "a"]))
    assert got["b"] == pytest.approx(4.5)
    assert "c" not in got


def test_key_components_match_union_find(spark):
    rng = random.Random(11)
    n = 60
    edges = [(i, f"k{rng.randint(0, 40)}") for i in range(n) if rng.random() < 0.7]
    edges += [(i, "shared") for i in range(0, n, 9)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for i, k in edges:
        by_key.setdefault(k, []).append(i)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {}
    for i in range(n):
        comp.setdefault(find(i), []).append(i)
    want = {i: (min(c), len(c)) for c in comp.values() for i in c}
    rows = spark.createDataFrame([(i,) for i in range(n)], "id long")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in key_components(spark.createDataFrame(edges, "id long, key string"), rows).collect()}
    assert got == want


def test_weighted_numbering_and_tied_medians(spark):
    # a third of the values are one tied value: the weighted ranking keeps it one row
    vals = [("hot", 1.0)] * 150 + [("hot", float(i)) for i in range(300)] + [("odd", 2.0), ("odd", 9.0), ("odd", 4.0)]
    got = {r[0]: (r[1], r[2]) for r in group_medians(spark.createDataFrame(vals, "g string, v double"), "g", "v", "m").collect()}
    assert got["hot"][0] == pytest.approx(float(np.median([v for g, v in vals if g == "hot"])))
    assert got["odd"] == (4.0, 3)
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2)], "k string, w long")
    ids = {r.k: r.id for r in number_rows(df, order_by=["k"], id_col="id", weight="w").collect()}
    assert ids == {"a": 1, "b": 4, "c": 5}


def test_redelivered_lines_tell_conflicting_copies(spark):
    # made-up landed lines: exact copies, a conflicting copy and a NULL next to a value
    rows = [("f", 1, "A"), ("f", 1, "A"), ("f", 2, "A"), ("f", 2, "B"), ("f", 3, None), ("f", 3, "C"),
            ("f", 4, None), ("f", 4, None), ("g", 1, "x")]
    got = [tuple(r) for r in redelivered_lines(spark.createDataFrame(rows, "source_file string, line_no bigint, value string")).collect()]
    assert got == [("f", 4, 4, 2)]


def test_landing_drops_copies_in_one_shuffle_of_the_text(spark):
    from billweave.operators.records import land_records

    rows = [(f"f{i % 3}", i, f"text {i}") for i in range(200)] * 2 + [("f0", 900, "   "), ("f0", 901, None)]
    got = [tuple(r) for r in land_records(spark.createDataFrame(rows, "source_file string, line_no long, value string")).collect()]
    assert sorted(got) == [(i + 1, *r) for i, r in enumerate(sorted(set(rows[:200])))]


def test_key_components_on_a_long_chain(spark):
    n = 80
    edges = [(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 1)]
    rows = spark.createDataFrame([(i,) for i in range(n)] + [(500,)], "id long")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in key_components(spark.createDataFrame(edges, "id long, key string"), rows).collect()}
    assert got == {**{i: (0, n) for i in range(n)}, 500: (500, 1)}
