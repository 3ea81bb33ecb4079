"""Searches and suggestions against brute-force versions, on rows made up for the test."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from billweave.operators.intervals import overlapping_pairs
from billweave.operators.robust import group_lower_medians
from billweave.operators.spelling import nearest_spellings
from billweave.plans import findings, history, suggestions
from billweave.plans.providers import PROVIDER_COLUMNS
from billweave.sources import SCHEMAS


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_spellings_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("ab1é") for _ in range(rng.randint(1, 6)))
    asked, known = sorted({word() for _ in range(60)} | {""}), sorted({word() for _ in range(40)})
    want = set()
    for a in asked:
        near = [(distance(a, k), k) for k in known]
        least = min(d for d, _ in near if d)
        want |= {(a, k, d) for d, k in near if d == least <= 2}
    frame = lambda words: spark.createDataFrame([(w,) for w in [*words, None]], "w string")
    assert {tuple(r) for r in nearest_spellings(frame(asked), frame(known)).collect()} == want


def test_explaining_lines_equal_all_pairs(spark):
    rng = random.Random(1)
    amount = lambda: rng.choice([None, 0, 1, 2, 2, 3, 5, 8, -3])
    lines = [(i, rng.randint(1, 12), amount()) for i in range(90)]
    asked = sorted({(rng.randint(1, 13), rng.choice([-10, -4, 1, 4, 6, 7, 13, 40])) for _ in range(60)})
    want = set()
    for bill, difference in asked:
        own = [(i, a) for i, b, a in lines if b == bill and a is not None]
        for sets in ([(x,) for x in own], itertools.combinations(own, 2)):
            hits = sorted((tuple(i for i, _ in s), "repeated" if sum(a for _, a in s) == difference else "left out")
                          for s in sets if abs(sum(a for _, a in s)) == abs(difference))
            if hits:
                want.add((bill, difference, *hits[0]))
                break
    got = findings.explaining_lines(
        spark.createDataFrame([(b, Decimal(d)) for b, d in asked], "bill_id long, difference decimal(29,4)"),
        spark.createDataFrame([(i, b, None if a is None else Decimal(a)) for i, b, a in lines], "id long, bill_id long, amount decimal(19,4)"),
    ).collect()
    assert {(r.bill_id, int(r.difference), tuple(r.line_ids), r.cause) for r in got} == want


def test_overlapping_ranges_equal_all_pairs(spark):
    rng = random.Random(2)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    rows = []
    for i in range(80):
        begins = rng.randint(-40, 200)
        rows.append((i, rng.choice("xyz"), day(begins), day(begins + rng.choice([-1, 0, 1, 5, 40, 300]))))
    want = {(a[0], b[0]) for a, b in itertools.permutations(rows, 2)
            if a[1] == b[1] and a[2] <= a[3] and b[2] <= b[3] and a[2] < b[3] and b[2] < a[3] and (a[2], a[0]) < (b[2], b[0])}
    got = overlapping_pairs(spark.createDataFrame(rows, "id int, g string, s date, e date"), "g", "s", "e", "id").select("a.id", "b.id").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_usual_codes_equal_a_count_of_all_sets(spark):
    rng = random.Random(3)
    bills = [(f"b{i}", sorted({c for c in "abcde" if rng.random() < 0.3 + 0.6 * (c in "ab")})) for i in range(60)]
    counts = Counter(s for _, codes in bills for n in range(1, 6) for s in itertools.combinations(codes, n))
    want = set()
    for both, n in counts.items():
        for usual in both if len(both) > 1 else ():
            rest = tuple(c for c in both if c != usual)
            if n * 100 >= 60 * 5 and n * 100 >= counts[rest] * 80:
                want.add((rest, usual, counts[rest], counts[rest] - n))
    frame = spark.createDataFrame(bills, "bill_number string, codes array<string>")
    rules = findings.usual_codes(frame)
    assert {(tuple(r.set_codes), r.usual_code, r.bills, r.exceptions) for r in rules.collect()} == want
    lacking = {(b, rest, usual) for b, codes in bills for rest, usual, _, _ in want if set(rest) <= set(codes) and usual not in codes}
    got = findings.bills_without_usual_code(frame, rules).collect()
    assert sorted((r.bill_number, tuple(r.codes), r.usual_code) for r in got) == sorted(lacking) and lacking
    assert findings.usual_codes(frame.limit(0)).count() == 0


def test_lower_medians_are_values_that_occur(spark):
    rows = [("a", 1), ("a", 9), ("a", 9), ("a", 2), ("b", 4), ("b", 7), ("b", None), ("c", None)]
    got = group_lower_medians(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", "m").collect()
    assert {tuple(r) for r in got} == {("a", 2), ("b", 4)}


def test_periods_give_back_every_run(spark):
    rng = random.Random(8)
    runs = [dt.datetime(2024, m, 1) for m in range(1, 8)]
    rows, kept = [], {}
    for at in runs:
        for bill in "ABCD":
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                row = (len(rows), at, bill, rng.choice(["x", "X", None]), "", None, None, None, None, dt.date(2024, 1, 1))
                rows.append(row)
                kept.setdefault((bill, at), row[3:])
    periods = history.header_periods(spark.createDataFrame(rows, SCHEMAS["archived_headers"]))
    moments = spark.createDataFrame([(b, at) for b in "ABCDE" for at in runs], "bill_number string, at timestamp_ntz")
    got = history.headers_as_of(periods, moments, "at").collect()
    assert len(got) == 35
    for r in got:
        assert tuple(r)[4:] == kept.get((r.bill_number, r["at"]), (None,) * 7)
    for r in periods.collect():  # a stretch only ends where the header changes or is missing
        following = kept.get((r.bill_number, r.valid_to))
        assert following is None or following != tuple(r)[3:]


def test_misspelled_providers_find_their_registry_row(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(7)).upper()
    kinds = ["MEDICAL GROUP", "CLINIC", "PHYSICAL THERAPY"]
    registry = [(i, f"{word()} {rng.choice(kinds)}", f"{i} {word()} ST", "", word(), "TX", f"{i % 70:05}", f"{i:09}") for i in range(300)]
    misspell = lambda t, at: t[:at] + "#" + t[at + 1:]
    asked, want = [], {}
    for row in registry[:40]:
        _, name, address, second, city, state, zip_, tax = row
        changed = [
            (misspell(name, 2), address.lower() + " ", second, city, state, zip_, ""),  # no tax id, one letter off
            (misspell(misspell(name, 2), 4), address, "STE 1", city, state, zip_, tax),  # two letters off
            (name, misspell(address, 6), second, city, state, zip_, tax),
        ][row[0] % 3]
        asked.append(changed)
        want[changed] = row[0]
    strangers = [(f"{word()} CLINIC", f"9 {word()} RD", "", word(), "TX", f"{i:05}", f"9{i:08}") for i in range(30)]
    blanks = [("",) * 7, ("CLINIC", "", "", "", "", "", "")]
    schema = ", ".join(f"{c} string" for c in PROVIDER_COLUMNS)
    known = spark.createDataFrame([*registry, (900, *[None] * 7)], f"id long, {schema}")
    got = {tuple(r)[:7]: r for r in suggestions.match_providers(spark.createDataFrame(asked + strangers + blanks, schema), known).collect()}
    assert len(got) == len(asked) + len(strangers) + len(blanks)
    assert {k: got[k].registry_id for k in want} == want and all(0.5 <= got[k].score <= 1 for k in want)
    assert all(got[k].registry_id is None and got[k].score is None for k in strangers + blanks)
    assert suggestions.match_providers(spark.createDataFrame(blanks, schema), known.where(F.lit(False))).count() == 2
