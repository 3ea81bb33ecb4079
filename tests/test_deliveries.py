"""Deliveries imported in turn, the shareable copy and projected costs, on records made up for the test or plain versions."""

import os
import re
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billweave.operators.records import one_row_per_line
from billweave.plans import deliveries, import_run, pricing
from billweave.plans.bills import ImportConfig
from billweave.sources import EXTRACT_LINES_SCHEMA, TableSet, read_table


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_stopped_delivery_goes_on_where_it_was(spark, sf0001, monkeypatch):
    whole, parts = _scratch() + "/whole", _scratch() + "/parts"
    want = deliveries.import_deliveries_in_turn(spark, sf0001, whole).orderBy("source_file").collect()
    files = {r[0] for r in read_table(spark, sf0001, "extract_lines").select("source_file").distinct().collect()}
    assert {r.source_file for r in want} == files and sum(r.bills_added for r in want) > 0

    late = deliveries.add_late_bill_lines
    def stop(*args, **more):
        raise RuntimeError("stopped")
    monkeypatch.setattr(deliveries, "add_late_bill_lines", stop)
    with pytest.raises(RuntimeError):
        deliveries.import_deliveries_in_turn(spark, sf0001, parts)
    monkeypatch.setattr(deliveries, "add_late_bill_lines", late)
    assert deliveries.import_deliveries_in_turn(spark, sf0001, parts).orderBy("source_file").collect() == want
    for table in ("bill", "bill_line", "provider_registry", "bill_ext"):
        a, b = (TableSet(spark, root).read(table) for root in (whole, parts))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    added = TableSet(spark, whole).read("bill_line").count() - read_table(spark, sf0001, "bill_line").count()
    assert added == sum(r.lines_added + r.late_lines_added for r in want)


def test_files_imported_together_leave_what_separate_runs_leave(spark, sf0001, monkeypatch):
    apart, together = _scratch() + "/apart", _scratch() + "/together"
    lines = read_table(spark, sf0001, "extract_lines")
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    want = []
    for name in names:
        import_run.run_import(spark, sf0001, apart, ImportConfig(run_id=name), lines=lines.where(F.col("source_file") == name))
        late = deliveries.add_late_bill_lines(spark, sf0001, apart, lines=lines.where(F.col("source_file") <= name)).count()
        added = import_run.rows_added_by(TableSet(spark, apart).notes(), name)
        want.append((name, added["provider_registry"], added["bill"], added["bill_line"], late, added["headers_held"]))
    monkeypatch.setattr(deliveries, "SMALLEST_PART", 2)
    monkeypatch.setattr(deliveries, "PARTS", 2)
    got = deliveries.import_deliveries_in_turn(spark, sf0001, together).orderBy("source_file").collect()
    assert [tuple(r) for r in got] == want
    assert TableSet(spark, together).version == 3 < len(names) + 1  # opened, then one commit for each group of files
    for name in names:
        counts = [import_run.rows_added_by(TableSet(spark, root).notes(), name) for root in (apart, together)]
        assert counts[0] == counts[1]
    for table in import_run.INPUT_TABLES:
        a, b = (TableSet(spark, root).read(table) for root in (apart, together))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0, table


def _record(last, first, number, born, initial="Q", width=400):
    return ("#" * 270 + last.ljust(30) + first.ljust(20) + initial + number.ljust(11) + "20200101" + born + "#" * 400)[:width]


def test_the_shared_copy_names_nobody(spark):
    # invented people
    people = [("LEE", "ANN", "123-45-6789", "19700503"), ("LEE", "Ann", "", "1970    "), (" LEE", "", "123-45-6789", "00000000"),
              ("X0000000007", "ZOË", "9", "        "), ("MUÑOZ", "ANN", "123456789", "19991231")]
    rows = [("f", i, _record(*p)) for i, p in enumerate(people)] + [("g", 1, _record(*people[0])), ("g", 1, _record(*people[0])),
            ("g", 2, _record(*people[0], width=347)), ("g", 3, "short"), ("g", 4, "  "), ("g", 5, None)]
    got = {r[:2]: r.value for r in deliveries.without_claimants(spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA), "s").collect()}
    before = {r[:2]: r[2] for r in rows if (r[2] or "").strip()}
    assert set(got) == set(before)
    assert got["g", 3] == "short" and got["g", 2] == "#" * 270 + " " * 77
    long = {k: v for k, v in before.items() if len(v) >= 348}
    for a, b in (270, 300), (300, 320), (321, 332):
        pairs = {(old[a:b].strip(), got[k][a:b].strip()) for k, old in long.items()}
        assert len({o for o, _ in pairs}) == len({n for _, n in pairs}) == len(pairs)
        assert not {o for o, _ in pairs if o} & {n for _, n in pairs} and (("", "") in pairs or all(o for o, _ in pairs))
    for k, old in long.items():
        new = got[k]
        assert len(new) == len(old) and new[:270] == old[:270] and new[332:340] == old[332:340] and new[348:] == old[348:] and new[320] == " "
        assert new[340:348] == (old[340:344] + "0101" if re.fullmatch("[0-9]{8}", old[340:348]) else " " * 8)


def test_a_stand_in_that_occurs_as_a_name_is_not_used(spark):
    def shared(*names):  # invented people
        rows = [("f", i, _record(name, "ANN", "123-45-6789", "19700503")) for i, name in enumerate(names)]
        copy = deliveries.without_claimants(spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA), "s")
        return [r.value[270:300].strip() for r in copy.orderBy("line_no").collect()]
    [first] = shared("LEE")
    assert shared("LEE", "MUÑOZ")[0] == first
    again = shared("LEE", first)
    assert len({"LEE", first, *again}) == 4


def test_the_shared_copy_moves_only_repeated_deliveries(spark, sf0001, capsys):
    rows = [("f", i, _record("LEE", "ANN", "123-45-6789", "19700503")) for i in range(3)]  # invented people
    deliveries.without_claimants(spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA), "s").explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Exchange" not in plan
    root = _scratch() + "/copy"
    deliveries.write_shareable_extract(spark, sf0001, root=root)
    assert os.listdir(root) == ["text"]


def test_one_row_per_line(spark):
    rows = [("f", 1, "a"), ("f", 1, "a"), ("f", 2, "b"), ("g", 1, "a"), ("g", None, "c"), (None, 1, "d"), (None, 1, "d"), ("h", None, "f"), ("h", None, "e")]
    got = one_row_per_line(spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted({*rows} - {("h", None, "f")}, key=str)


def test_the_shared_copy_has_one_text_file_per_delivery(spark, sf0001):
    root = _scratch() + "/copy"
    copy = deliveries.write_shareable_extract(spark, sf0001, root=root)
    texts = defaultdict(list)
    for r in copy.orderBy("source_file", "line_no").collect():
        texts[r.source_file].append(r.value)
    folders = [f for f in os.listdir(f"{root}/text") if f.startswith("source_file=")]
    assert len(folders) == len(texts)
    for name, lines in texts.items():
        [part] = [f for f in os.listdir(f"{root}/text/source_file={name}") if f.endswith(".txt")]
        with open(f"{root}/text/source_file={name}/{part}", encoding="utf-8", newline="") as f:
            assert f.read() == "".join(line + "\n" for line in lines)


def test_projected_costs(spark):
    paid = {(2018, 0): 100, (2018, 1): 50, (2018, 2): 30, (2019, 0): 200, (2019, 1): 40, (2020, -1): 5, (2020, 0): 55}
    frame = spark.createDataFrame([(y, a, Decimal(v)) for (y, a), v in paid.items()], "injury_year int, age int, allowed decimal(19,4)")
    total = {}
    for year in (2018, 2019, 2020):
        for age in range(3):
            if year + age <= 2020:
                total[year, age] = float(sum(v for (y, a), v in paid.items() if y == year and a <= age))
    for age in (1, 2):
        known = [y for y in (2018, 2019, 2020) if y + age <= 2020]
        factor = sum(total[y, age] for y in known) / sum(total[y, age - 1] for y in known)
        for year in (2018, 2019, 2020):
            total.setdefault((year, age), total[year, age - 1] * factor if (year, age - 1) in total else None)
    got = pricing.project_totals(frame, 2018, 2020).collect()
    assert {(r.injury_year, r.age): round(r.total_allowed, 6) for r in got} == {k: round(v, 6) for k, v in total.items()}
    assert {(r.injury_year, r.age) for r in got if r.projected} == {(2019, 2), (2020, 1), (2020, 2)}
    empty = pricing.project_totals(frame.where(F.lit(False)), 2018, 2020).collect()
    assert len(empty) == 9 and all(r.total_allowed == 0 for r in empty)
