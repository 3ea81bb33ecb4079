"""Sources and sinks: text extracts, table sets, history and interrupted runs."""

import os
import tempfile

import pytest

from billweave.plans import import_run
from billweave.plans.bills import ImportConfig
from billweave.sources import EXTRACT_LINES_SCHEMA, SCHEMAS, TableSet, read_text_extract
from billweave.streaming.extract_stream import read_staged_stream, start_detail_stream


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_text_extract_numbers_lines_per_file(spark):
    folder = _scratch()
    # made-up delivered files; the second is Latin-1 encoded
    with open(os.path.join(folder, "a.dat"), "w", encoding="utf-8") as f:
        f.write("first\n\nthird line   \n" + "".join(f"row{i}\n" for i in range(200)))
    got = read_text_extract(spark, os.path.join(folder, "a.dat")).orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, 204))
    assert (got[0].value, got[1].value, got[2].value, got[3].value) == ("first", "", "third line   ", "row0")
    latin = os.path.join(folder, "b.dat")
    with open(latin, "w", encoding="iso-8859-1") as f:
        f.write("JOSÉ MUÑOZ\nZOË\n")
    got = read_text_extract(spark, latin, encoding="ISO-8859-1").orderBy("line_no").collect()
    assert [(r.source_file, r.line_no, r.value) for r in got] == [("b.dat", 1, "JOSÉ MUÑOZ"), ("b.dat", 2, "ZOË")]


def test_text_extract_keeps_names_and_carriage_returns(spark):
    folder = _scratch()
    # made-up delivery with a lone carriage return, blank lines and an unusual file name
    with open(os.path.join(folder, "HIST 1%.dat"), "wb") as f:
        f.write(b"a\rb\n\n  c  \r\nlast")
    for encoding in (None, "ISO-8859-1"):
        got = sorted(tuple(r) for r in read_text_extract(spark, folder, encoding).collect())
        assert got == [("HIST 1%.dat", 1, "a\rb"), ("HIST 1%.dat", 2, ""), ("HIST 1%.dat", 3, "  c  \r"), ("HIST 1%.dat", 4, "last")]


@pytest.mark.parametrize("range_bytes", [1, 7, 5000, 1 << 20])
def test_text_extract_numbers_lines_across_byte_ranges(spark, range_bytes):
    folder = _scratch()
    lines = ["", "a", "", "line that is longer than a range", "b" * 30, "", ""] if range_bytes < 10 else [f"line {i}" for i in range(5000)]
    for name, end in (("ends", "\n"), ("open", "")):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(["first", *lines, "last"]) + end)
    got = sorted(tuple(r) for r in read_text_extract(spark, folder, range_bytes=range_bytes).collect())
    assert got == [(name, i, v) for name in ("ends", "open") for i, v in enumerate(["first", *lines, "last"], 1)]


def test_file_names_say_nothing_about_the_content(spark):
    folder = _scratch()
    names = ["12:30.dat", "H.gz", "a b+c%20.bz2", "x.parquet"]
    for name in [*names, "_unfinished", ".hidden", "empty"]:
        with open(os.path.join(folder, name), "w") as f:
            f.write("" if name == "empty" else f"text of {name}\n")
    got = sorted(tuple(r) for r in read_text_extract(spark, folder).collect())
    assert got == [(name, 1, f"text of {name}") for name in names]
    assert read_text_extract(spark, _scratch()).count() == 0


def test_table_set_publishes_changes_together(spark):
    root = _scratch() + "/tables"
    ts = TableSet(spark, root)
    rows = spark.createDataFrame([(1,), (2,)], SCHEMAS["bill_ext"])
    ts.append("bill_ext", rows)
    assert TableSet(spark, root).read("bill_ext").count() == 0  # not visible before the commit
    ts.commit()
    assert TableSet(spark, root).read("bill_ext").count() == 2
    ts.replace("bill_ext", rows.where("bill_id = 1"))
    ts.append("bill_ext", rows.where("bill_id = 2"))
    assert TableSet(spark, root).read("bill_ext").count() == 2
    ts.commit()
    assert sorted(r[0] for r in TableSet(spark, root).read("bill_ext").collect()) == [1, 2]
    assert TableSet(spark, root).version == 2


def test_history_has_a_partition_per_run_and_refuses_a_run_twice(spark, sf0001):
    root = _scratch() + "/history"
    first = {r.target: r.rows_written for r in import_run.archive_staging_snapshot(spark, sf0001, "r1", root).collect()}
    with pytest.raises(ValueError):
        import_run.archive_staging_snapshot(spark, sf0001, "r1", root)
    import_run.archive_staging_snapshot(spark, sf0001, "r2", root)
    assert sorted(os.listdir(f"{root}/detail_history")) == ["run_id=r1", "run_id=r2"]
    history = spark.read.parquet(f"{root}/detail_history")
    assert history.where("run_id = 'r1'").count() == history.where("run_id = 'r2'").count() == first["detail_history"]


def test_an_interrupted_import_restarts_to_the_same_tables(spark, sf0001, monkeypatch):
    root = _scratch() + "/targets"
    real = import_run.note_rows

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(import_run, "note_rows", fail)
    with pytest.raises(RuntimeError):
        import_run.run_import(spark, sf0001, root, ImportConfig())
    assert TableSet(spark, root).read("bill").count() == spark.read.parquet(os.path.join(sf0001, "bill.parquet")).count()
    monkeypatch.setattr(import_run, "note_rows", real)
    resumed = {r.target: r.rows_added for r in import_run.run_import(spark, sf0001, root, ImportConfig()).rows_added.collect()}
    clean_root = _scratch() + "/targets"
    clean = {r.target: r.rows_added for r in import_run.run_import(spark, sf0001, clean_root, ImportConfig()).rows_added.collect()}
    assert resumed == clean
    for name in ("bill", "bill_line", "bill_note", "bill_ext", "provider_registry", "provider"):
        a = TableSet(spark, root).read(name)
        b = TableSet(spark, clean_root).read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_missing_tables_are_created_and_others_kept(spark):
    ts = TableSet(spark, _scratch() + "/tables")
    ts.append("bill_ext", spark.createDataFrame([(1,)], SCHEMAS["bill_ext"]))
    ts.create_missing(["bill_ext", "import_batch"])
    ts.commit()
    assert ts.read("bill_ext").count() == 1
    assert ts.read("import_batch").count() == 0 and ts.read("import_batch").schema == SCHEMAS["import_batch"]


def test_small_files_share_a_stream_batch_and_a_repeated_one_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(f"f{i % 12:02}", i // 12 + 1, f"line {i}".ljust(400)) for i in range(48)]
    lines = spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA)
    for _ in range(2):
        lines.repartition(12, "line_no").write.mode("append").parquet(f"{base}/landing")
        start_detail_stream(spark, f"{base}/landing", f"{base}/detail", f"{base}/checkpoint").awaitTermination()
    got = read_staged_stream(spark, f"{base}/detail").select("source_file", "line_no").collect()
    assert sorted(tuple(r) for r in got) == sorted(r[:2] for r in rows)
    assert len([f for f in os.listdir(f"{base}/checkpoint/commits") if f.isdigit()]) == 2  # one batch per start
