"""Jobs over single delivered files: importing them one after another, and writing a copy that can be shared."""

from __future__ import annotations

import itertools
import json
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import slice_field
from billweave.operators.records import LINE_KEY, drop_blank_records, one_row_per_line
from billweave.plans.bills import add_late_bill_lines
from billweave.plans.import_run import INPUT_TABLES, rows_added_by
from billweave.plans.import_turns import ImportTurns
from billweave.plans.staging import ExtractSource
from billweave.session import new_run_dir
from billweave.sources import TableSet

LATE = "late lines after "
PARTS, SMALLEST_PART = 4, 50  # a stopped import repeats at most one group, and each group reads the earlier files again


def import_deliveries_in_turn(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Import the extract's files in order of their names, each as a run of its own that builds on the earlier ones.

    After each file, bills that are already loaded get the lines of this and earlier files that
    they still lack. One row per file tells what it added.

    Files are imported in up to ``PARTS`` groups. Each group is committed together with its counts. Started again with the
    same ``root``, the job skips what is committed and leaves the same tables and report as an uninterrupted run.
    """
    root = root or new_run_dir(spark, "deliveries")
    lines = ExtractSource(spark, data_dir).lines
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    notes = TableSet.open_from(spark, root, data_dir, INPUT_TABLES).notes()
    waiting = [name for name in names if rows_added_by(notes, name) is None]
    size = max(SMALLEST_PART, -(-len(names) // PARTS))
    for start in range(0, len(waiting), size):
        files = waiting[start:start + size]
        turns = ImportTurns(spark, data_dir, root, files)
        added = add_late_bill_lines(spark, data_dir, root, lines=lines.where(F.col("source_file") <= files[-1]), runs=turns.runs)
        turns.commit(added, LATE)
    notes, report = TableSet(spark, root).notes(), []
    late_lines = {name: int(n[len(LATE) + end:]) for n in notes if n.startswith(LATE) for name, end in [json.JSONDecoder().raw_decode(n[len(LATE):])]}
    for name in names:
        added = rows_added_by(notes, name)
        report.append((name, added["provider_registry"], added["bill"], added["bill_line"], late_lines[name], added["headers_held"]))
    return spark.createDataFrame(
        report, "source_file string, providers_added long, bills_added long, lines_added long, late_lines_added long, headers_held long")


# 1-based first and last character of what tells who a claimant is
LAST_NAME, FIRST_NAME, INITIAL, SECURITY_NUMBER, BIRTH_DATE = (271, 300), (301, 320), (321, 321), (322, 332), (341, 348)
REPLACED = {"last_name": LAST_NAME, "first_name": FIRST_NAME, "security_number": SECURITY_NUMBER}


def _stand_in(field: Column, text: Column, key: str) -> Column:
    """Eleven characters of a keyed hash, which fit every field; a blank text stays blank."""
    digest = F.sha2(F.concat(F.lit(f"{key}/"), field, F.lit("/"), text, F.lit(f"/{key}")), 256)
    return F.when(text == "", "").otherwise(F.left(F.base64(F.unhex(digest)), F.lit(11)))


def _claimant_text(field: str) -> Column:
    first, last = REPLACED[field]
    return slice_field("value", first, last - first + 1)


def _hash_key(records: DataFrame, secret: str) -> str:
    """The first key made from ``secret`` under which no two texts of a field share a stand-in and no stand-in is a text that occurs."""
    fields = F.array(*[F.struct(F.lit(c).alias("field"), _claimant_text(c).alias("text")) for c in REPLACED])
    texts = records.select(F.inline(fields)).where("text != ''").distinct()
    for turn in itertools.count():
        key = f"{secret}/{turn}"
        used = texts.select("field", F.explode(F.array("text", _stand_in(F.col("field"), F.col("text"), key))).alias("text"))
        if used.groupBy("field", "text").count().where("count > 1").isEmpty():
            return key


def _cut(span: tuple[int, int]) -> Column:
    return F.substring("value", span[0], span[1] - span[0] + 1)


def without_claimants(lines: DataFrame, secret: str) -> DataFrame:
    """Records of ``lines`` with stand-ins for claimants' names and social security numbers, and birth dates cut to the year.

    Everything else keeps its place. Equal texts of a field get equal stand-ins. Who does not know ``secret``
    cannot tell which text a stand-in replaces. Records that end before the birth date lose all from the last name on.
    """
    records = drop_blank_records(lines)
    key = _hash_key(records, secret)
    born = _cut(BIRTH_DATE)
    year = F.when(born.rlike("^[0-9]{8}$"), F.concat(F.left(born, F.lit(4)), F.lit("0101"))).otherwise(" " * 8)
    padded = lambda c: F.rpad(_stand_in(F.lit(c), _claimant_text(c), key), REPLACED[c][1] - REPLACED[c][0] + 1, " ")
    before = F.left("value", F.lit(LAST_NAME[0] - 1))
    whole = F.concat(before, padded("last_name"), padded("first_name"), F.lit(" "), padded("security_number"),
                     _cut((SECURITY_NUMBER[1] + 1, BIRTH_DATE[0] - 1)), year, F.substr("value", F.lit(BIRTH_DATE[1] + 1)))
    short = F.rpad(before, F.length("value"), " ")
    value = F.when(F.length("value") >= BIRTH_DATE[1], whole).otherwise(short)
    return one_row_per_line(records).select(*LINE_KEY, value.alias("value"))


def write_shareable_extract(spark: SparkSession, data_dir: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """A copy of the extract without claimants' names, social security numbers and birth dates.

    Without a ``secret`` a new one is drawn, which only the plan of the returned rows still holds. The copy is also
    written to ``text`` under ``root``, as one text file per ``source_file`` with its lines in order. The returned rows
    are made from the extract again when they are used, so that the record text is not stored a second time.
    """
    root = root or new_run_dir(spark, "shareable")
    copy = without_claimants(ExtractSource(spark, data_dir).lines, secret or secrets.token_hex(32))
    in_order = copy.repartition("source_file").sortWithinPartitions(*LINE_KEY)
    in_order.select("source_file", "value").write.partitionBy("source_file").text(f"{root}/text")
    return copy
