"""Secrets in every historical version of every text, each content scanned once.

A version is addressed by the SHA-256 of its content (its blob). A ledger records
which rules have been run on which blob, by rule version. A run scans only the pairs that the
ledger lacks: new blobs with all rules, known ones with rules that changed. Findings
are then joined back to every path that holds the blob, so copies and renames cost nothing.

The ledger is published with one commit at the end of a run. A run that stops
midway leaves it as it was.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.llm.tables import read
from billweave.operators.lineage import cut_lineage
from billweave.session import new_run_dir
from billweave.sources import TableSet


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``group`` of a match must have ``least`` characters. A changed rule takes a new ``version``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=1, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# formats that carry their own mark, and passwords inside addresses
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("address", r"[a-z][a-z0-9+.-]*://[^\s:/@]+:([^\s:/@]+)@", group=1, least=6),
)
RULES = BASE_RULES + FORMAT_RULES

SPANS = T.ArrayType(T.StructType([
    T.StructField("rule", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
LEDGER = {"scans": T.StructType([
    T.StructField("blob", T.StringType()), T.StructField("rules", T.ArrayType(T.StringType())), T.StructField("spans", SPANS)])}


def find_spans(text: str, rules) -> list[tuple[str, int, int]]:
    """``rule tag, start, end`` of every match, leftmost and non-overlapping per rule; offsets count code points."""
    found = []
    for rule in rules:
        for m in re.compile(rule.pattern, re.ASCII).finditer(text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((rule.tag, *m.span()))
    return found


def _blob():
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _scan(texts: DataFrame, rules) -> DataFrame:
    """``blob, rules, spans`` from rows ``blob, rules, text``."""
    by_tag = {rule.tag: rule for rule in rules}

    def run(batches):
        for batch in batches:
            tags = batch.column("rules").to_pylist()
            spans = [
                [dict(zip(("rule", "start", "end"), s)) for s in find_spans(text or "", [by_tag[t] for t in wanted])]
                for wanted, text in zip(tags, batch.column("text").to_pylist())
            ]
            kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(spans, kind)], ["blob", "rules", "spans"])

    return texts.select("blob", "rules", "text").mapInArrow(run, LEDGER["scans"])


def scan_versions(versions: DataFrame, path: str, ledger: TableSet, rules=RULES) -> DataFrame:
    """``<path>, blob, spans`` for every row of ``versions`` (columns ``path`` and ``text``), with the ledger brought up to date.

    ``spans`` holds ``kind, start, end`` in order of start, then of ``rules``. NULL
    texts are empty. Rows that repeat a path, its older versions among them, each keep their own result.
    """
    rules = tuple(rules)
    tags = F.array(*[F.lit(r.tag) for r in rules])
    rows = versions.select(F.col(path).alias("path"), "text").withColumn("blob", _blob()).withColumn("row", F.xxhash64("path"))
    scanned = ledger.read("scans").groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
    # one row stands for all that hold the same blob
    unseen = rows.groupBy("blob").agg(F.min("row").alias("row")).join(scanned, "blob", "left").select(
        "blob", "row", F.array_except(tags, F.coalesce("done", F.array().cast("array<string>"))).alias("rules")
    ).where(F.size("rules") > 0)
    texts = rows.join(cut_lineage(unseen, "unseen-blobs"), ["blob", "row"])
    ledger.append("scans", _scan(texts, rules).dropDuplicates(["blob"]))
    ledger.commit()

    current = ledger.read("scans").where(F.size("spans") > 0).select("blob", F.inline("spans")).where(F.array_contains(tags, F.col("rule")))
    place = F.struct("start", F.array_position(tags, F.col("rule")).alias("rank"), F.substring_index("rule", "@", 1).alias("kind"), "end")
    ordered = F.transform(F.sort_array(F.collect_list(place)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    findings = current.groupBy("blob").agg(ordered.alias("spans"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return rows.select("path", "blob").join(findings, "blob", "left").select(F.col("path").alias(path), "blob", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark, root: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document, with a ledger of its own."""
    ledger = TableSet(spark, new_run_dir(spark, "secret-ledger"), LEDGER)
    found = scan_versions(read(spark, root, "documents"), "doc_id", ledger)
    base = [r.kind for r in BASE_RULES]
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in base],
                        F.sha2(spelled(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"))
