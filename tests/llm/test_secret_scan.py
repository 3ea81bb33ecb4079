import re
import tempfile

from billweave.llm import secret_scan
from billweave.llm.secret_scan import BASE_RULES, LEDGER, RULES, Rule, find_spans, scan_versions
from billweave.sources import TableSet
from tests.llm.corpus import documents

# invented secrets
KEY = "AKIA" + "ABCD1234" * 2
TEXTS = [
    (1, f"first.txt has {KEY} and PassWord = 'hunter2hunter2'"),
    (2, "ünïcode api_key:0123456789abcdef0123456789abcdef"),
    (3, "token = short, secret: token: abcdefghijkl"),
    (4, "see https://me:open-sesame@example.com or https://example.com/a:b@c"),
    (5, "a token of thanks, nothing else"),
    (6, None),
]


def plain(text, kind):
    """The base kinds as stated: match first, then drop those that are too short."""
    pattern, group, least = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
    }[kind]
    return [m.span() for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]


def test_base_kinds():
    for text in [t for _, t in TEXTS if t] + ["AKIAAKIA" + "Z" * 9, "f" * 31 + "g" + "0" * 33, "tokenſecret=12345678 tOken=\"'12345678"]:
        found = find_spans(text, BASE_RULES)
        for rule in BASE_RULES:
            assert [(s, e) for tag, s, e in found if tag == rule.tag] == plain(text, rule.kind)


def _ledger(spark):
    return TableSet(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger", LEDGER)


def _spans(frame):
    return {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in frame.collect()}


def test_only_new_blobs_and_changed_rules_are_scanned(spark):
    schema, ledger = "path long, text string", _ledger(spark)
    first = _spans(scan_versions(spark.createDataFrame(TEXTS, schema), "path", ledger))
    assert [k for k, _, _ in first[1]] == ["access", "assign"] and [k for k, _, _ in first[2]] == ["assign", "hex"]
    assert first[3] == first[5] == first[6] == [] and [k for k, _, _ in first[4]] == ["address"]
    assert ledger.read("scans").count() == 6

    # a copy under a new path and an older version of a known path: one new blob
    more = spark.createDataFrame([(7, TEXTS[0][1]), (8, TEXTS[0][1]), (5, f"old version {KEY}")], schema)
    second = scan_versions(more, "path", ledger).collect()
    assert {r.path: len(r.spans) for r in second} == {7: 2, 8: 2, 5: 1}
    assert ledger.read("scans").count() == 7

    changed = tuple(Rule("hex", r"[0-9a-f]{8,}", version=2) if r.kind == "hex" else r for r in RULES)
    third = _spans(scan_versions(spark.createDataFrame(TEXTS, schema), "path", TableSet(spark, ledger.root, LEDGER), changed))
    assert third[2] == first[2] and third[1] == first[1]
    rescans = [r.rules for r in ledger.__class__(spark, ledger.root, LEDGER).read("scans").collect() if "hex@2" in r.rules]
    assert rescans == [["hex@2"]] * 6


def test_odd_rows(spark):
    docs = documents(spark)
    found = scan_versions(docs, "doc_id", _ledger(spark))
    assert found.columns == ["doc_id", "blob", "spans"] and found.count() == docs.count()
    assert secret_scan.scan_versions(docs.limit(0), "doc_id", _ledger(spark)).count() == 0
