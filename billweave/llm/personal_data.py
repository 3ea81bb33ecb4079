"""Personal data by weak supervision.

Fixed patterns (the base) find e-mail and IP addresses, card and phone numbers.
Secrets such as access tokens have no fixed form, so three labelers vote on
every candidate string: its shape (regex), a gazetteer of words that name
secrets, and the marks around it (context). Nobody labels data by hand:
expectation-maximisation over the vote patterns estimates how reliable each
labeler is and how likely each pattern is a secret. With those likelihoods
as soft labels a logistic regression over span features is trained and decides
on the candidates. Base spans always stay.

Texts are read once, whole, in Arrow batches, without a shuffle. The votes and
features of all candidates are counted by pattern; labelers and features are
few and discrete, so these counts have a fixed bound (``PATTERNS``) and are all that
reaches the driver.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.llm.tables import read
from billweave.operators.lineage import cut_lineage

KINDS = ("email", "ip", "card", "phone", "secret")
PATTERNS = 3**3 * 4**4  # votes of three labelers times four features of four levels

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# unbroken strings long enough to be keys (they count if they hold a digit), and what labelers look at around them
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}")
SECRET_WORDS = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "api_key", "auth", "bearer", "credential")
_NAMED = re.compile(r"(?:^|[^a-z])(?:" + "|".join(SECRET_WORDS) + r")[^a-z]*$")
_KEY_SHAPE = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9_/+-]{20,}")
CONTEXT_CHARS = 24

SPAN = "kind:string,start:int,end:int,votes:array<int>,features:array<int>"


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield "email", start, match.end()
            end = match.end()
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of the fixed patterns, leftmost and non-overlapping per kind."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _level(value: float, steps: tuple) -> int:
    return sum(value >= s for s in steps)


def secret_candidates(text: str, taken: list[tuple[str, int, int]]):
    """Strings that may be secrets, with the votes (1 yes, -1 no, 0 none) and features of each."""
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        if not _DIGIT.search(m[0]) or any(s < end and start < e for _, s, e in taken):
            continue
        word, before = m[0], text[max(0, start - CONTEXT_CHARS):start].lower()
        digits = sum("0" <= c <= "9" for c in word) / len(word)
        shape = 1 if _KEY_SHAPE.fullmatch(word) else -1
        named = 1 if _NAMED.search(before) else 0
        quoted = text[end:end + 1] in "\"'`" and end < len(text)
        assigned = before.rstrip("\"'` ").endswith(("=", ":"))
        context = 1 if quoted and assigned else -1 if not quoted and not assigned else 0
        features = [
            _level(len(word), (24, 32, 48)), _level(digits, (0.15, 0.4, 0.8)),
            _level(len(set(word)), (8, 12, 20)), 2 * assigned + quoted,
        ]
        yield "secret", start, end, [shape, named, context], features


def label_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row: base spans and candidates with votes and features."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def label(batches):
        for batch in batches:
            spans = []
            for text in batch["text"]:
                text = text or ""
                base = base_spans(text)
                rows = [{"kind": k, "start": s, "end": e, "votes": None, "features": None} for k, s, e in base]
                if _DIGIT.search(text):
                    rows += [dict(zip(("kind", "start", "end", "votes", "features"), c)) for c in secret_candidates(text, base)]
                spans.append(rows)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(
        label, f"doc_id {kind}, spans array<struct<{SPAN}>>"
    )


@dataclass
class Supervision:
    """What the labelers taught: ``posterior`` by vote pattern, accuracies, and the classifier's weights."""

    posterior: dict
    accuracies: list
    weights: list
    intercept: float


def estimate_reliability(counts: dict, rounds: int = 50) -> tuple[dict, list]:
    """EM over vote patterns: how likely each pattern is true, and each labeler's accuracy.

    ``counts`` maps vote tuples to numbers of candidates. Labelers err
    independently given the truth; an abstention says nothing.
    """
    accuracy, prior = [0.8] * len(next(iter(counts), ())), 0.5
    posterior = {}
    for _ in range(rounds):
        for votes in counts:
            odds = math.log(prior / (1 - prior)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
            posterior[votes] = 1 / (1 + math.exp(-odds))
        total = sum(counts.values())
        prior = min(0.95, max(0.05, sum(n * posterior[v] for v, n in counts.items()) / total)) if total else 0.5
        for i in range(len(accuracy)):
            voted = sum(n for v, n in counts.items() if v[i])
            right = sum(n * (posterior[v] if v[i] > 0 else 1 - posterior[v]) for v, n in counts.items() if v[i])
            # a labeler stays better than chance, else the two classes could swap
            accuracy[i] = min(0.98, max(0.55, (right + 8) / (voted + 10)))
    return posterior, accuracy


def _one_hot(features) -> np.ndarray:
    row = np.zeros(4 * len(features))
    row[[4 * i + f for i, f in enumerate(features)]] = 1.0
    return row


def train(labelled: DataFrame, steps: int = 300) -> Supervision:
    """Fit reliabilities and the span classifier on the counts of all candidates."""
    spans = labelled.select(F.explode("spans").alias("s")).where("s.votes is not null")
    counted = spans.groupBy("s.votes", "s.features").count().collect()  # at most PATTERNS rows
    votes: dict = {}
    for r in counted:
        votes[tuple(r.votes)] = votes.get(tuple(r.votes), 0) + r["count"]
    posterior, accuracies = estimate_reliability(votes)
    if not counted:
        return Supervision(posterior, accuracies, [0.0] * 16, -1.0)
    x = np.array([_one_hot(r.features) for r in counted])
    y = np.array([posterior[tuple(r.votes)] for r in counted])
    n = np.array([r["count"] for r in counted], float)
    n /= n.sum()
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(steps):
        error = n * (1 / (1 + np.exp(-(x @ w + b))) - y)
        w -= 4.0 * (x.T @ error + 1e-4 * w)
        b -= 4.0 * error.sum()
    return Supervision(posterior, accuracies, w.tolist(), float(b))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs`` (``doc_id, text``).

    Both are arrays of ``start, rank, kind, end`` in order of start, then kind
    (``KINDS``); offsets count code points, ends are exclusive. ``spans`` adds the
    candidates that the trained classifier accepts. NULL texts are empty.
    """
    labelled = cut_lineage(label_documents(docs), "labelled-spans")
    model = train(labelled)
    weights = F.array(*[F.lit(w) for w in model.weights])
    score = lambda s: F.aggregate(
        F.transform(s["features"], lambda f, i: F.get(weights, i * 4 + f)), F.lit(model.intercept), lambda a, w: a + w
    )
    ranks = F.array(*[F.lit(k) for k in KINDS])
    order = lambda spans: F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(ranks, s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")
    )))
    return labelled.select(
        "doc_id", order(F.filter("spans", lambda s: s["votes"].isNull())).alias("base"),
        order(F.filter("spans", lambda s: s["votes"].isNull() | (score(s) > 0))).alias("spans"),
    )


def personal_data_spans(spark, root: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(read(spark, root, "documents"))
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(spelled("base"), 256).alias("base_sha256"),
                        spelled("spans").alias("spans"))
