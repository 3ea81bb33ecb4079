"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns. Editing walks a lattice whose nodes are ``(turns read, role written last)``: a turn is kept, given another
role or deleted, and empty turns may be inserted. Dijkstra's search runs from both
ends. When the two meet, it goes on until no other crossing can cost as little, so that of
all cheapest edits the alphabetically least list is chosen.

Nodes remember the edit that led to them, not the whole list, so memory grows with the
length of a conversation and not with its square.
"""

from __future__ import annotations

import re
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}  # keep, change the role, delete, insert an empty turn
TRUNCATED_COST = 3  # of leaving a truncated turn in
# the role initial written last ("" before any), and what may follow it
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
REPAIRED = "array<struct<role:string,text:string>>"


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of every ``(role, text)``: ``blank``, ``duplicate``, ``truncated`` or None."""
    seen, out = set(), []
    for turn in turns:
        last = _LAST.search(turn[1])
        out.append("blank" if not last else "duplicate" if turn in seen else None if last[0] in ".!?" else "truncated")
        seen.add(turn)
    return out


def _made_role(written: str) -> str:
    """The only role, user or assistant, that may follow."""
    return "a" if written == "u" else "u"


def _steps(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """``before, edit, cost, after`` of every way past one turn."""
    steps = [(q, "D", COSTS["D"], q) for q in FOLLOWS]
    if fault in ("blank", "duplicate"):
        return steps
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for q, allowed in FOLLOWS.items():
        if initial and initial in allowed:
            steps.append((q, "K", COSTS["K"] + extra, initial))
        steps.append((q, "R", COSTS["R"] + extra, _made_role(q)))
    return steps


INSERTS = [(q, "I", COSTS["I"], _made_role(q)) for q in FOLLOWS]


def _letters(path, forward: bool) -> str:
    out = []
    while path:
        out.append(path[0])
        path = path[1]
    return "".join(reversed(out) if forward else out)


def _less(a, b, forward: bool) -> bool:
    """Whether the edits of path ``a`` come before those of ``b``; both lead to one node at one cost."""
    if not forward:
        while a is not b and a and b and a[0] == b[0]:
            a, b = a[1], b[1]
        return a is not b and (not a or (bool(b) and a[0] < b[0]))
    first, second = [], []
    while a is not b:  # back to where they part; a path's third entry is its length
        longer_a, longer_b = (a[2] if a else 0), (b[2] if b else 0)
        if longer_a >= longer_b:
            first.append(a[0])
            a = a[1]
        if longer_b >= longer_a:
            second.append(b[0])
            b = b[1]
    return first[::-1] < second[::-1]


def cheapest_edits(initials: list[str], found: list[str | None]) -> tuple[int, str]:
    """Cost and list of the cheapest edits; of equally cheap lists the least in ASCII order."""
    n = len(initials)
    if not n:
        return 0, ""
    steps = [_steps(i, f) for i, f in zip(initials, found)]

    class Side:
        def __init__(self, starts, forward):
            self.forward, self.heap, self.labels, self.settled = forward, [], {}, {}
            for node in starts:
                self.offer(node, 0, None)

        def offer(self, node, cost, path):
            known = self.labels.get(node)
            if known is None or cost < known[0]:
                # of equal costs, nodes that free edits lead away from come first
                heappush(self.heap, (cost, node[0] if self.forward else -node[0], node))
            elif cost > known[0] or not _less(path, known[1], self.forward):
                return
            self.labels[node] = (cost, path)

        def neighbours(self, node):
            row, written = node
            for shift, edges in ((0, INSERTS), (1, steps[row] if self.forward and row < n else steps[row - 1] if not self.forward and row else ())):
                for before, edit, cost, after in edges:
                    if self.forward and before == written:
                        yield (row + shift, after), edit, cost
                    elif not self.forward and after == written:
                        yield (row - shift, before), edit, cost

        def top(self):
            while self.heap and (self.heap[0][2] in self.settled):
                heappop(self.heap)
            return self.heap[0][0] if self.heap else float("inf")

    ahead, back = Side([(0, "")], True), Side([(n, q) for q in ENDS], False)
    best, edits = float("inf"), None
    while (low := (ahead.top(), back.top())) and sum(low) <= best and min(low) < float("inf"):
        side, other = (ahead, back) if low[0] <= low[1] else (back, ahead)
        node = heappop(side.heap)[2]
        cost, path = side.settled[node] = side.labels[node]
        for near, edit, step in side.neighbours(node):
            longer = (edit, path, (path[2] if path else 0) + 1)
            if near not in side.settled:
                side.offer(near, cost + step, longer)
            if near in other.settled:
                total, rest = cost + step + other.settled[near][0], other.settled[near][1]
                if total <= best:
                    first, last = (longer, rest) if side.forward else (rest, longer)
                    joined = _letters(first, True) + _letters(last, False)
                    if total < best or joined < edits:
                        best, edits = total, joined
    return best, edits


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after a list of edits."""
    out, written, rest = [], "", iter(turns)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[_made_role(written)]
        out.append((role, text))
        written = role[:1]
    return out


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired``, one row per conversation.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are ignored. Turns are read in order of ``turn`` (NULL
    first), ties by role and text. NULL roles and texts count as empty. ``gaps`` counts missing turn numbers, the next three the turns
    by their first fault, ``illegal`` the neighbours whose roles cannot follow each other. ``audit`` lists the edits by initial
    (see ``COSTS``), ``repaired`` the turns that they leave.

    A conversation is repaired in one piece, as it is one training example.
    """
    empty = F.lit("")
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))))
    numbers = F.array_distinct(F.array_compact(F.transform("turns", lambda t: t["turn"])))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", gaps.alias("gaps"), "turns")
    kind = grouped.schema["conv_id"].dataType.simpleString()
    counts = ("blank", "duplicate", "truncated")

    def repair(batches):
        for batch in batches:
            rows = []
            for turns in batch.column("turns").to_pylist():
                turns = [(t["role"], t["text"]) for t in turns]
                found, initials = faults(turns), [role[:1] for role, _ in turns]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                cost, audit = cheapest_edits(initials, found)
                repaired = [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]
                rows.append((*[found.count(c) for c in counts], illegal, cost, audit, repaired))
            columns = list(zip(*rows)) if rows else [[]] * 7
            types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("gaps"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["conv_id", "gaps", *counts, "illegal", "cost", "audit", "repaired"])

    return grouped.mapInArrow(
        repair, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired {REPAIRED}")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired turns for every id of ``conv_ids``, also those without any turn left."""
    done = repair_conversations(conversations)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conv_ids.select("conv_id").distinct().join(done, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce(lines, F.lit("")), 256).alias("repaired_sha256"))
