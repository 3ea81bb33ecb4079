import hashlib
import itertools
import random
import re

from billweave.llm import turn_repair
from billweave.llm.turn_repair import cheapest_edits, faults


def every_cheapest(initials, found):
    """Cost and least list over all edits, a whole table of (turns read, roles written) at a time."""
    best = {}
    todo = [(0, "", "")]  # turns read, audit, roles written
    limit = 4 * len(initials)

    def cost(audit):
        rows, total = iter(zip(initials, found)), 0
        for edit in audit:
            fault = next(rows)[1] if edit != "I" else None
            total += {"K": 0, "R": 3, "D": 4, "I": 3}[edit] + 3 * (fault == "truncated" and edit != "D")
        return total

    while todo:
        i, audit, roles = todo.pop()
        spent = cost(audit)
        if spent > limit:
            continue
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            best[audit] = spent
        if re.fullmatch("s?(ua)*u?", roles):
            for role in "ua":
                todo.append((i, audit + "I", roles + role))
            if i < len(initials):
                todo.append((i + 1, audit + "D", roles))
                if found[i] not in ("blank", "duplicate"):
                    todo.append((i + 1, audit + "K", roles + (initials[i] or "?")))
                    todo += [(i + 1, audit + "R", roles + role) for role in "ua"]
    return min((c, a) for a, c in best.items())


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(1)
    cases = [[(i, f)] for i in "suax" for f in (None, "blank", "truncated")]
    cases += [[(i, None) for i in r] for r in itertools.product("sua", repeat=3)]
    cases += [[(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice([None, None, "blank", "duplicate", "truncated"]))
               for _ in range(rng.randint(2, 5))] for _ in range(150)]
    for case in cases:
        initials, found = map(list, zip(*case))
        assert cheapest_edits(initials, found) == every_cheapest(initials, found), case


def by_table(initials, found):
    """The same result row by row, for long conversations."""
    follows, best = {"": "su", "s": "u", "u": "a", "a": "u"}, {"": (0, "")}

    def insert(best):
        for _ in range(3):
            for q, (c, s) in list(best.items()):
                r = "a" if q == "u" else "u"
                best[r] = min(best.get(r, (9**9, "")), (c + 3, s + "I"))
        return best

    best = insert(best)
    for initial, fault in zip(initials, found):
        after = {}
        for q, (c, s) in best.items():
            r, extra = "a" if q == "u" else "u", 3 * (fault == "truncated")
            options = [(q, c + 4, "D")]
            if fault not in ("blank", "duplicate"):
                options += [(r, c + 3 + extra, "R")] + [(initial, c + extra, "K")] * (initial != "" and initial in follows[q])
            for to, cost, edit in options:
                after[to] = min(after.get(to, (9**9, "")), (cost, s + edit))
        best = insert(after)
    return min(best[q] for q in ("", "a") if q in best)


def test_long_conversations_equal_a_table_of_costs():
    rng = random.Random(2)
    for n in (30, 400, 3000):
        initials = [rng.choice("ua") if rng.random() < 0.3 else "ua"[i % 2] for i in range(n)]
        found = [rng.choice([None] * 6 + ["blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(initials, found) == by_table(initials, found)


def test_faults():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \t"), ("user", " \t"), ("assistant", "so\n"), ("assistant", "so!\n"), ("assistant", "é")]
    assert faults(turns) == [None, "duplicate", "blank", "blank", "truncated", None, "truncated"]


def test_conversations_with_odd_rows(spark):
    # conversations made up for the test
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello."), (2, None, "assistant", "Yes."), (2, 3, None, None),
            (3, 0, "user", "Who?"), (3, 1, "user", "Where?"), (None, 0, "user", "Alone."), (None, 0, "user", "Alone.")]
    conversations = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(conversations).collect()}
    assert tuple(got[1])[1:8] == (2, 0, 0, 0, 0, 0, "KKK")
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 1, 7, "IKD") and [tuple(t) for t in got[2].repaired] == [("user", ""), ("assistant", "Yes.")]
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 1, 3, "KR")
    assert tuple(got[None])[1:8] == (0, 0, 1, 0, 1, 7, "KDI")  # KID is as cheap and comes later
    ids = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    report = {r.conv_id: r for r in turn_repair.repair_report(conversations, ids).collect()}
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello."
    assert report[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[9]) == (9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert turn_repair.repair_conversations(conversations.limit(0)).count() == 0
