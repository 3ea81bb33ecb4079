import re

from billweave.llm import decontamination
from tests.llm.corpus import documents, sentence


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        terms = words(item)
        size = min(window, len(terms))
        for start in range(len(terms) - size + 1 if terms else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == terms[start:start + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_matches_equal_a_plain_search(spark):
    import random

    rng = random.Random(5)
    passage, other = sentence(rng, 25), sentence(rng, 14)
    items = [(1, passage), (22, other), (3, "Short é item"), (4, None), (5, "--"), (1, passage)]
    made = [(900, f"before, {passage.upper()}! after"), (901, " ".join(passage.split()[8:18])), (902, " ".join(passage.split()[8:17])),
            (903, f"x SHORT é-item y {other} {other}"), (904, "SHORT É item"), (905, passage + " " + passage)]
    base = documents(spark)
    docs = base.unionByName(spark.createDataFrame([(i, t, "en", "s1", "kept", 1) for i, t in made], base.schema))
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == brute_force(r.text, items)
        assert r.contaminated == (r.n_hit > 0)


def test_proximity_matches_tolerate_a_changed_word(spark):
    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliett"
    docs = spark.createDataFrame([(1, item.replace("echo", "other")), (2, "alpha bravo and much else")], "doc_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert (rows[1].n_items, rows[1].n_near_items) == (0, 1)
    assert (rows[2].n_items, rows[2].n_near_items) == (0, 0)


def test_windows_in_blocks_find_the_same(spark, monkeypatch):
    docs = documents(spark)
    items = docs.where("doc_id in (4, 5, 6)").selectExpr("doc_id item_id", "text")
    whole = {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}
    monkeypatch.setattr(decontamination, "WINDOWS_PER_BLOCK", 100)
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == whole
    assert not whole & {4, 5, 6} and {7, 300, None} <= whole


def test_empty_tables(spark):
    docs = documents(spark)
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, none).where("contaminated").count() == 0
    assert decontamination.contamination(docs.limit(0), none).count() == 0


def test_proximity_matches_tolerate_a_changed_rare_word(spark):
    terms = "alpha bravo charlie delta echo foxtrot golf hotel india juliett".split()
    item = " ".join(terms)
    # every term but the two replaced ones is common; a term that comes twice may lack one of its places
    docs = [(1, item.replace("echo", "other").replace("golf", "other")), (2, "Echo golf and much else"),
            (3, "one two three one four five six seven eight nine".replace("one", "other", 1))]
    docs += [(10 + i, " ".join(t for t in terms[::-1] if t not in ("echo", "golf"))[:12 * (i + 1)]) for i in range(4)]
    items = [(7, item), (8, "one two three one four five six seven eight nine")]
    found = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: (r.n_items, r.n_near_items) for r in found.collect()}
    assert (rows[1], rows[2], rows[3]) == ((0, 1), (0, 0), (0, 1))
