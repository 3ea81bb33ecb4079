import collections
import random
import re

from billweave.llm import quality
from billweave.operators.lineage import cut_lineage
from tests.llm.corpus import documents, sentence


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    made = [(900, "a b c a b c a\nx\nx\n \n \nx #&|"), (901, "a a a a"), (902, "a b"), (903, "a b c d a b c")]
    docs = documents(spark).unionByName(
        spark.createDataFrame([(i, t, "en", "s1", "kept", 1) for i, t in made], documents(spark).schema))
    rows = quality.with_measures(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r[m] for m in quality.MEASURES) == measures(r.text)


def test_limits_follow_the_group(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 80), "en", "prose") for i in range(150)]
    rows += [(1000 + i, " | ".join(sentence(rng, 80).split(" ")), "en", "tables") for i in range(150)]
    # the same marks are ordinary among tables and foreign to prose
    rows += [(2000, " | ".join(sentence(rng, 80).split(" ")), "en", "prose")]
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], documents(spark).schema)
    kept = quality.keep_sound_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {2000}


def test_odd_rows_get_a_verdict(spark):
    docs = documents(spark)
    measured = cut_lineage(quality.with_measures(docs))
    judged = quality.judge(measured, quality.adaptive_limits(measured))
    assert judged.count() == docs.count()
    assert judged.where("kept is null or base_failed is null or (base_failed and kept)").count() == 0
    assert quality.keep_sound_documents(docs.limit(0)).count() == 0


def test_a_small_source_shapes_its_own_limits(spark):
    rng = random.Random(2)
    table = lambda: " | ".join(sentence(rng, 80).split(" "))
    rows = [(i, sentence(rng, 80), "en", "prose") for i in range(400)]
    rows += [(1000 + i, table(), "en", "tables") for i in range(30)]  # ordinary in their source
    rows += [(2000, table(), "en", "notes"), (2001, sentence(rng, 80), "en", "notes")]  # too few to tell: judged by language
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], documents(spark).schema)
    assert {r.doc_id for r in quality.keep_sound_documents(docs).collect()} == {r[0] for r in rows} - {2000}


def test_limits_do_not_hang_on_the_order_of_rows(spark):
    rng = random.Random(3)
    rows = [(sentence(rng, rng.randint(60, 90)) + " #" * rng.randint(0, 9), "en", f"s{i % 2}") for i in range(2000)]
    found = []
    for parts in (1, 7):
        docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(parts)
        found.append(sorted(map(str, quality.adaptive_limits(cut_lineage(quality.with_measures(docs))).collect())))
        rng.shuffle(rows)
    assert found[0] == found[1] and len(found[0]) == 2
