import random
import re

import pytest
from pyspark.sql import functions as F

from billweave.llm import similar_sets
from tests.llm.corpus import documents, sentence


def brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()})
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    smallest = {k: min((d for d in v if d is not None), default=None) for k, v in groups.items()}
    return sorted(((d, len(sets[i]), smallest[find(i)]) for i, (d, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, n, percent):
    docs = documents(spark)
    got = similar_sets.similar_documents(docs, n, percent).collect()
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], n, percent)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == want


def test_large_groups_in_blocks_lose_no_link(spark, monkeypatch):
    # a chain of drifting copies: neighbours are linked, the ends are far apart
    rng = random.Random(9)
    words, rows = sentence(rng, 120).split(" "), []
    for i in range(60):
        words[(7 * i) % 120] = f"new{i}"
        rows.append((i, " ".join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = brute_force(rows, 3, 90)
    monkeypatch.setattr(similar_sets, "BLOCK", 7)
    got = similar_sets.similar_documents(docs, 3, 90).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == want


def test_one_document_per_component_stays(spark):
    docs = documents(spark)
    kept = similar_sets.keep_one_per_component(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert {0, 1, 2, 300, 301, 306} <= set(ids) and not {100, 107, 200, 207} & set(ids)
    assert similar_sets.keep_one_per_component(docs.where(F.lit(False))).count() == 0


def test_repeated_rows_and_shared_ids_leave_one_row(spark):
    rng = random.Random(4)
    story, other, third = (sentence(rng, 80) for _ in range(3))
    rows = [(1, story), (1, story), (1, story + " end"), (2, story), (None, other), (None, other), (None, other + " end"),
            (3, third), (3, third), (4, None), (4, None), (5, ""), (None, None)]
    kept = similar_sets.keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id for r in kept), key=str) == [1, 3, 4, 5, None, None]
    assert sum((r.text or "").startswith(other) for r in kept) == 1
