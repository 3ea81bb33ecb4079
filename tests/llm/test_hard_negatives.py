import math
import random

import pytest
from pyspark.sql import functions as F

from billweave.llm import hard_negatives


def brute_force(rows, every):
    usable = {}
    for vec_id, label, vector in sorted((r for r in rows if None not in r), key=lambda r: r[:2]):
        if all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor, (label, query) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, (_, v) in usable.items() if i != anchor)
        for p, positive in [s for s in scored if usable[s[1]][0] == label][:5]:
            inside = [(n, i) for n, i in scored if usable[i][0] != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows, block_anchors", [(8192, 1024), (40, 7)])
def test_equal_to_scoring_all_rows(spark, monkeypatch, block_rows, block_anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, (i * 7) % 4 if i % 9 else i % 4, [c + rng.gauss(0, 0.15) for c in centres[i % 4]]) for i in range(300)]
    rows += [(300 + i, i % 2, rows[5][2]) for i in range(12)]  # ties
    rows += [(400, None, rows[0][2]), (405, 1, None), (410, 1, [0.1, None]), (415, 1, [float("nan")] * 20), (420, 1, [float("inf")] * 20),
             (425, 1, []), (430, 2, [0.5] * 3), (None, 1, rows[0][2]), (0, 3, rows[1][2])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, block string")
    as_stored = [tuple(r)[:3] for r in vectors.collect()]
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(as_stored, 5) and got


def test_nothing_to_mine(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
