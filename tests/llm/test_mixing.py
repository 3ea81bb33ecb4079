import pytest
from pyspark.sql import functions as F

from billweave.llm import mixing
from tests.llm.corpus import documents


def test_targets_stop_at_the_cap_and_share_the_rest():
    targets = mixing.capped_targets({"a": 10, "b": 1000, "c": 1000}, {"a": 3, "b": 1, "c": 2}, 1200)
    assert targets["a"] == 20
    assert targets["b"] == pytest.approx(1180 / 3) and targets["c"] == pytest.approx(2360 / 3)


def test_flow_reroutes_shared_documents_before_repeating_any():
    # only the shared documents can serve b; a has others of its own
    capacity = {("a",): 100, ("a", "b"): 100}
    assert mixing.route(capacity, {"a": 100, "b": 100}) == capacity
    given = mixing.route(capacity, {"a": 150, "b": 150})
    assert sum(given.values()) == 300 and max(given.values()) <= 200


def test_mixture_meets_its_targets(spark):
    docs = documents(spark, plain=400).where("doc_id is null or doc_id != 306")
    sized = docs.select(F.struct("doc_id", "source").alias("key"), F.array("source").alias("sources"),
                        mixing.word_count(F.col("text")).alias("size"))
    taken, quotas = mixing.mix_sources(sized)
    rows, again = taken.collect(), mixing.mix_sources(sized)[0].collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == docs.count()
    assert max(r.copies for r in rows) <= 2
    for q in quotas.collect():
        words = sum(r.size * r.copies for r in rows if r.key.source == q.source)
        assert words == pytest.approx(q.target, abs=250)


def test_rows_come_as_often_as_taken(spark):
    docs = documents(spark)
    mixed = mixing.sample_mixture(docs)
    assert mixed.columns == docs.columns and mixed.count() > docs.count()
    assert mixing.sample_mixture(docs.limit(0)).count() == 0


@pytest.mark.parametrize("repeats", [1, 2])
def test_share_is_filled_beside_a_very_long_document(spark, repeats):
    # one document holds most words; whatever the order, the short ones fill what it leaves
    docs = spark.createDataFrame([(i, 50 + i % 450) for i in range(1500)] + [(-1, 400_000)], "key long, size long")
    docs = docs.selectExpr("key", "array('a') pattern", "size", f"explode(sequence(1, {repeats})) n").drop("n")
    for seed in range(4):
        for share in (300_000 * repeats, 450_000 * repeats):
            rows = mixing.take_documents(docs, {("a",): share}, seed).collect()
            left = share - sum(r.size * r.copies for r in rows)
            assert len(rows) == 1501 * repeats and left >= 0
            assert all(r.size * repeats > left for r in rows if not r.copies)
