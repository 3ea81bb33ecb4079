from pyspark.sql import functions as F

from billweave.llm import sharding
from tests.llm.corpus import documents


def check(placed, docs, shards, slack):
    rows = placed.collect()
    assert len(rows) == docs.count()
    sizes = [0] * shards
    slots = {}
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes) - min(sizes) <= slack
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_slots_gapless(spark):
    docs = documents(spark, plain=500).where("doc_id is null or doc_id != 306")
    placed = sharding.shard_documents(docs, shards=4)
    check(placed, docs, 4, slack=3000)
    copied = docs.groupBy("text").count().orderBy(F.desc("count")).first().text
    assert placed.where(F.col("text") == copied).select(F.count_distinct("shard")).first()[0] <= 2


def test_many_parts_per_shard_and_a_hot_text(spark):
    docs = documents(spark, plain=300).where("doc_id is null or doc_id != 306")
    text = docs.where("doc_id = 0").first().text
    hot = docs.unionByName(spark.range(10_000, 10_300).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")), True)
    check(sharding.shard_documents(hot, shards=4, part_bytes=20_000), hot, 4, slack=3000)


def test_no_documents(spark):
    assert sharding.shard_documents(documents(spark).limit(0)).count() == 0
