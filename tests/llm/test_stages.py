"""Every stage from raw documents to shards keeps the columns it is given, whatever they are called."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents

ADDED = ("_key", "row_key", "_at", "_copy", "key", "row", "at", "part", "_kept")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_pass_on_columns_of_any_name(spark, sf0001, name, stage):
    docs = documents(spark)
    marked = docs.withColumns({c: F.concat(F.lit(c), F.xxhash64("doc_id", "text")) for c in ADDED})
    got = stage(spark, marked, sf0001)
    assert got.columns[:len(marked.columns)] == marked.columns
    assert got.columns[len(marked.columns):] == (["size", "shard", "slot"] if name == "shards" else [])
    for r in got.select(*marked.columns, F.xxhash64("doc_id", "text").alias("expected")).collect():
        assert all(r[c] == f"{c}{r.expected}" for c in ADDED)
    assert got.count() == stage(spark, docs, sf0001).count() > 0
    assert stage(spark, marked.limit(0), sf0001).count() == 0
