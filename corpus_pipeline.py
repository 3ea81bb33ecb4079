"""From raw documents to training shards, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billweave.llm import decontamination, mixing, quality, sharding, similar_sets
from billweave.llm.tables import read
from billweave.operators.lineage import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the limits of their language and source."""
    return quality.keep_sound_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80 percent of its five-word shingles."""
    return similar_sets.keep_one_per_component(docs, n=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote ten or more words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixing.sample_mixture(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into shards of equal bytes."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixture", source_mixture),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's output is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
