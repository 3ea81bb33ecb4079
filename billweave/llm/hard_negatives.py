"""Hard negatives for contrastive training, by a vertical scan of vector blocks.

For every anchor, its nearest rows of the same label are positives. Hard
negatives are the nearest rows of other labels whose score lies in a window below a
positive's score: close enough to teach something, not so close that they are
probably unlabelled positives.

Rows are packed into blocks that store one dimension after the other. An anchor
reads a block's dimensions in the order of its own descending magnitudes. The least
and most that the unread dimensions can still add, known from each dimension's
minimum and maximum in the block, bound every row's score. Rows that can no longer be among the
first drop out, until the rest is exact.

Anchors are a stated part of all rows and meet them in blocks: a task holds one
block of rows and one block of anchors, so its memory is fixed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billweave.operators.lineage import cut_lineage

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
DIMENSIONS_PER_STEP = 8
SCALE = 256  # a component x counts as floor(SCALE * x), so scores are whole numbers


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: rows that can take part, with whole-number components.

    Rows without an id, label or vector, or with a missing or non-finite
    component, are left out. Of rows that share an id the one with the smallest label and vector counts.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~broken)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("_r"))
    return one.select("vec_id", "_r.*")


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Dimensions by rows; shorter vectors end in zeros."""
    out = np.zeros((width, len(vectors)), np.int64)
    for i, v in enumerate(vectors):
        out[:len(v), i] = v
    return out


def _vector_blocks(rows: DataFrame, count: int) -> DataFrame:
    """``block, ids, labels, width, dimensions``: about ``BLOCK_ROWS`` rows each."""
    kind = rows.schema["label"].dataType.simpleString()

    def listed(column):
        return pa.array([column.to_pylist()], pa.list_(column.type))

    def pack(table: pa.Table) -> pa.Table:
        vectors = table["vector"].to_pylist()
        width = max(map(len, vectors))
        return pa.table({
            "block": table["block"][:1], "ids": listed(table["vec_id"]), "labels": listed(table["label"]),
            "width": pa.array([width], pa.int32()), "dimensions": [_matrix(vectors, width).tobytes()],
        })

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    return dealt.groupBy("block").applyInArrow(
        pack, f"block int, ids array<long>, labels array<{kind}>, width int, dimensions binary")


def vertical_scan(query: np.ndarray, dimensions: np.ndarray, lowest: np.ndarray, highest: np.ndarray, candidates: np.ndarray, stays):
    """The candidates left, with exact scores.

    ``stays(least, most)`` says which rows may still matter, given the bounds of their scores.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.stack([query * lowest, query * highest])[:, order]
    rest_least = np.append(np.cumsum(ends.min(0)[::-1])[::-1], 0)
    rest_most = np.append(np.cumsum(ends.max(0)[::-1])[::-1], 0)
    scores = np.zeros(len(candidates), np.int64)
    for at in range(0, len(order), DIMENSIONS_PER_STEP):
        read = order[at:at + DIMENSIONS_PER_STEP]
        scores = scores + query[read] @ dimensions[np.ix_(read, candidates)]
        unread = at + len(read)
        kept = stays(scores + rest_least[unread], scores + rest_most[unread])
        candidates, scores = candidates[kept], scores[kept]
        if not len(candidates):
            break
    return candidates, scores


def _kth(values: np.ndarray, k: int):
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else None


def _may_lead(k: int):
    def stays(least, most):
        bar = _kth(least, k)
        return np.ones(len(least), bool) if bar is None else most >= bar
    return stays


def _may_fill(windows: list, k: int):
    def stays(least, most):
        kept = np.zeros(len(least), bool)
        for low, high in windows:
            bar = _kth(least[(least >= low) & (most <= high)], k)
            kept |= (most >= (low if bar is None else max(low, bar))) & (least <= high)
        return kept
    return stays


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> list:
    """The ``k`` highest scores, ties by smaller id."""
    return [(int(ids[i]), int(scores[i])) for i in np.lexsort((ids, -scores))[:k]]


def _scan(blocks: DataFrame, block_count: int, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search(anchor, query, block)`` for every anchor and block; each pair of blocks is one unit of work."""
    parts = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    tasks = min(parts * block_count, 10_000)
    dealt = anchors.withColumn("part", F.pmod(F.hash("vec_id"), F.lit(parts))).groupBy("part").agg(
        F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    left = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(tasks, "block", "part")
    right = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))).repartition(tasks, "block", "part")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, labels = np.array(row["ids"]), np.array(row["labels"])
                dimensions = np.frombuffer(row["dimensions"], np.int64).reshape(row["width"], len(ids))
                lowest, highest = (dimensions.min(1), dimensions.max(1)) if row["width"] else (np.zeros(0, np.int64),) * 2
                found = []
                for anchor in row["anchors"]:
                    query = _matrix([anchor["vector"][:row["width"]]], row["width"])[:, 0]
                    found += search(anchor, lambda rows, stays: vertical_scan(query, dimensions, lowest, highest, np.flatnonzero(rows), stays),
                                    ids, labels)
                columns = zip(*found) if found else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return left.join(right, ["block", "part"]).select("ids", "labels", "width", "dimensions", "anchors").mapInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` needs ``vec_id, label, embedding``; ``is_anchor`` picks the anchors among the usable rows
    (see ``usable_vectors``). Scores are inner products; higher ones come first, ties by smaller id. For each anchor and
    each of its first ``positives`` other rows of the same label, the first ``negatives`` rows of other labels score between
    ``low_percent`` and ``high_percent`` of the positive's score. A positive without such rows gives no row.
    """
    rows = cut_lineage(usable_vectors(vectors), "usable-vectors")
    block_count = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    blocks = cut_lineage(_vector_blocks(rows, block_count), "vector-blocks")
    anchors = rows.where(is_anchor)

    def nearest(anchor, scan, ids, labels):
        found, scores = scan((labels == anchor["label"]) & (ids != anchor["vec_id"]), _may_lead(positives))
        return [(anchor["vec_id"], *one) for one in _first(ids[found], scores, positives)]

    ranked = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = _scan(blocks, block_count, anchors, nearest, "anchor_id long, positive_id long, positive_score long")
    near = cut_lineage(near.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= positives).drop("_rank"), "positives")

    def within_windows(anchor, scan, ids, labels):
        windows = [(p, -(-low_percent * p // 100), high_percent * p // 100) for p in anchor["scores"]]
        windows = [w for w in windows if w[1] <= w[2]]
        if not windows:
            return []
        found, scores = scan(labels != anchor["label"], _may_fill([w[1:] for w in windows], negatives))
        out = []
        for positive, low, high in windows:
            inside = (scores >= low) & (scores <= high)
            out += [(anchor["vec_id"], positive, *one) for one in _first(ids[found[inside]], scores[inside], negatives)]
        return out

    asked = anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores")), "vec_id")
    hard = _scan(blocks, block_count, asked, within_windows, "anchor_id long, positive_score long, negative_id long, negative_score long")
    ranked = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
