"""Connected components by alternating star operations.

Every node ends up with an edge to the smallest node of its component. A
large-star step links the larger neighbours of a node to its smallest one, a
small-star step does the same for its smaller neighbours and itself; both are
a grouped minimum and a join. Alternating them settles after a number of steps that
grows with the logarithm of the number of nodes, also for long chains, so no
limit on rounds is needed. Each round's edges are written once, which keeps the
lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.operators.lineage import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node of ``edges`` that is not the smallest of its component.

    ``a`` and ``b`` name the columns that hold the two ends of an edge; edges
    without an end and edges to itself link nothing.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNull() | F.col(b).isNull())
    edges = cut_lineage(edges.toDF("u", "v", "open").where("u != v and not open").select("u", "v").distinct(), "edges")
    state = None
    while True:
        fingerprint = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(fingerprint) == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = tuple(fingerprint)
        edges = cut_lineage(_small_star(_large_star(edges)), "edges")


def key_components(edges: DataFrame, rows: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """``id, cluster_id, cluster_size`` for every row of ``rows``.

    ``edges`` holds ``(id, key)`` pairs; rows that share a key are connected, NULL keys link
    nothing. Rows without an edge are their own cluster.
    """
    edges = edges.where(F.col(key_col).isNotNull()).select(id_col, key_col)
    first = edges.groupBy(key_col).agg(F.min(id_col).alias("_first"))
    roots = connected_components(edges.join(first, key_col), id_col, "_first")
    ids = rows.select(id_col).distinct()
    labels = ids.join(roots, ids[id_col] == roots["node"], "left").select(
        id_col, F.coalesce("root", id_col).alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(id_col, "cluster_id", "cluster_size")
