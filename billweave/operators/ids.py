"""Consecutive, reproducible ids without a single-task window.

``row_number()`` over an unpartitioned window runs on one task, and
``monotonically_increasing_id`` leaves gaps. ``number_rows`` range-partitions
the rows on the ordering (with a hash of the whole row as a last tiebreaker,
so equal keys of distinct rows still spread), sorts each partition, records
every row's position inside its partition, writes that result once (range
bounds are sampled, so they must not be recomputed), and then adds to each
position the number of rows in earlier partitions. Only one count per
partition reaches the driver.

With ``group_by`` the numbering restarts per group. Groups may straddle
partitions, so a hot group is still spread over many tasks: the offsets come
from per-(partition, group) counts, of which there are at most one per group
and partition.

With ``weight``, each row stands for ``weight`` identical copies (for
example a value and how often it occurs): its id is the first of the
``weight`` consecutive ids the copies would get. Collapsing copies first
keeps a value that repeats across a third of all rows from landing in one
range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billweave.operators.lineage import cut_lineage

_PID, _POS, _W = "_nr_pid", "_nr_pos", "_nr_w"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _place(df: DataFrame, keys: list, partitions: int | None, weight: str | None, distinct_on: list | None) -> DataFrame:
    n = _partitions(df, partitions)
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_nr_tie")
    ordered = keys + [F.col("_nr_tie")]
    if distinct_on:
        # rows that repeat the key share a range, so they are dropped there without another shuffle
        ranged = df.select("*", tiebreak).repartitionByRange(n, *distinct_on).dropDuplicates(distinct_on)
        return _write_placed(ranged.sortWithinPartitions(*ordered), ordered, weight)
    # range bounds are sampled by a job of their own; a written copy saves computing the input twice
    source = cut_lineage(df.select("*", tiebreak), "to-number")
    return _write_placed(source.repartitionByRange(n, *ordered).sortWithinPartitions(*ordered), ordered, weight)


def _write_placed(ranged: DataFrame, ordered: list, weight: str | None) -> DataFrame:
    ranged = ranged.withColumn(_PID, F.spark_partition_id())
    if weight is None:
        placed = ranged.withColumn(_W, F.lit(1).cast("long")).withColumn(
            _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
        )
    else:
        # the running weight inside each range partition; the window's groups are
        # the range partitions themselves, so each stays the size the sampler chose
        before = Window.partitionBy(_PID).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
        placed = ranged.withColumn(_W, F.col(weight).cast("long")).withColumn(
            _POS, F.coalesce(F.sum(_W).over(before), F.lit(0)).cast("long")
        )
    return cut_lineage(placed.drop("_nr_tie"), "numbering")


def number_rows(
    df: DataFrame,
    order_by: list,
    id_col: str,
    start: int = 1,
    step: int = 1,
    group_by: list | None = None,
    partitions: int | None = None,
    weight: str | None = None,
    distinct_on: list | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start + step * (rank - 1)`` where rank follows ``order_by``.

    ``order_by`` items are column names or sort ``Column``s (ascending puts
    NULLs first). Rows tied on the whole ordering get distinct, arbitrary but
    stable ranks. With ``group_by``, ranks restart at 1 in every group (NULL
    keys form one group). With ``weight``, a row counts as that many rows.
    With ``distinct_on``, the leading columns of ``order_by``, one row per value
    of them is kept and the input is scanned twice instead of written, which suits wide rows.
    """
    group_by = list(group_by or [])
    keys = [F.col(c) if isinstance(c, str) else c for c in group_by + list(order_by)]
    placed = _place(df, keys, partitions, weight, distinct_on)
    base_cols = [c for c in placed.columns if c not in (_PID, _POS, _W)]

    if not group_by:
        counts = {r[0]: r[1] for r in placed.groupBy(_PID).agg(F.sum(_W)).collect()}
        offsets, running = [], 0
        for pid in range(max(counts, default=-1) + 1):
            offsets.append(running)
            running += counts.get(pid, 0)
        if not offsets:
            offsets = [0]
        offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PID) + 1)
        rank0 = offset + F.col(_POS)
        return placed.select(*base_cols, (F.lit(start) + F.lit(step) * rank0).cast("long").alias(id_col))

    g = [f"_nr_g{i}" for i in range(len(group_by))]
    firsts = placed.groupBy(F.col(_PID).alias("_nr_p"), *[F.col(c).alias(a) for c, a in zip(group_by, g)]).agg(
        F.min(_POS).alias("_nr_first"), F.sum(_W).alias("_nr_cnt")
    )
    before = Window.partitionBy(*g).orderBy("_nr_p").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_nr_before", F.coalesce(F.sum("_nr_cnt").over(before), F.lit(0)))
    cond = [placed[_PID] == firsts["_nr_p"]] + [
        placed[c].eqNullSafe(firsts[a]) for c, a in zip(group_by, g)
    ]
    joined = placed.join(firsts, cond, "inner")
    rank0 = F.col("_nr_before") + F.col(_POS) - F.col("_nr_first")
    return joined.select(
        *[placed[c] for c in base_cols], (F.lit(start) + F.lit(step) * rank0).cast("long").alias(id_col)
    )


def next_id_seed(table: DataFrame, id_col: str = "id") -> int:
    """First id for newly imported rows: one below the smallest id, never above -1."""
    smallest = table.agg(F.min(id_col)).first()[0]
    if smallest is None:
        return -1
    return min(int(smallest) - 1, -1)


def next_id_after(table: DataFrame, id_col: str = "id") -> int:
    """First id above every existing id (1 for an empty table)."""
    largest = table.agg(F.max(id_col)).first()[0]
    return 1 if largest is None else int(largest) + 1


def sort_key(columns: list[str], nulls_first: bool = True) -> list[Column]:
    """Ascending sort columns with the requested NULL placement."""
    return [F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last() for c in columns]
