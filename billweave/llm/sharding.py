"""Even shards by histogram sort.

Documents are ordered by a hash of their text and then of their id, so equal
texts are neighbours. To cut that order into shards of equal bytes, every
round counts, exactly and in parallel, the bytes below a few candidate
boundaries per cut and narrows each cut to the candidates around its goal,
until the error is within tolerance. Only those counts reach the driver; the
documents themselves move once, to their final places.

Each shard is dealt by hash into many parts so that no task handles a whole
shard. The rows before each part are known from counts, which makes slots
gapless without a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billweave.llm.tables import packed, read
from billweave.operators.lineage import cut_lineage

SHARDS = 16
PART_BYTES = 128 * 1024 * 1024
KEY_BITS = 63  # keys are 0 or more
PROBE_BITS = 9  # 512 candidate boundaries per cut and round
TOLERANCE = 0.001  # of a shard's bytes


def find_cuts(keys: DataFrame, goals: list[int], slack: int) -> list[int]:
    """For every goal a boundary of ``at`` with about that many bytes below it.

    ``keys`` holds ``at`` (0 or more) and ``size`` (1 or more). What is known of an
    open cut are the leading bits of its boundary, none at first. Each round
    counts the bytes per value of the next ``PROBE_BITS`` bits and keeps the value
    that holds the goal. A cut is done when an edge of that value is within
    ``slack`` bytes of its goal, or when no bits are left.
    """
    unfinished = {i: (0, 0) for i in range(len(goals))}  # leading bits, bytes below them
    cuts, shift = [2**KEY_BITS - 1] * len(goals), KEY_BITS
    while unfinished and shift > 0:
        step = min(PROBE_BITS, shift)
        inside = keys.where(F.shiftright("at", shift).isin(sorted({lead for lead, _ in unfinished.values()})))
        shift -= step
        counted = inside.groupBy(F.shiftright("at", shift).alias("lead")).agg(F.sum("size").alias("bytes")).collect()
        values = {}
        for r in sorted(counted):
            values.setdefault(r.lead >> step, []).append((r.lead, r.bytes))
        for i, (lead, below) in list(unfinished.items()):
            del unfinished[i]
            for value, size in values.get(lead, []):
                if below + size > goals[i]:
                    short, over = goals[i] - below, below + size - goals[i]
                    cuts[i] = (value if short <= over else value + 1) << shift
                    if min(short, over) > slack:
                        unfinished[i] = (value, below)
                    break
                below += size
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` plus ``size`` (UTF-8 bytes of the text and 1), ``shard`` and ``slot``.

    Shards 0 to ``shards - 1`` hold about equal bytes; slots run from 0 without
    gaps inside each. Equal texts share a shard unless a boundary has to cut
    through their group to keep the sizes even; rows that also repeat the id are
    never cut apart. A NULL text counts as none (size 1).
    Columns of ``docs`` with the added names are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    # upper bits by text, lower bits by id: equal texts are neighbours, yet can be cut apart
    at = F.shiftrightunsigned(
        text_hash.bitwiseAND(F.lit(~0xFFFFFF)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(0xFFFFFF))), 1
    )
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    keyed = packed(docs, at=at, size=size)
    keys = cut_lineage(keyed.select("at", "size"), "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * part_bytes)))
    cuts = find_cuts(keys, [total * i // shards for i in range(1, shards)], int(TOLERANCE * total / shards))

    def placed(rows: DataFrame) -> DataFrame:
        boundaries = F.array(*map(F.lit, cuts)).cast("array<bigint>")
        shard = F.size(F.filter(boundaries, lambda cut: cut <= F.col("at")))
        return rows.withColumns({"shard": shard, "part": F.pmod(F.xxhash64("at"), F.lit(parts))})

    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    starts = placed(keys).groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows")).select("shard", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at", "row.doc_id"))
    return placed(keyed).withColumn("place", place).join(starts, ["shard", "part"]).select(
        *[F.col(f"row.`{c}`") for c in names], "size", "shard", (F.col("before") + F.col("place") - 1).cast("long").alias("slot"))


def even_shards(spark, root: str) -> DataFrame:
    """Shard and slot of every document, with a checksum of its text."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read(spark, root, "documents").select("doc_id", "text", checksum.alias("text_crc32"))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
