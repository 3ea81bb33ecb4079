"""Documents linked by the Jaccard similarity of their word shingles.

The join works on groups of similar documents rather than on pairs. It is
exact:

* Two sets that reach the threshold differ in at most ``d`` shingles, with ``d`` known
  from their sizes. Cut the space of shingle hashes into more than ``d`` blocks: all but
  ``d`` of a set's blocks hold the same shingles in both. Documents with an equal block
  form a group, named by its smallest member, so linked documents always meet in one.
  A document with too few blocks that occur elsewhere is linked to nothing and enters no group.
* Inside a group the union of all shingles is the token-group matrix. A
  document that shares too little with the union of the others cannot be linked to
  any of them and is set aside unopened. Only the rest are compared.
* Groups report which members hang together, not every pair. Large groups are
  opened in blocks of ``BLOCK`` members that all hold the group's first member; what
  does not hang on it is compared with every block, so nothing is lost
  and no task holds a whole large group.

Equal sets count as one document until the end, so exact copies cost nothing.
Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billweave.llm.shingles import mix, shingle_sets
from billweave.llm.tables import packed, read
from billweave.operators.graph import connected_components
from billweave.operators.lineage import cut_lineage

BLOCK = 1000
BLOCKS_PER_BATCH = 200_000
LEVEL_RATIO = 1.5
LEVELS = 64  # more than there are size classes
SPARE_PERCENT = 30  # blocks beyond those that may differ, so that few need to be empty


def _levels(percent: int, largest: int = 2**31) -> tuple[np.ndarray, np.ndarray]:
    """Size classes: the smallest size of each, and how many shingles linked sets of it may differ in."""
    starts = [1]
    while starts[-1] < largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * LEVEL_RATIO)))
    starts = np.array(starts)
    # the smaller of two linked sets has the class's size at most, the larger 100 / percent times that
    return starts, (np.append(starts[1:], largest * 2) - 1) * (100 - percent) // percent


def _blocks(tokens: np.ndarray, percent: int, starts: np.ndarray, differ: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
    """Hashes of the blocks of one set, for every size class where it may meet a linked set, and how many of them must agree.

    The lowest bits of a hash name its size class.
    """
    size, out, needed = len(tokens), [], []
    lowest = np.searchsorted(starts, -(-size * percent // 100), "right") - 1
    for level in range(lowest, np.searchsorted(starts, size, "right")):
        most = int(differ[level])
        count = most + 3 + most * SPARE_PERCENT // 100
        block = ((tokens >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        sums = np.add.reduceat(tokens * np.uint64(0xD6E8FEB86659FD93), first)
        hashes = mix(sums ^ mix(block[first]))
        if len(first) <= most:  # so few blocks are filled that only empty ones may agree
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), block[first])
            hashes = np.append(hashes, mix(mix(empty) + np.uint64(1)))
        out.append(hashes & np.uint64(2**64 - LEVELS) | np.uint64(level))
        needed.append(len(hashes) - most)
    return out, needed


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _set_table(docs: DataFrame, n: int) -> DataFrame:
    """``key, doc_id, n_shingles, set_id`` for every row; ``set_id`` is NULL for empty sets."""

    def build(batches):
        for batch in batches:
            found = [(len(t), _set_id(t) if len(t) else None) for t in shingle_sets(batch.column("text"), n)]
            sizes, ids = (pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"), sizes, ids], ["key", "doc_id", "n_shingles", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    return rows.mapInArrow(build, f"key long, doc_id {kind}, n_shingles long, set_id long")


def _block_table(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``set_id, block, needed`` for every block of every set; a task lists the blocks of equal sets once.

    ``needed`` is how many blocks of the same size class a linked set shares at least.

    Blocks take about as much room as the texts, so they go straight to the shuffle that groups
    them; cutting the texts a second time is cheaper than writing them to a table.
    """
    starts, differ = _levels(percent)

    def build(batches):
        seen, ids, blocks, needed, waiting = set(), [], [], [], 0

        def listed():
            ends = pa.array(np.cumsum([0, *map(len, blocks)]), pa.int32())
            values = (np.concatenate(blocks).view(np.int64), np.repeat(needed, list(map(len, blocks))).astype(np.int32))
            pairs = pa.StructArray.from_arrays(list(map(pa.array, values)), ["block", "needed"])
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, pairs)], ["set_id", "blocks"])

        for batch in batches:
            for tokens in shingle_sets(batch.column("text"), n):
                set_id = _set_id(tokens) if len(tokens) else None
                if set_id is None or set_id in seen:
                    continue
                seen.add(set_id)
                of_levels, least = _blocks(tokens, percent, starts, differ)
                ids += [set_id] * len(least)
                blocks += of_levels
                needed += least
                waiting += sum(map(len, of_levels))
                if waiting >= BLOCKS_PER_BATCH:
                    yield listed()
                    ids, blocks, needed, waiting = [], [], [], 0
        if ids:
            yield listed()

    lists = docs.select("text").mapInArrow(build, "set_id long, blocks array<struct<block:long,needed:int>>")
    return lists.select("set_id", F.inline("blocks"))


def connect(sets: list[np.ndarray], percent: int) -> list[int]:
    """For every set the index of the first one it hangs together with (itself if none)."""
    root = list(range(len(sets)))
    sizes = np.array([len(s) for s in sets])
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.append(0, np.cumsum(sizes)[:-1])
    shared = np.add.reduceat((np.bincount(ids) > 1)[ids].astype(np.int64), begins)
    # the others' union holds too little of a set for any link
    waiting = np.flatnonzero(shared * 100 >= sizes * percent)
    own = np.split(ids, begins[1:])
    hit = np.zeros(len(tokens), bool)
    while len(waiting) > 1:
        first, waiting = int(waiting[0]), waiting[1:]
        reached = [first]
        for one in reached:
            if not len(waiting):
                break
            near = waiting[(sizes[waiting] * 100 >= sizes[one] * percent) & (sizes[one] * 100 >= sizes[waiting] * percent)]
            if not len(near):
                continue
            hit[own[one]] = True
            common = np.add.reduceat(hit[np.concatenate([own[i] for i in near])].astype(np.int64),
                                     np.append(0, np.cumsum(sizes[near])[:-1]))
            hit[own[one]] = False
            linked = near[common * 100 >= (sizes[one] + sizes[near] - common) * percent]
            for i in linked:
                root[i] = first
            reached += linked.tolist()
            waiting = np.setdiff1d(waiting, linked, assume_unique=True)
    return root


def _open_groups(members: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``group, set_id, root`` of every member, from rows ``group, part, other, set_id``."""
    keys = ["group", "part", "other"]

    def finish(group, rows):
        unpack = zstandard.ZstdDecompressor().decompress
        ids = [set_id for set_id, _ in rows]
        root = connect(list(shingle_sets(pa.array([unpack(t) for _, t in rows], pa.large_binary()).cast(pa.large_string()), n)), percent)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in ([group] * len(ids), ids, [ids[i] for i in root])], ["group", "set_id", "root"])

    def run(batches):
        current, rows = None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*keys, "set_id", "packed")]
            for *key, set_id, packed in zip(*columns):
                if key != current:
                    if rows:
                        yield finish(current[0], rows)
                    current, rows = key, []
                rows.append((set_id, packed))
        if rows:
            yield finish(current[0], rows)

    # the group's own first member leads, so that members hang on it where they can
    ordered = members.join(texts, "set_id").repartition(*keys).sortWithinPartitions(*keys, F.col("set_id") != F.col("group"), "set_id")
    return ordered.select(*keys, "set_id", "packed").mapInArrow(run, "group long, set_id long, root long")


def _packed_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, packed``: the compressed text of one document per set of ``wanted`` (``key, set_id``)."""

    def pack(batches):
        compress, seen = zstandard.ZstdCompressor(level=3).compress, set()
        for batch in batches:
            new = [i not in seen and not seen.add(i) for i in batch.column("key").to_pylist()]
            batch = batch.filter(pa.array(new, pa.bool_()))  # a document that repeats leaves each task once
            packed = [compress((t or "").encode()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(packed, pa.binary())], ["key", "packed"])

    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(pack, "key long, packed binary")
    return rows.join(wanted, "key").dropDuplicates(["key"]).select("set_id", "packed")


def _split(groups: DataFrame) -> DataFrame:
    """Add ``part`` and ``parts``: members of a group are dealt to parts of about ``BLOCK``."""
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    return groups.join(sizes, "group").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))


def _links(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges ``set_id, root`` that connect all sets that hang together."""
    blocks = _block_table(docs, n, percent)
    same = Window.partitionBy("block")
    shared = blocks.select("set_id", "needed", F.col("block").bitwiseAND(LEVELS - 1).alias("level"),
                           F.min("set_id").over(same).alias("group"), F.max("set_id").over(same).alias("last")).where("group != last")
    enough = F.count(F.lit(1)).over(Window.partitionBy("set_id", "level")) >= F.col("needed")
    entered = shared.withColumn("enough", enough).where("enough").groupBy("group", "set_id").agg(F.count(F.lit(1)).alias("shared"))
    groups = cut_lineage(entered, "groups")

    wanted = groups.select("set_id").distinct().join(sets, "set_id").groupBy("set_id").agg(F.min("key").alias("key"))
    texts = cut_lineage(_packed_texts(docs, wanted), "texts")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    first = F.col("set_id") == F.col("group")

    def with_first(split):
        placed = split.withColumn("part", F.explode(F.when(first, everywhere).otherwise(F.array("part"))))
        return _open_groups(placed.select("group", "part", F.lit(0).alias("other"), "set_id"), texts, n, percent)

    # Copies meet in many groups. Each set first goes only to the group it shares most blocks with;
    # groups whose members hang together after that need not be opened.
    nearest = groups.where(~first).groupBy("set_id").agg(F.max(F.struct("shared", "group")).alias("_n")).select(
        "set_id", "_n.group")
    leaders = nearest.select(F.col("group").alias("set_id"), "group").distinct()
    near = cut_lineage(with_first(_split(nearest.unionByName(leaders))), "nearest")
    edges = near.where("set_id != root").select("set_id", "root")
    labels = connected_components(edges, "set_id", "root").select(F.col("node").alias("set_id"), F.col("root").alias("label"))
    met = near.select("group", "set_id").distinct().withColumn("met", F.lit(True))
    known = groups.join(labels, "set_id", "left").join(met, ["group", "set_id"], "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    apart = known.groupBy("group").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("met").alias("met"), F.count(F.lit(1)).alias("size")
    ).where((F.col("low") != F.col("high")) & ((F.col("met") < F.col("size")) | (F.col("size") > BLOCK)))
    split = cut_lineage(_split(groups.join(apart.select("group"), "group", "left_semi")), "apart")
    opened = cut_lineage(with_first(split), "opened")

    # members of large groups that do not hang on the first one meet all other blocks
    large = split.where("parts > 1")
    left = large.join(opened.where("root != group"), ["group", "set_id"], "left_semi")
    left = cut_lineage(left.withColumn("other", F.floor(F.row_number().over(
        Window.partitionBy("group", "part").orderBy("set_id")) / BLOCK).cast("int") * F.col("parts") + F.col("part")), "left")
    asked = left.select("group", "other").distinct()
    pairs = large.select("group", "part", "set_id").join(asked, "group").unionByName(
        left.select("group", F.explode(everywhere).alias("part"), "set_id", "other")).distinct()
    across = _open_groups(pairs, texts, n, percent)
    return edges.unionByName(opened.unionByName(across).where("set_id != root").select("set_id", "root"))


def _components(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``key, doc_id, n_shingles, root, component_id`` for every row; ``root`` names the component, NULL without words."""
    sets = cut_lineage(_set_table(docs, n), "sets")
    roots = connected_components(_links(docs, sets, n, percent), "set_id", "root")
    rows = sets.select("key", "doc_id", "n_shingles", "set_id")
    known = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    labelled = cut_lineage(known.join(roots, known["set_id"] == roots["node"], "left").select(
        "set_id", "first", F.coalesce("root", "set_id").alias("root")), "labels")
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    of_set = labelled.join(smallest, "root").select("set_id", "root", "component_id")
    return rows.join(of_set, "set_id", "left").select(
        "key", "doc_id", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``key, doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked when ``100 * |intersection| >= percent * |union|``
    of their sets of ``n``-word shingles (A-Z in lower case, whole texts).
    ``component_id`` is the smallest ``doc_id`` reachable by links. Documents
    without words, NULL texts included, are linked with nothing. ``key`` is
    ``xxhash64(doc_id, text)``; repeated rows share it.
    """
    return _components(docs, n, percent).drop("root")


def keep_one_per_component(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` per component, that with the smallest ``doc_id`` (NULL last); columns unchanged.

    Documents without words are linked with nothing: of these, only rows that repeat id and text go.
    """
    alone = F.when(F.col("root").isNull(), F.col("key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = _components(docs.select("doc_id", "text"), n, percent).groupBy("root", alone.alias("alone")).agg(first.alias("first")).select(
        F.col("first.key").alias("kept"))

    # repeats leave before the shuffle, so a row delivered many times does not pile up in one task
    rows = packed(docs, key=F.xxhash64("doc_id", "text")).dropDuplicates(["key"])
    return rows.join(kept, F.col("key") == F.col("kept"), "left_semi").select("row.*")


def document_components(spark, root: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles agree to 90 percent."""
    return similar_documents(read(spark, root, "documents"), n=3, percent=90).drop("key")
