"""Mixing sources to target weights by a minimum-cost flow.

A document may belong to several sources. Documents are summed up by
membership pattern; each pattern can send its words to the quota of any of its
sources, and every further repetition of its documents costs more than the one
before. The cheapest flow that fills the quotas says how many words each
pattern gives. Whole documents are then taken in a seeded random order until
their pattern's share is reached.

Only sums per pattern and per histogram bin reach the driver: there are as
many patterns as distinct sets of sources (a mixture names its sources, so
they are few), never one entry per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billweave.llm.tables import packed, read
from billweave.operators.lineage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUDGET_PERCENT = 150
MAX_COPIES = 2
SEED = 42
BIN_BITS = 10  # leading bits of a document's place in the seeded order
FIRST, LAST = -2**63, 2**63 - 1


def capped_targets(sizes: dict, weights: dict, budget: float, max_copies: int = MAX_COPIES) -> dict:
    """Share ``budget`` by weight; no source gets more than ``max_copies`` times its size.

    What a capped source cannot take is shared again among the others by
    weight, until no target is above its cap.
    """
    targets, open_sources, left = {}, set(sizes), float(budget)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > max_copies * sizes[s]}
        if not full:
            targets.update({s: weights[s] * unit for s in open_sources})
            break
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
        open_sources -= full
    return targets


def route(capacity: dict, quotas: dict, max_copies: int = MAX_COPIES) -> dict:
    """Words each pattern gives so that quotas are filled at least cost.

    ``capacity`` maps a pattern (tuple of sources) to its words, ``quotas`` a
    source to the words it wants. The k-th copy of a pattern's words costs k,
    so repetition spreads evenly. Found by successive cheapest paths in the
    graph pattern -> source; a path may take back flow of an earlier one.
    """
    flow = {(p, s): 0 for p in capacity for s in p if s in quotas}
    given = dict.fromkeys(capacity, 0)
    lacking = {s: int(round(q)) for s, q in quotas.items()}
    members = {s: [p for p in capacity if s in p] for s in quotas}
    while True:
        # cheapest next word of any pattern, carried backwards along exchanges of flow
        reach = {}
        for p in sorted(capacity, key=lambda p: (given[p] // capacity[p] if capacity[p] else max_copies, str(p))):
            if not capacity[p] or given[p] >= max_copies * capacity[p]:
                continue
            frontier = [(p, None)] if p not in reach else []
            for step in frontier:
                at, before = step
                if at in reach:
                    continue
                reach[at] = (p, before)
                for s in at:
                    if s in quotas:
                        frontier += [(q, (at, s)) for q in members[s] if q not in reach and flow[q, s] > 0]
        path = next(((p, s) for p in reach for s in p if lacking.get(s, 0) > 0), None)
        if path is None:
            return given
        end, source = path
        origin = reach[end][0]
        steps, at = [], end
        while reach[at][1] is not None:
            steps.append((at, *reach[at][1]))
            at = reach[at][1][0]
        room = capacity[origin] - given[origin] % capacity[origin]
        moved = min([lacking[source], room, *(flow[q, s] for q, _, s in steps)])
        flow[end, source] += moved
        for q, p, s in steps:
            flow[q, s] -= moved
            flow[p, s] += moved
        given[origin] += moved
        lacking[source] -= moved


def _fill(units: DataFrame, shares: dict) -> DataFrame:
    """The ``pattern, order`` of ``units`` (``pattern, order, words``) that fill each pattern's share.

    Units are gone through in order and taken while they fit; one that does not is skipped. Each
    round takes all up to the next skipped one, found by sums per bin and then inside one bin, and
    looks on only among those no larger than what is left, until none fits.
    """
    spark = units.sparkSession
    spans = []  # (pattern, first and last order, largest size taken between them)
    state = {p: (FIRST, share) for p, share in shares.items() if share > 0}
    while state:
        now = spark.createDataFrame([(list(p), *v) for p, v in state.items()], "_p array<string>, start long, gap long")
        fitting = units.join(F.broadcast(now), F.col("pattern") == F.col("_p")).where(
            (F.col("order") >= F.col("start")) & (F.col("words") <= F.col("gap"))
        ).withColumn("bin", F.shiftright("order", 64 - BIN_BITS))
        by_bin = {}
        for b in fitting.groupBy("pattern", "bin").agg(F.sum("words").alias("words")).collect():
            by_bin.setdefault(tuple(b.pattern), []).append((b.bin, b.words))
        cuts = []
        for pattern, bins in by_bin.items():
            room = state[pattern][1]
            for bin_, words in sorted(bins):
                if words > room:
                    cuts.append((list(pattern), bin_, room))
                    break
                room -= words
            else:
                spans.append((list(pattern), state[pattern][0], LAST, state[pattern][1]))
        if not cuts:
            break
        cut = spark.createDataFrame(cuts, "_c array<string>, cut long, room long")
        running = F.sum("words").over(Window.partitionBy("pattern").orderBy("order"))
        edge = fitting.join(F.broadcast(cut), (F.col("pattern") == F.col("_c")) & (F.col("bin") == F.col("cut"))).withColumn(
            "running", running)
        fits = F.col("running") <= F.col("room")
        ends = edge.groupBy("pattern", "room").agg(
            F.min(F.when(~fits, F.col("order"))).alias("skipped"), F.max(F.when(fits, F.col("running"))).alias("taken")).collect()
        before, state = state, {}
        for e in ends:
            pattern = tuple(e.pattern)
            spans.append((e.pattern, before[pattern][0], e.skipped - 1, before[pattern][1]))
            left = e.room - (e.taken or 0)
            if left and e.skipped < LAST:
                state[pattern] = (e.skipped + 1, left)
    taken = spark.createDataFrame(spans, "_p array<string>, start long, end long, most long")
    return units.join(F.broadcast(taken), (F.col("pattern") == F.col("_p")) & F.col("order").between(
        F.col("start"), F.col("end")) & (F.col("words") <= F.col("most"))).select("pattern", "order")


def take_documents(docs: DataFrame, given: dict, seed: int = SEED) -> DataFrame:
    """Add ``copies`` to ``docs`` (``pattern, size`` and the key columns ``key``).

    Every document of a pattern is taken ``given // words`` times; the rest
    goes to documents in seeded order. Where the next document would not fit,
    later ones fill the gap, until what is left is smaller than any of them.
    Rows that repeat a key are taken together.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("order", F.xxhash64(F.lit(seed), "key"))
    units = cut_lineage(docs.groupBy("pattern", "order").agg(F.sum("size").alias("words")).where("words > 0"), "units")
    totals = {tuple(r.pattern): r.words for r in units.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    shares = {p: divmod(int(given.get(p, 0)), words) for p, words in totals.items()}
    full = spark.createDataFrame([(list(p), full) for p, (full, _) in shares.items()], "_f array<string>, full int")
    more = _fill(units, {p: rest for p, (_, rest) in shares.items()}).select(
        F.col("pattern").alias("_pattern"), F.col("order").alias("_order"))
    marked = docs.join(F.broadcast(full), F.col("pattern") == F.col("_f"), "left").join(
        more, (F.col("order") == F.col("_order")) & (F.col("pattern") == F.col("_pattern")), "left")
    once_more = (F.col("_order").isNotNull() & (F.col("size") > 0)).cast("int")
    return marked.withColumn("copies", F.coalesce("full", F.lit(0)) + once_more).drop("_f", "full", "_pattern", "_order", "order")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def mix_sources(docs: DataFrame, weights=WEIGHTS, budget_percent: int = BUDGET_PERCENT,
                max_copies: int = MAX_COPIES, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Copies of every document, and the quota of every source.

    ``docs`` holds ``key`` (any columns as one struct), ``sources`` (array of
    the sources a document belongs to, NULL allowed) and ``size`` (words).
    Sources in code point order, NULL last, take ``weights`` in turn and share
    ``budget_percent`` of all words. Documents without words are taken with
    their pattern's full copies.
    """
    spark = docs.sparkSession
    # NULL is a source too; a leading mark keeps it apart from every name and last in order
    named = F.transform("sources", lambda s: F.coalesce(F.concat(F.lit("s"), s), F.lit("z")))
    docs = docs.withColumn("pattern", F.array_sort(F.array_distinct(named))).drop("sources")
    capacity = {tuple(r.pattern): r.words for r in docs.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    sizes = {}
    for pattern, words in capacity.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    # UTF-8 keeps code point order
    ranked = sorted(sizes, key=lambda s: s.encode())
    quotas = capped_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ranked)},
                            sum(capacity.values()) * budget_percent / 100, max_copies)
    taken = take_documents(docs, route(capacity, quotas, max_copies), seed)
    table = spark.createDataFrame(
        [(None if s == "z" else s[1:], int(sizes[s]), float(quotas[s])) for s in ranked],
        "source string, source_size long, target double",
    )
    return taken.drop("pattern"), table


def sample_mixture(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by source: each row as often as the mixture takes it, columns unchanged."""
    sized = cut_lineage(docs.select(
        F.xxhash64("doc_id", "text").alias("key"), F.array("source").alias("sources"), word_count(F.col("text")).alias("size")
    ), "sizes")
    copies, _ = mix_sources(sized)
    # repeated rows share a key and their number of copies
    copies = copies.where("copies > 0").select("key", "copies").distinct()
    taken = packed(docs, key=F.xxhash64("doc_id", "text")).join(copies, "key")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mixture(spark, root: str) -> DataFrame:
    """How many words of every document the mixture takes, next to its source's target."""
    docs = read(spark, root, "documents").select(
        F.struct("doc_id", "source").alias("key"), F.array("source").alias("sources"), word_count(F.col("text")).alias("size")
    )
    taken, quotas = mix_sources(cut_lineage(docs, "sizes"))
    return taken.join(F.broadcast(quotas), F.col("key.source").eqNullSafe(F.col("source"))).select(
        "key.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "key.source"
    )
