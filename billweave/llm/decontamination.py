"""Finding benchmark passages in documents with a positional index.

The index is partitioned by document: a document's word array is its positional
posting table, so posting lists of one document meet without a shuffle. A
benchmark item is cut into windows of consecutive words. For each window the
terms that are rarest in the documents are looked up first; a posting of such a
term, moved back by the term's offset, is a candidate start, and only there
are the other terms compared at their own offsets. Equal terms make an exact
phrase; most terms within a few words make a proximity match. A proximity match
may lack some terms, so one more than that many are looked up: at least one of
them is in every match.

Windows are the queries and are broadcast in blocks of ``WINDOWS_PER_BLOCK``,
so the broadcast side has a fixed bound and documents are never shuffled,
whatever the number of benchmark items. All work is built-in expressions.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.llm.tables import packed, read
from billweave.operators.lineage import cut_lineage

# letters, digits and everything beyond ASCII
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
WINDOW = 10
SLOP = 3  # words by which a proximity match may stretch on either side
NEAR_PERCENT = 80  # share of a window's terms that a proximity match holds
WINDOWS_PER_BLOCK = 200_000  # about 20 MB of terms for each term looked up


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _fold(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, terms`` for every run of ``window`` words; a shorter item is one window."""
    words = items.select("item_id", _words(_fold(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), F.lit(window)).alias("terms")
    ).distinct()


def _anchors(windows: DataFrame, docs: DataFrame, near: bool) -> DataFrame:
    """``item_id, terms, key, offset``: the terms to look up for each window, at every offset they have in it.

    Windows with more terms that no document holds than a match may lack are dropped.
    """
    keys = windows.select(F.explode("terms").alias("key")).distinct()
    postings = docs.select(F.explode(_words(_fold(F.col("text")))).alias("key"))
    frequency = postings.join(F.broadcast(keys), "key").groupBy("key").count()
    found = windows.select("item_id", "terms", F.explode("terms").alias("key")).join(frequency, "key", "left").groupBy(
        "item_id", "terms").agg(F.sort_array(F.collect_set(F.when(F.col("count") > 0, F.struct("count", "key")))).alias("found"))
    distinct = F.size(F.array_distinct("terms"))
    may_lack = F.floor(distinct * (100 - NEAR_PERCENT) / 100).cast("int") if near else F.lit(0)
    lookups = may_lack + 1 - (distinct - F.size("found"))
    rarest = found.where(lookups > 0).select("item_id", "terms", F.explode(F.slice("found", F.lit(1), lookups)["key"]).alias("key"))
    return rarest.select("*", F.posexplode("terms").alias("offset", "term")).where("term = key").drop("term")


def find_windows(docs: DataFrame, windows: DataFrame, near: bool = True) -> DataFrame:
    """``row_key, item_id, start, n_terms, exact`` for every match of ``windows`` in ``docs``.

    ``start`` is the 0-based word position of the (expected) first term.
    ``row_key`` comes from ``row_key()``. Without ``near`` only exact matches are looked for.
    """
    windows = cut_lineage(windows, "windows")
    blocks = max(1, -(-windows.count() // WINDOWS_PER_BLOCK))
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == block)
        anchored = cut_lineage(_anchors(part, docs, near), "anchors").withColumn(
            "needed", F.size(F.array_distinct("terms")) * NEAR_PERCENT)
        postings = docs.select(row_key().alias("row_key"), _words(_fold(F.col("text"))).alias("words")).select(
            "row_key", "words", F.posexplode("words").alias("at", "word")
        )
        # The comparison has no lambda functions: with one, Spark would leave generated code
        # and copy the whole word array for every posting.
        start, terms = F.col("at") - F.col("offset"), F.size("terms")
        first = F.greatest(start - SLOP, F.lit(0))
        around = F.slice("words", first + 1, F.greatest(start + terms + SLOP - first, F.lit(0)))
        exact = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, terms) == F.col("terms"))
        matched = F.size(F.array_intersect(around, "terms")) * 100 >= F.col("needed") if near else exact
        found.append(postings.join(F.broadcast(anchored), (F.col("word") == F.col("key")) & matched).select(
            "row_key", "item_id", start.alias("start"), terms.alias("n_terms"), exact.alias("exact")
        ))
    return functools.reduce(DataFrame.unionByName, found).distinct()


def row_key() -> Column:
    """Key of a document row; repeated rows share it and their matches."""
    return F.xxhash64("doc_id", "text")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` plus what was found in each document.

    Adds ``n_words, n_hit`` (words inside exact matches), ``n_items`` and
    ``items`` (sorted ids with exact matches, as strings), ``n_near_items``
    (items with exact or proximity matches) and ``contaminated``. Texts are
    searched whole; NULL texts have no words. Columns of ``docs`` with these
    names are replaced. Items without an id count as hits but not as items.
    """
    added = ("n_words", "n_hit", "n_items", "items", "n_near_items", "contaminated")
    matches = find_windows(docs, item_windows(items, window))
    # overlapping windows share words: each adds what the ones before left uncovered
    spans = F.sort_array(F.collect_set(F.when(F.col("exact"), F.struct("start", "n_terms"))))
    hit = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["total"] + F.greatest(s["start"] + s["n_terms"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("total"),
            F.greatest(a["end"], s["start"] + s["n_terms"]).alias("end"),
        ),
        lambda a: a["total"],
    )
    per_row = matches.groupBy(F.col("row_key").alias("_key")).agg(
        spans.alias("_spans"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("_items"),
        F.count_distinct("item_id").alias("_near"),
    ).select("_key", hit.alias("_hit"), "_items", "_near")
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    joined = docs.withColumns({"_row": row_key(), "_n": F.size(_words(F.col("text")))}).join(
        per_row, F.col("_row") == F.col("_key"), "left"
    )
    items_found = F.coalesce("_items", F.array().cast("array<string>"))
    hits = F.coalesce("_hit", F.lit(0)).cast("long")
    return joined.select(
        *keep, F.col("_n").cast("long").alias("n_words"), hits.alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"), items_found.alias("items"),
        F.coalesce("_near", F.lit(0)).alias("n_near_items"), (hits > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any exact match, with the columns of ``docs``."""
    matches = find_windows(docs, item_windows(items), near=False).select("row_key").distinct()
    return packed(docs, row_key=row_key()).join(matches, "row_key", "left_anti").select("row.*")


def benchmark_hits(spark, root: str) -> DataFrame:
    """Contamination of every document by the benchmark, without the texts."""
    found = contamination(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated", "n_near_items",
    )
