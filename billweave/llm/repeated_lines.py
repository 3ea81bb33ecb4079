"""Removing line runs that repeat across documents.

A document is a sequence of line ids. Prefix doubling ranks every suffix of
these sequences by its first 1, 2, 4, ... lines: the rank of twice as many
lines is made from two ranks of the round before. A rank has to tell suffixes
apart, not to sort them by alphabet, so a hash of the pair serves, and suffixes with
equal ranks form an interval of the suffix array whose common prefix is at
least that long. Unique suffixes drop out after each round.

A repeated run of ``MIN_WORDS`` words or more is covered exactly by the
shortest windows of that many words that start or end at its lines, so those
windows are looked up: two overlapping ranks name a window of any length. The first copy of a
window, in order of document id, stays whole; the other lines of later copies go.

Rounds end at the longest window, not the longest document. Lines shared by a
third of all documents are counted before they are shuffled.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.llm.tables import read
from billweave.operators.lineage import cut_lineage

MIN_WORDS = 50
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _row_key():
    return F.xxhash64("doc_id", "text")


def _windows(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line the length of the shortest window of ``min_words`` words that starts, and that ends, there (0: none)."""
    ends = np.cumsum(words)
    starts = ends - words
    at = np.arange(len(words))
    last = np.searchsorted(ends, starts + min_words)  # first line where enough words are reached
    first = np.searchsorted(starts, ends - min_words, side="right") - 1
    return np.where(last < len(words), last - at + 1, 0), np.where(ends >= min_words, at - first + 1, 0)


def _line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, row, at, line, forward, back``: every line with a word, numbered from 0, with its windows."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "row", "at", "line", "forward", "back"]

    def cut(batches):
        for batch in batches:
            parts = []
            for doc_id, row, text in batch[["doc_id", "row", "text"]].itertuples(index=False):
                lines = [(xxhash.xxh3_64_intdigest(l) - 2**63, n) for l in (text or "").split("\n") if (n := len(_WORD.findall(l)))]
                if lines:
                    ids, words = zip(*lines)
                    parts.append(pd.DataFrame(dict(zip(columns, (
                        doc_id, row, np.arange(len(ids)), np.array(ids, np.int64), *_windows(np.array(words), min_words))))))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=columns)

    return docs.select("doc_id", _row_key().alias("row"), "text").mapInPandas(
        cut, f"doc_id {kind}, row long, at int, line long, forward int, back int"
    )


def _not_unique(ranked: DataFrame) -> DataFrame:
    """Rows whose ``rank`` occurs more than once."""
    several = ranked.groupBy("rank").count().where("count > 1").select("rank")
    return ranked.join(several, "rank", "left_semi")


def _ranks(lines: DataFrame, longest: int) -> DataFrame:
    """``level, row, at, rank`` of all suffixes that share their first ``2 ** level`` lines with others."""
    level = cut_lineage(_not_unique(lines.select("row", "at", F.col("line").alias("rank"))), "ranks")
    levels = [level.withColumn("level", F.lit(0))]
    while 2 ** len(levels) <= longest:
        step = 2 ** (len(levels) - 1)
        after = level.select("row", (F.col("at") - step).alias("at"), F.col("rank").alias("next"))
        doubled = level.join(after, ["row", "at"]).select("row", "at", F.xxhash64("rank", "next").alias("rank"))
        level = cut_lineage(_not_unique(doubled), "ranks")
        levels.append(level.withColumn("level", F.lit(len(levels))))
    return functools.reduce(DataFrame.unionByName, levels)


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``row, at`` of every line inside a later copy of a run of ``min_words`` words or more."""
    lines = cut_lineage(_line_table(docs, min_words), "lines")
    shared = cut_lineage(_not_unique(lines.withColumnRenamed("line", "rank")), "shared-lines")
    longest = shared.agg(F.max(F.greatest("forward", "back"))).first()[0] or 0
    ranks = _ranks(lines, longest)
    forward = shared.select("doc_id", "row", F.col("at").alias("start"), F.col("forward").alias("n"))
    back = shared.select("doc_id", "row", (F.col("at") - F.col("back") + 1).alias("start"), F.col("back").alias("n"))
    windows = forward.union(back).where("n > 0").distinct().withColumn("level", F.floor(F.log2("n")).cast("int"))
    head = ranks.select("level", "row", F.col("at").alias("start"), F.col("rank").alias("head"))
    tail = ranks.select("level", "row", F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
    named = windows.join(head, ["level", "row", "start"]).withColumn(
        "tail_at", (F.col("start") + F.col("n") - F.pow(F.lit(2), "level")).cast("int")
    ).join(tail, ["level", "row", "tail_at"])
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row", "start")
    named = cut_lineage(named.select("n", "head", "tail", "row", "start", place.alias("place")), "windows")
    first = named.groupBy("n", "head", "tail").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
    later = named.join(first.where("copies > 1"), ["n", "head", "tail"]).where(F.col("place") != F.col("first"))
    lines = later.select("row", "first", "n", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at"))
    # a copy may overlap the first one, as when one line comes many times in a row
    of_first = (F.col("row") == F.col("first.row")) & F.col("at").between(F.col("first.start"), F.col("first.start") + F.col("n") - 1)
    return lines.where(~of_first).select("row", "at").distinct()


def remove_later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of line runs cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Lines are split at line feeds and compared whole; lines without a word belong to no
    run and stay. Rows that repeat both id and text are treated alike. NULL
    texts stay NULL. Columns of ``docs`` with the added names are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    removed = later_copies(docs, min_words).groupBy(F.col("row").alias("_row")).agg(F.collect_list("at").alias("_removed"))
    joined = docs.select(*[F.col(f"`{c}`") for c in names]).withColumn("_key", _row_key()).join(
        removed, F.col("_key") == F.col("_row"), "left")

    @F.pandas_udf("text string, n_lines long, n_removed long")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, removed):
            lines = [] if text is None else text.split("\n")
            if gone is not None and len(gone):
                at, gone, kept = -1, set(gone), []
                for line in lines:
                    worded = _WORD.search(line) is not None
                    at += worded
                    if not worded or at not in gone:
                        kept.append(line)
                text = "\n".join(kept)
            rows.append((text, len(lines), 0 if gone is None else len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed"])

    done = joined.withColumn("_cut", cut("text", "_removed"))
    return done.select(*[F.col("_cut.text") if c == "text" else F.col(f"`{c}`") for c in names], "_cut.n_lines", "_cut.n_removed")


def documents_without_repeats(spark, root: str) -> DataFrame:
    """Every document without the line runs that an earlier one holds."""
    return remove_later_copies(read(spark, root, "documents").select("doc_id", "text"))
