"""Nearest spellings: texts that are a few typing errors apart, found by equality joins.

If one text becomes another by ``k`` insertions, removals or replacements of
single characters, leaving at most ``k`` characters out of each can make them equal.
So every text is listed with its shortened spellings, and texts that share one
are compared. No text is compared with all others.

One error is looked for first, with few spellings per text; only texts without such
a neighbour are listed again for two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.operators.lineage import cut_lineage


def _one_left_out(text: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(text))
    shorter = F.transform(places, lambda i: F.concat(F.left(text, i - 1), F.substr(text, i + 1)))
    return F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))


def shortened_spellings(text: Column, errors: int) -> Column:
    """``text`` and every text left when up to ``errors`` of its characters go, each once."""
    found = latest = F.array(text)
    for _ in range(errors):
        latest = F.array_distinct(F.flatten(F.transform(latest, _one_left_out)))
        found = F.concat(found, latest)
    return F.array_distinct(found)


def nearest_spellings(asked: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """``text, near, errors``: for every text of ``asked`` the texts of ``known`` at its smallest distance.

    Both frames have one string column without repeats. Distance 0 and
    distances over ``most`` are not reported; a text without a neighbour gives no row. NULLs match nothing.
    """
    asked, known = asked.toDF("text"), known.toDF("near")
    found = []
    for errors in range(1, most + 1):
        listed = asked.select("text", F.explode(shortened_spellings(F.col("text"), errors)).alias("short"))
        index = known.select("near", F.explode(shortened_spellings(F.col("near"), errors)).alias("short"))
        pairs = listed.withColumn("short", F.xxhash64("short")).join(index.withColumn("short", F.xxhash64("short")), "short")
        close = pairs.select("text", "near", F.levenshtein("text", "near", errors).alias("errors")).where(F.col("errors") == errors)
        found.append(cut_lineage(close.distinct(), "near-spellings"))
        asked = asked.join(found[-1], "text", "left_anti")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
