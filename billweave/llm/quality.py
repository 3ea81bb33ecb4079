"""Quality rules whose limits follow the data.

Fixed cutoffs fit one source and misjudge the next. Here each measure's limits
come from quantile sketches per language and source: a document is rejected
when a measure lies outside ``quartile -/+ SPREADS * interquartile range`` of its
own group. A sketch counts documents per value rounded to one percent, so it
stays small and gives the same quantiles in whatever order rows arrive. Sketches
merge by addition: partial ones are built where the rows are, only sketches are
shuffled, and a hot source costs no more than a small one. Every group borrows
``BORROWED`` typical documents from its language, which decide the limits of a
group of a few documents and hardly move those of a large one.

All work is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.llm.tables import packed, read
from billweave.operators.lineage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WORDS = 3  # length of the word windows that count as repeated
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# ratios with limits, and the least interquartile range each is given, so
# that a group of very even documents does not reject its ordinary members
SPREAD_FLOOR = {
    "symbols_per_word": 0.03,
    "dup_lines_per_word": 0.02,
    "repeat_share": 0.10,
    "chars_per_word": 1.0,
}
SPREADS = 3.0
BORROWED = 20  # evenly spaced quantiles of the language that count as documents of each group
STEP = 0.01  # relative width of a sketch's buckets


def _repeated_words(words: Column) -> Column:
    """Words inside ``REPEAT_WORDS``-word windows that occur twice or more in ``words``."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS)
    return F.when(
        F.size(words) >= REPEAT_WORDS,
        F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WORDS)])),
    ).otherwise(F.array().cast("array<bigint>"))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (all long).

    NULL texts have no words. Every text is measured whole. Columns of
    ``docs`` with these names are replaced.
    """
    # each step is a projection of its own: an array that a lambda reads must be
    # a column, not an expression that would run again for every element
    names = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(WORD))
    split = docs.select(*names, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"), lines.alias("_lines"))
    hashed = split.select(
        *names,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("_windows"),
    )
    measured = [*names, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    ordered = hashed.select(
        *measured,
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("_sorted"),
    )
    same = lambda w, k, step: F.coalesce(F.get("_sorted", k + step)["h"] == w["h"], F.lit(False))
    repeated = ordered.select(
        *measured,
        F.sort_array(F.transform(F.filter("_sorted", lambda w, k: same(w, k, -1) | same(w, k, 1)), lambda w: w["i"]))
        .alias("_starts"),
    )
    # windows that overlap share words: each start adds what the one before left uncovered
    start = F.struct(F.lit(0).alias("total"), F.lit(-REPEAT_WORDS).alias("last"))
    covered = F.aggregate(
        "_starts", start,
        lambda a, i: F.struct((a["total"] + F.least(F.lit(REPEAT_WORDS), i - a["last"])).alias("total"), i.alias("last")),
        lambda a: a["total"],
    )
    return repeated.select(*measured, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """The fixed rules: too few words, or more than half of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)


def _ratios() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
    }


def _sketches(sound: DataFrame) -> DataFrame:
    """``lang, source, measure, value, n``: documents per language, source and rounded value."""
    def rounded(ratio: Column) -> Column:
        return F.when(ratio > 0, F.exp(F.round(F.ln(ratio) / STEP) * STEP)).otherwise(0.0)

    values = F.array(*[F.struct(F.lit(m).alias("measure"), rounded(r).alias("value")) for m, r in _ratios().items()])
    return sound.select("lang", "source", F.inline(values)).groupBy("lang", "source", "measure", "value").agg(
        F.count(F.lit(1)).alias("n"))


def _quantiles(at: list[float]) -> Column:
    return F.percentile("value", F.array(*map(F.lit, at)), F.col("n"))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Per ``lang, source``: ``limits``, a struct of ``<measure>_low`` and ``<measure>_high``.

    Documents that fail the fixed rules do not shape the limits. The result is
    a written table, so that Spark knows its size when it is joined.
    """
    sketches = cut_lineage(_sketches(measured.where(~base_failed())), "sketches")
    typical = sketches.groupBy(F.col("lang").alias("_lang"), F.col("measure").alias("_measure")).agg(
        _quantiles([(i + 0.5) / BORROWED for i in range(BORROWED)]).alias("_typical"))
    borrowed = sketches.select("lang", "source", "measure").distinct().join(
        typical, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("measure") == F.col("_measure"))
    ).select("lang", "source", "measure", F.explode("_typical").alias("value"), F.lit(1).cast("long").alias("n"))
    quartiles = sketches.unionByName(borrowed).groupBy("lang", "source", "measure").agg(_quantiles([0.25, 0.75]).alias("q"))
    by_measure = quartiles.groupBy("lang", "source").agg(F.map_from_entries(F.collect_list(F.struct("measure", "q"))).alias("q"))
    limits = []
    for m, floor in SPREAD_FLOOR.items():
        q1, q3 = F.col("q")[m][0], F.col("q")[m][1]
        reach = F.greatest(q3 - q1, F.lit(floor)) * SPREADS
        limits += [(q1 - reach).alias(f"{m}_low"), (q3 + reach).alias(f"{m}_high")]
    return cut_lineage(by_measure.select("lang", "source", F.struct(*limits).alias("limits")), "limits")


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` plus ``base_failed`` and ``kept`` (booleans), by ``adaptive_limits``.

    ``measured`` is read for the limits and again here, so it should be a
    written table: Spark would otherwise merge the filters into the measures.
    NULL languages and sources are groups like others. Spark broadcasts the
    limits while their table is small, and joins by group when it is not.
    """
    limits = limits.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits")
    )
    inside = F.lit(True)
    for m, ratio in _ratios().items():
        inside = inside & ratio.between(F.col(f"_limits.{m}_low"), F.col(f"_limits.{m}_high"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    # a group without limits holds only documents that fail the fixed rules
    return measured.join(limits, same_group, "left").select(
        *[measured[f"`{c}`"] for c in measured.columns],
        base_failed().alias("base_failed"),
        (~base_failed() & F.coalesce(inside, F.lit(True))).alias("kept"),
    )


def keep_sound_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs``."""
    key = F.xxhash64("lang", "source", "text")
    texts = docs.select(key.alias("key"), "lang", "source", "text")
    measured = cut_lineage(with_measures(texts).drop("text"), "measured")
    rejected = judge(measured, adaptive_limits(measured)).where("not kept").select("key").distinct()
    return packed(docs, key=key).join(rejected, "key", "left_anti").select("row.*")


def quality_verdicts(spark, root: str) -> DataFrame:
    """Measures and verdict of every document, without its text."""
    docs = read(spark, root, "documents")
    measured = cut_lineage(with_measures(docs).select("doc_id", "lang", "source", *MEASURES), "measured")
    return judge(measured, adaptive_limits(measured)).drop("lang", "source")
