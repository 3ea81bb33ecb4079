import random

from billweave.llm import repeated_lines
from tests.llm.corpus import documents, sentence


def brute_force(rows, min_words):
    """Lines in later occurrences of any run of enough words, but for those of its first occurrence."""
    seen, gone = {}, {}
    occurrences = []
    for doc_id, text in sorted(rows):
        lines = [line for line in text.split("\n") if line.split()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(line.split()) for line in lines[a:b + 1]) >= min_words:
                    occurrences.append((doc_id, a, tuple(lines[a:b + 1])))
    for doc_id, a, run in occurrences:
        first_doc, first = seen.setdefault(run, (doc_id, a))
        kept = range(first, first + len(run)) if first_doc == doc_id else ()
        gone.setdefault(doc_id, set()).update(i for i in range(a, a + len(run)) if i not in kept)
    return gone


def test_removed_lines_equal_a_plain_search(spark):
    rng = random.Random(4)
    pool = [sentence(rng, rng.choice((3, 8, 30, 60))) for _ in range(12)]
    rows = [(i, "\n".join(rng.choice(pool + ["", sentence(rng, 9)]) for _ in range(rng.randint(1, 12)))) for i in range(40)]
    got = repeated_lines.remove_later_copies(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    gone = brute_force(rows, 50)
    assert {r.doc_id: r.n_removed for r in got if r.n_removed} == {k: len(v) for k, v in gone.items() if v}
    texts = dict(rows)
    for r in got:
        worded, kept = -1, []
        for line in texts[r.doc_id].split("\n"):
            worded += bool(line.split())
            if not line.split() or worded not in gone.get(r.doc_id, ()):
                kept.append(line)
        assert r.text == "\n".join(kept)


def test_the_first_run_stays_whole_where_a_document_repeats_itself(spark):
    line, other = "one two three four five six seven eight nine ten", "a b c d e f g h i j"
    rows = [(1, "\n".join([line] * 12)), (2, "\n".join([line, other] * 6))]
    got = {r.doc_id: r for r in repeated_lines.remove_later_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == "\n".join([line] * 5) and got[1].n_removed == 7
    assert got[2].text == "\n".join([line, other, line, other, line])


def test_odd_rows_and_columns_stay(spark):
    docs = documents(spark)
    rows = repeated_lines.remove_later_copies(docs)
    assert rows.columns == [*docs.columns, "n_lines", "n_removed"] and rows.count() == docs.count()
    by_id = {r.doc_id: r for r in rows.collect()}
    assert by_id[300].text is None and by_id[0].n_removed == 0 and by_id[100].text == ""
    assert repeated_lines.remove_later_copies(docs.limit(0)).count() == 0
