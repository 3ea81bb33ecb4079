"""Small invented documents with the odd rows every corpus job has to handle."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, extra string, `count` long"


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words))


def documents(spark, seed=3, plain=60):
    """Plain texts, copies, edited copies, NULLs, blanks, one word, a long text and a repeated row."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(60, 160)) for _ in range(plain)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[0], "en", "s1") for i in range(8)]
    for i in range(8):
        words = texts[1].split(" ")
        words[5 * i] = "edited"
        rows.append((200 + i, " ".join(words).upper(), "en", "s2"))
    rows += [(300, None, None, None), (301, "", "en", "s1"), (302, " \n\t ", "en", "s1"), (303, "word", "en", "s1"),
             (304, "two words", "en", "s1"), (305, "Two  Words", "en", "s1"), (306, sentence(rng, 20_000), "en", "s3"),
             (307, "é Ü ß 漢字 \U0001f600 x", "de", "s1"), (None, texts[2], "en", "s1")]
    rows += [rows[3], rows[3]]
    return spark.createDataFrame([(*r, "kept", 1) for r in rows], SCHEMA)
