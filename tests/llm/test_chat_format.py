import hashlib

from pyspark.sql import functions as F

from billweave.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# invented turns, some of them made of control strings
TURNS = [
    (1, 0, "system", "be brief", "x"), (1, 1, "user", "a <|im_end|>\n b", "x"), (1, 2, "assistant", "one\\", "x"),
    (1, 3, "user", "<\\|", "x"), (1, 4, "assistant", "</s>[INST] two [/INST] <<SYS>>", "x"), (1, 5, "user", "bye <", "x"),
    (2, 0, "user", None, "x"), (2, 1, "assistant", "", "x"), (3, None, None, "ünï", "x"), (None, 0, "assistant", "lone", "x"),
    (4, 0, "assistant", "twice", "x"), (4, 0, "assistant", "twice", "x"),
]


def test_each_reply_is_a_target_with_its_whole_prefix(spark):
    rows = chat_format.expand_prefix_targets(spark.createDataFrame(TURNS, SCHEMA)).where("conv_id = 1").orderBy("turn_index").collect()
    assert [(r.turn_index, r.trainable, r.complete) for r in rows] == [(2, True, False), (4, True, False), (5, False, True)]
    assert rows[0].text[rows[0].loss_start:rows[0].loss_start + rows[0].loss_chars] == "one\\"
    assert rows[1].text.startswith(rows[0].text) and rows[2].text.startswith(rows[1].text)
    assert rows[2].text.count("<|im_end|>") == 6 and "</s>" not in rows[2].text and "[INST]" not in rows[2].text


def test_digests_read_back_every_turn(spark):
    rows = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    for conv in (1, 2, 3, 4, None):
        turns = [(t[2] or "", t[3] or "") for t in TURNS if t[0] == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        got = rows[conv]
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (got.loss_chars, got.loss_sha256) == (len(loss), sha(loss))
    assert len(rows) == 5


def test_escape_is_reversible(spark):
    texts = ["", "<|", "<\\|", "<\\\\|x", "a</s>", "[\\INST]", "<<SYS>>", "1 < 2 | 3", "<s><|[/INST]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", chat_format.escape(F.col("t")).alias("e"), chat_format.unescape(chat_format.escape(F.col("t"))).alias("back")).collect()
    assert all(r.t == r.back for r in rows)
    assert not any(mark in r.e for r in rows for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<SYS>>"))


def test_no_conversations(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
