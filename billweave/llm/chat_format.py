"""Prefix-target expansion of conversations.

Every assistant turn becomes a training example of its own: all preceding
turns are context, and only that reply is trainable. A conversation that ends
with other turns yields one more example without a trainable part, so no turn
is lost.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings
inside texts (``<|``, ``</s>``, ``[INST]`` and the like) are broken by one
backslash after their opening bracket; a string that already carries
backslashes there gets one more, so the change can always be undone.

All work is column expressions after one shuffle of the turns by
conversation. An example holds its whole context, so a conversation's output
grows with the square of its length; that is what the expansion means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN = "<|im_start|>"
TURN_CLOSE = "<|im_end|>"
# what makes an opening bracket the start of a control string
_CONTROL_TAIL = r"(?=\||/?s>|/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Break control strings: one more backslash after the opening bracket."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAIL, "$1$2")


def expand_prefix_targets(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn_index, complete, trainable, text, loss_start, loss_chars``, one row per example.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are
    ignored. ``turn_index`` is the 0-based place of the example's last turn,
    ``complete`` marks the one example that holds the whole conversation,
    ``loss_start`` and ``loss_chars`` count code points of ``text`` and are 0
    without a trainable part. Turns are ordered by ``turn`` (NULL first), ties
    by role and text; repeated rows stay repeated turns. NULL roles and texts
    count as empty, and rows without a ``conv_id`` form one conversation.
    """
    empty = F.lit("")
    turns = (
        conversations.select("conv_id", F.struct(
            "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
        ).alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("trainable"),
            F.concat(F.lit(TURN_OPEN), escape(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
        )).alias("turns"),
    )
    last = F.size("turns") - 1
    rows = written.select("conv_id", "turns", F.posexplode("turns").alias("turn_index", "target")).where(
        F.col("target.trainable") | (F.col("turn_index") == last)
    )
    foot = F.lit(TURN_CLOSE + "\n")
    context = F.array_join(
        F.transform(F.slice("turns", F.lit(1), F.col("turn_index")), lambda t: F.concat(t["head"], t["body"], foot)), ""
    )
    trainable = F.col("target.trainable")
    return rows.select(
        "conv_id", "turn_index", (F.col("turn_index") == last).alias("complete"), trainable.alias("trainable"),
        F.concat(context, "target.head").alias("before"), "target.body"
    ).select(
        "conv_id", "turn_index", "complete", "trainable",
        F.concat("before", "body", foot).alias("text"),
        F.when(F.col("trainable"), F.length("before")).otherwise(0).cast("long").alias("loss_start"),
        F.when(F.col("trainable"), F.length("body")).otherwise(0).cast("long").alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The ``role, text`` pairs written in an example, control strings restored."""
    written = F.filter(F.split(text, TURN_CLOSE.replace("|", r"\|") + "\n"), lambda p: p != "")
    body_at = F.lit(len(TURN_OPEN) + 1)

    def turn(p):
        head = F.substring_index(p, "\n", 1)
        return F.struct(
            unescape(F.substr(head, body_at)).alias("role"),
            unescape(F.substr(p, F.length(head) + 2)).alias("text"),
        )

    return F.transform(written, turn)


def loss_text(example_text: Column, start: Column, chars: Column) -> Column:
    """The trainable text of an example, control strings restored."""
    return unescape(F.substr(example_text, (start + 1).cast("int"), chars.cast("int")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the expanded examples of each conversation hold, read back from them.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed per
    turn), ``loss_chars, loss_sha256`` (all trainable text in order),
    ``formatted_chars`` (code points of all examples) and ``n_examples``.
    """
    examples = expand_prefix_targets(conversations)
    turns = F.when(F.col("complete"), read_turns(F.col("text")))
    read = examples.select(
        "conv_id", "turn_index", "trainable", F.length("text").cast("long").alias("chars"), turns.alias("turns"),
        loss_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("target"),
    )
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.sort_array(F.collect_list(F.when(F.col("trainable"), F.struct("turn_index", "target"))))
    return (
        read.groupBy("conv_id")
        .agg(
            F.max(F.size("turns")).cast("long").alias("n_turns"),
            F.max(F.sha2(spelled, 256)).alias("turns_sha256"),
            F.array_join(F.transform(targets, lambda t: t["target"]), "").alias("loss"),
            F.sum("chars").alias("formatted_chars"),
            F.count(F.lit(1)).alias("n_examples"),
        )
        .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_examples")
    )

