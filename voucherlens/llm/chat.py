"""Chat formatting: conversations as one training text each, with a loss mask.

Turns become blocks ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line
feed.  Neighbouring turns of one role share a block, parted by ``<|im_next|>``.
Texts may hold such control strings themselves: in a text, any ``<`` that is
followed by backslashes (or none) and ``|`` gets one backslash more, so only the
template's own marks read ``<|``, and taking one away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
#: Turns of this role are what the model learns to write.
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with its control strings disarmed."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``pieces``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``pieces`` is the formatted text cut into ``(text, loss)``, where
    ``loss`` marks exactly the texts of assistant turns.

    Turns go by number, then role, then text; rows without a number come first,
    and repeated rows are turns of their own.  A null role or text counts as
    empty, and a line feed in a role as a space.  Rows without a ``conv_id`` form
    one conversation.  An empty table gives an empty result.
    """
    role = F.translate(F.coalesce(F.col("role").cast("string"), F.lit("")), "\n", " ")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = F.struct(F.col("turn"), escaped(role).alias("role"), escaped(text).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    begins = F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role != turns[i - 1].role)")
    chats = chats.withColumn("begins", begins)
    blocks = F.expr("transform(begins, (b, k) -> struct(turns[b].role as role, "
                    "transform(sequence(b, coalesce(get(begins, k + 1), size(turns)) - 1), i -> turns[i].text) as texts))")
    chats = chats.withColumn("blocks", blocks)
    piece = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))

    def block_pieces(block):
        fixed = F.lit(False)
        said = F.flatten(F.transform(block["texts"], lambda t, i: F.array(
            piece(F.when(i > 0, NEXT).otherwise(""), fixed), piece(t, block["role"] == LEARNED_ROLE))))
        head = piece(F.concat(F.lit(START), block["role"], F.lit("\n")), fixed)
        return F.concat(F.array(head), said, F.array(piece(F.lit(END + "\n"), fixed)))

    chats = chats.withColumn("pieces", F.flatten(F.transform("blocks", block_pieces)))
    chats = chats.withColumn("pieces", F.filter("pieces", lambda p: F.length(p["text"]) > 0))
    return chats.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def parse_chats(chats: DataFrame) -> DataFrame:
    """Read ``turns (role, text)`` and ``loss_text`` back from :func:`format_chats`."""
    quoted = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split("formatted", quoted(START)), lambda b: F.length(b) > 0)

    def block_turns(block):
        role = F.substring_index(block, "\n", 1)
        said = F.regexp_replace(block, r"(?s)\A[^\n]*\n|" + quoted(END) + r"\n\z", "")
        return F.transform(F.split(said, quoted(NEXT)), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    learned = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"]))
    return chats.withColumn("turns", F.flatten(F.transform(blocks, block_turns))).withColumn("loss_text", F.array_join(learned, ""))
