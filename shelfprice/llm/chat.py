"""Chat examples: one for every assistant turn, with all turns before it as context.

A turn is written as ``<|role|>`` with the role in it, a line feed, the text and
``</s>``.  Where a text holds something that could be read as such a mark, a backslash goes
behind its ``<`` (in a role, also behind the ``|`` of a ``|>``); reading removes it
again, so everything comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "</s>"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in everything that looks like a mark."""
    return F.regexp_replace(text, r"<(\\*)(\||/s>)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(\||/s>)", r"<$1$2")


def chat_examples(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_length`` of every training example.

    Each assistant turn gives one example: the turns before it and itself, of which
    only its text is trained on, from the code point ``loss_start`` (from 0) for
    ``loss_length`` code points.  Turns after the last reply have none to train; they come in
    a last example with an empty span, so no turn is lost.  Turns are ordered by
    number, then role and text, so repeated turns stay next to each other.  A null
    text or role is empty, a null number comes first, and rows without a conversation are one
    conversation of their own.  An example holds a whole context, so a conversation
    must fit in a row.
    """
    role = F.regexp_replace(escaped(F.coalesce(F.col(role_col), F.lit(""))), r"\|(\\*)>", r"|\\$1>")
    text = escaped(F.coalesce(F.col(text_col), F.lit("")))
    conversations = (
        turns.select(
            F.col(conv_col).alias("conv_id"),
            F.struct(
                F.col(turn_col).alias("turn"),
                F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                text.alias("text"),
                F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"),
            ).alias("item"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("item")).alias("turns"))
    )
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == "assistant")
    size = F.size("turns")
    targets = F.when(F.element_at("turns", -1)["role"] == "assistant", replies).otherwise(
        F.concat(replies, F.array(size))
    )
    written = F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(_END)))
    last = F.element_at("turns", F.col("target"))
    start = F.length("context") + F.length(last["head"])
    trained = last["role"] == "assistant"
    return (
        conversations.select("conv_id", "turns", written.alias("written"), F.posexplode(targets).alias("example", "target"))
        .withColumn("context", F.array_join(F.slice("written", F.lit(1), F.col("target") - 1), ""))
        .select(
            F.col("conv_id").alias(conv_col),
            "example",
            F.concat("context", F.element_at("written", F.col("target"))).alias("text"),
            F.when(trained, start).otherwise(0).cast("long").alias("loss_start"),
            F.when(trained, F.length(last["text"])).otherwise(0).cast("long").alias("loss_length"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of an example as ``array<struct<role, text>>``."""
    parts = F.split(text, _END)
    written = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "|>", 1)
        role = unescaped(F.regexp_replace(F.substring(head, F.lit(3), F.length(head)), r"\|\\(\\*)>", r"|$1>"))
        return F.struct(role.alias("role"), unescaped(F.substring(part, F.length(head) + 4, F.length(part))).alias("text"))

    return F.transform(written, turn)


def trained_text(text: Column, loss_start: Column, loss_length: Column) -> Column:
    """What the loss mask of an example covers, as the reply was before escaping."""
    return unescaped(F.substring(text, (loss_start + 1).cast("int"), loss_length.cast("int")))


def example_digests(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Turns and trained text of each conversation, read back from its examples."""
    trained = F.struct("example", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("reply"))
    whole = F.max_by("text", "example")
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(trained)), lambda x: x["reply"]), "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        examples.groupBy(conv_col)
        .agg(whole.alias("whole"), replies.alias("replies"), F.sum(F.length("text")).alias("formatted_chars"))
        .withColumn("turns", read_turns(F.col("whole")))
        .select(
            conv_col,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("replies").cast("long").alias("loss_chars"),
            F.sha2("replies", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
