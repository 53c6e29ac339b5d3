"""Chat transcripts as training examples, one for each assistant reply.

A template marks turns, and marks that occur inside texts are escaped, so the
formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the template: before a turn's role, before its text, and after it.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Marks begin with "<|" and another character; inside texts a "|" is added.
MARK, ESCAPED = "<|", "<||"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit(MARK), F.lit(ESCAPED))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit(MARK))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))


def prefix_targets(conversations: DataFrame) -> DataFrame:
    """Expand each conversation into one example for every assistant turn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  An example (``conv_id``,
    ``example``, ``formatted``, ``loss_start``, ``loss_end``) holds all turns before the
    reply and the reply itself; only the reply's text, the code points from ``loss_start``
    to ``loss_end``, is trained.  Turns after the last reply, or a conversation without
    one, give a last example that trains nothing (both ends null), so no turn is lost.

    Null texts and roles are empty.  Turns are ordered by number (null first), role and
    text; repeated rows are turns of their own.  Rows without a conversation id form one
    conversation.  Other columns are ignored.
    """
    turns = conversations.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("turn").isNotNull().alias("numbered"),
                    F.coalesce(F.col("turn").cast("long"), F.lit(0).cast("long")).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    examples = turns.select("conv_id", "turns", F.posexplode("turns").alias("example", "reply")).where(
        (F.col("reply.role") == "assistant") | (F.col("example") == F.size("turns") - 1)
    )
    before = F.array_join(
        F.transform(
            F.slice("turns", 1, F.col("example")), lambda t: F.concat(_opening(t), escaped(t["text"]), F.lit(END))
        ),
        "",
    )
    trained = F.col("reply.role") == "assistant"
    return (
        examples.select("conv_id", "example", "reply", F.concat(before, _opening(F.col("reply"))).alias("context"))
        .withColumn("text", escaped(F.col("reply.text")))
        .select(
            "conv_id",
            "example",
            F.concat("context", "text", F.lit(END)).alias("formatted"),
            F.when(trained, F.length("context")).alias("loss_start"),
            F.when(trained, F.length("context") + F.length("text")).alias("loss_end"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted example."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda p: p != "")
    split_at = F.lit(TEXT)
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substring_index(p, TEXT, 1)).alias("role"),
            unescaped(F.substring_index(F.substring(p, F.instr(p, split_at) + len(TEXT), F.length(p)), END, 1)).alias("text"),
        ),
    )


def transcript_digests(examples: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from them."""
    loss = unescaped(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select(
        "conv_id", "example", "formatted", F.struct("example", F.coalesce(loss, F.lit("")).alias("text")).alias("reply")
    )
    whole = read.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_join(F.transform(F.array_sort(F.collect_list("reply")), lambda r: r["text"]), "").alias("loss"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.withColumn("turns", read_turns(F.col("longest"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
