"""Formatting conversations as training examples, one for each assistant reply.

Every reply becomes an example of its own: the turns before it are context and
only the reply is trained on.  The template marks turns with control strings,
so those strings are escaped inside roles and texts and restored on reading.

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

Context is repeated in each example by design, so output grows with the square
of a conversation's length.  A conversation is one unit of work: it must fit
into a task, as each of its examples must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; ``&`` is escaped too, which makes it reversible."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("&#10;"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("&#10;"), F.lit("\n")))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples of a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (the number of turns it holds), ``text``,
    and ``loss_start`` and ``loss_length``: the span of ``text``, in code
    points, that is trained on.  Turns that follow the last reply are kept in
    one more example whose span is empty.

    Turns are ordered by ``turn`` (NULL first), then role and text, so repeated
    rows are repeated turns.  A NULL role or text is empty.  Rows with a NULL
    ``conv_id`` form one conversation.  Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"))
    parts = whole.select(
        "conv_id",
        "turns",
        F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END))).alias("parts"),
    )
    last = F.size("turns")
    targets = F.filter(
        F.sequence(F.lit(1), last),
        lambda i: (F.get("turns", i - 1)["role"] == TRAINED_ROLE) | (i == last),
    )
    target = F.get("turns", F.col("example") - 1)
    trained = target["role"] == TRAINED_ROLE
    context = F.array_join(F.slice("parts", F.lit(1), F.col("example") - 1), "")
    return (
        parts.select("conv_id", "turns", "parts", F.explode(targets).alias("example"))
        .select(
            "conv_id",
            "example",
            F.array_join(F.slice("parts", F.lit(1), F.col("example")), "").alias("text"),
            F.when(trained, F.char_length(context) + F.char_length(head(target))).otherwise(0).alias("loss_start"),
            F.when(trained, F.char_length(escape(target["text"]))).otherwise(0).alias("loss_length"),
            trained.alias("trained"),
        )
    )


def trained_text(examples: DataFrame) -> Column:
    """The original text under an example's loss span."""
    return unescape(F.substring(examples["text"], examples["loss_start"] + 1, examples["loss_length"]))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted example, as they were before formatting."""
    parts = F.split(text, r"<\|im_end\|>\n", -1)
    bodies = F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.substring(p, F.lit(len(START) + 1), F.char_length(p))
    )
    role = lambda b: F.substring_index(b, "\n", 1)
    return F.transform(
        bodies,
        lambda b: F.struct(
            unescape_role(role(b)).alias("role"),
            unescape(F.substring(b, F.char_length(role(b)) + 2, F.char_length(b))).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples: turns, trained text and their digests."""
    turns = F.transform(
        read_turns(F.col("longest")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    replies = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    return (
        examples.withColumn("reply", trained_text(examples))
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("longest"),
            F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
            F.sum(F.char_length("text").cast("long")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.size(turns).cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.char_length(replies).cast("long").alias("loss_chars"),
            F.sha2(replies, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
