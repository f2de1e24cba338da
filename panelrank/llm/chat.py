"""Conversations as training examples: one per assistant turn.

Each assistant turn becomes an example of its own.  All turns before it are the
context and only its text is under the loss, so no reply is learned twice and
every reply is learned with what led to it.  Turns are marked by control strings;
the same strings inside a text are escaped so that the texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, ASSISTANT = "<|im_start|>", "<|im_end|>\n", "assistant"
_OPEN, _ESCAPED, _LINE = "<|", "<|!", "<|n|>"


def escape(text: Column) -> Column:
    """No control string is left, since all of them begin with the two characters that get a mark."""
    return F.replace(text, F.lit(_OPEN), F.lit(_ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(_LINE), F.lit("\n")), F.lit(_ESCAPED), F.lit(_OPEN))


def format_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id``; ``upto``, the number of turns in it; ``formatted``;
    ``loss_start`` and ``loss_size``, the code points of the reply.  Turns after
    the last reply give one example more, without a loss, so nothing is lost.
    Null roles and texts count as empty, null turn numbers come first, turns with
    equal numbers are ordered by role and text, and repeated rows are turns of
    their own.  Other columns are ignored.

    A conversation is formatted by one task, as each example holds all that came
    before; the examples themselves are made one at a time.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    grouped = (turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    head = lambda t: F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(_LINE)), F.lit("\n"))
    marked = grouped.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(
        head(t), escape(t["text"]), F.lit(END))).alias("marked"))
    targets = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: (
        F.get("turns", k - 1)["role"] == ASSISTANT) | (k == F.size("turns")))
    target = F.get("turns", F.col("upto") - 1)
    reply = F.when(target["role"] == ASSISTANT, F.char_length(escape(target["text"])))
    return (marked.withColumn("upto", F.explode(targets))
            .select("conv_id", "upto", F.array_join(F.slice("marked", F.lit(1), F.col("upto")), "").alias("formatted"),
                    reply.alias("loss_size"))
            .select("conv_id", "upto", "formatted", (F.char_length("formatted") - len(END) - F.col("loss_size")).alias("loss_start"),
                    F.coalesce("loss_size", F.lit(0)).alias("loss_size")))


def read_turns(formatted: Column) -> Column:
    """Each turn of a formatted example as role, line end and text, unescaped."""
    marked = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1),
                       lambda t: unescape(F.substring(t, F.lit(len(START) + 1), F.char_length(t))))


def read_reply(examples: DataFrame) -> Column:
    """The text under the loss, unescaped; null where there is none."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_size"]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each conversation's examples: its turns and the text under the loss."""
    examples = format_examples(turns)
    last = F.max("upto").alias("n_turns")
    small = examples.select("conv_id", "upto", F.char_length("formatted").cast("long").alias("size"),
                            read_reply(examples).alias("reply"), "formatted")
    joined = lambda parts: F.coalesce(F.array_join(parts, ""), F.lit(""))
    replies = joined(F.transform(F.array_sort("replies"), lambda r: r["reply"]))
    every = joined(F.transform(read_turns(F.col("longest")), lambda t: F.concat(t, F.lit("\n"))))
    return (small.groupBy("conv_id")
            .agg(last, F.max_by("formatted", "upto").alias("longest"), F.sum("size").alias("formatted_chars"),
                 F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("upto", "reply"))).alias("replies"))
            .select("conv_id", F.col("n_turns").cast("long"), F.sha2(every.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length(replies).cast("long").alias("loss_chars"),
                    F.sha2(replies.cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
