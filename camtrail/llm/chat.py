"""Chat formatting: conversations rebuilt from logged events and rendered as training text.

A log holds whole messages, streamed pieces of them, edits and regenerations.
Folding keeps what stood at the end: an edit or a regeneration also takes back
the later turns that had followed the old message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camtrail.llm.spans import let, running_total

# message, edit: the turn's text is now this.  delta: appended to it.
# regenerate: the turn starts again from nothing, deltas follow.
EVENTS = ("message", "delta", "edit", "regenerate")
START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def final_turns(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` of the messages left after all events.

    ``events`` has these columns, ``seq`` (order within the conversation) and
    ``kind``.  Events with equal ``seq`` are taken by turn, kind, role and
    text.  Null texts are empty, null kinds are messages, and null
    conversation ids belong to one conversation.
    """
    kind = F.coalesce("kind", F.lit("message"))
    events = events.select("conv_id", "seq", "turn", "role", kind.alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col(c).desc() for c in ("seq", "turn", "kind", "role", "text")]
    later = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    taken_back = F.min(F.when(F.col("kind").isin("edit", "regenerate"), F.col("turn"))).over(later)
    live = events.withColumn("rewritten", taken_back).filter("rewritten IS NULL OR turn IS NULL OR rewritten >= turn")
    # Of a turn's events only the last that sets its text and what follows count.
    turn = Window.partitionBy("conv_id", "turn").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    resets = F.coalesce(F.sum((F.col("kind") != "delta").cast("int")).over(turn), F.lit(0))
    return (live.withColumn("resets", resets).filter("resets = 0").groupBy("conv_id", "turn")
            .agg(F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("parts"))
            .select("conv_id", "turn", F.element_at("parts.role", -1).alias("role"), F.array_join("parts.text", "").alias("text")))


def escaped(text: Column) -> Column:
    """``text`` in which no control string can stand: each ``<|`` gets another bar."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def rendered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``learned`` for every conversation.

    Each turn is ``<|im_start|>role``, a line feed, the text and
    ``<|im_end|>`` with a line feed.  ``learned`` lists the ranges (``start``,
    ``end`` in characters) of the assistant's texts, which the loss counts.
    Turns go by ``turn``, equal ones by role and text; null roles and texts are
    empty.  A line feed in a role is written as ``<|n|>``.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<|n|>"))
    text = escaped(F.coalesce("text", F.lit("")))
    ordered = (turns.select("conv_id", F.struct("turn", "role", "text", F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                                                text.alias("body")).alias("t"))
               .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    tail = END + "\n"

    def ranges(turns: Column) -> Column:
        ends = running_total(F.transform(turns, lambda t: F.length(t["head"]) + F.length(t["body"]) + len(tail)))
        placed = F.transform(F.arrays_zip(turns.alias("t"), ends.alias("end")), lambda z: F.struct(
            z.t["role"].alias("role"), (z.end - len(tail) - F.length(z.t["body"])).alias("start"),
            (z.end - len(tail)).alias("end")))
        return F.transform(F.filter(placed, lambda p: p["role"] == LEARNED_ROLE),
                           lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))

    return ordered.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "")
        .alias("formatted"), let(F.col("turns"), ranges).alias("learned"))


def read_back(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        role = F.replace(F.substring_index(part, "\n", 1), F.lit("<|n|>"), F.lit("\n"))
        text = F.regexp_extract(part, r"(?s)^[^\n]*+\n(.*)<\|im_end\|>\n$", 1)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Renders logged conversations and reports, per conversation, what can be read back from the result.

    Every row is one message; rows that share a turn stay messages of their own.
    """
    own = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select("conv_id", F.row_number().over(own).alias("seq"), "role", "text",
                                  F.lit("message").alias("kind"))
    done = rendered(final_turns(events.withColumn("turn", F.col("seq"))))

    def loss(d: Column) -> Column:
        return F.array_join(F.transform(d["learned"], lambda r: unescaped(
            F.substring(d["formatted"], r["start"] + 1, r["end"] - r["start"]))), "")

    turns = done.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        read_back(F.col("formatted")).alias("turns"), let(F.struct("formatted", "learned"), loss).alias("loss"))
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(everything, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")
