"""Rebuilding conversations from event logs and formatting them for training, with SQL functions alone.

A message's log begins with a ``start`` event. ``delta`` events add text as it streams in, an ``edit``
replaces what the message says, and a ``regenerate`` drops it so that later deltas write it anew. Messages are
folded first, each on its own, and then put in order for each conversation.

The template frames every turn by control strings. Control strings inside a text, of this template or others
in wide use, are escaped by ``~``, which is undone when a formatted conversation is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, DELTA, EDIT, REGENERATE = "start", "delta", "edit", "regenerate"
TURN, END = "<|turn|>", "<|end|>"
#: What is learned: texts of this role.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings (``<|``, ``<s>``, ``</s>``, ``<<SYS>>``, ``[INST]``, ``[/INST]``) reversibly."""
    text = F.replace(text, F.lit("~"), F.lit("~0"))
    text = F.regexp_replace(text, r"<(?=\||/?s>|<?/?SYS>)", "~1")
    return F.regexp_replace(text, r"\[(?=/?INST\])", "~2")


def unescape(text: Column) -> Column:
    for code, character in (("~3", "\n"), ("~2", "["), ("~1", "<"), ("~0", "~")):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, turns) from events (conv_id, message, seq, kind, role, text); turns are (message, role, text).

    Events count in order of ``seq`` within their message, messages by number. Null texts and roles are empty.
    An event of unknown kind adds its text like a delta. Events repeated as a whole count once.
    """
    log = F.array_sort(F.collect_set(F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    begins = F.transform("log", lambda e, i: F.when(e["kind"].isin(START, EDIT, REGENERATE), i + 1).otherwise(1))
    valid = F.slice("log", F.array_max(begins), F.size("log"))
    said = F.array_join(F.transform(valid, lambda e: F.when(e["kind"] == REGENERATE, "").otherwise(e["text"])), "")
    messages = events.groupBy("conv_id", "message").agg(log.alias("log")).select(
        "conv_id", F.struct("message", F.col("log")[0]["role"].alias("role"), said.alias("text")).alias("turn")
    )
    return messages.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): the conversation as one string and the [start, end) to learn from.

    Spans count characters from 0 and cover exactly the escaped texts of the assistant.
    """
    heads = F.transform("turns", lambda t: F.concat(F.lit(TURN), F.replace(escape(t["role"]), F.lit("\n"), F.lit("~3")), F.lit("\n")))
    parts = F.transform("turns", lambda t, i: F.struct(F.col("heads")[i].alias("head"), escape(t["text"]).alias("text"), (t["role"] == LEARNED).alias("learned")))
    tail = END + "\n"
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        end = start + F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(tail)).alias("at"), F.concat(done["spans"], F.when(part["learned"], span).otherwise(empty)).alias("spans"))

    spans = F.aggregate("parts", F.struct(F.lit(0).alias("at"), empty.alias("spans")), place)["spans"]
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "")
    return (
        conversations.withColumn("heads", heads).withColumn("parts", parts)
        .select("conv_id", whole.alias("formatted"), spans.alias("loss_spans"))
    )


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, as they were before escaping."""
    framed = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        head = F.substring_index(t, "\n", 1)
        return F.struct(
            unescape(F.substring(head, F.lit(len(TURN) + 1), F.length(head))).alias("role"),
            unescape(F.substring(t, F.length(head) + 2, F.length(t))).alias("text"),
        )

    return F.transform(framed, turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
