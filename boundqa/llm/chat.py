"""Reply trees to training conversations: the best root-to-leaf path of each, in a chat template.

Ancestors are found by self-joins whose reach doubles each time, so a tree
takes as many joins as the logarithm of its depth.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boundqa.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates give a meaning to; inside texts they are escaped.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_BROKEN = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL)
_MENDED = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL)


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, _BROKEN, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _MENDED, "")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    parts = F.transform(F.split(role, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(parts, "\\"))


def linear_replies(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) rows as reply trees without branches: each turn answers the one before.

    Turns with equal numbers follow each other by role and text.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(by_turn).cast("long").alias("message"))
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return numbered.withColumn("parent", parent).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, branch, depth, message) of the ``branches`` best root-to-leaf paths of every tree.

    A path's score is the mean of its messages' scores; of equal ones the
    longer, then the one with the smaller last message comes first.
    """
    known = messages.select("conv_id", F.col("message").alias("parent"))
    reach = stored(messages.select("conv_id", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
                   .join(known.withColumn("up", F.col("parent")), ["conv_id", "parent"], "left")
                   .select("conv_id", "message", "up", "score", F.lit(1).alias("length")), "replies")
    answered = reach.select("conv_id", F.col("up").alias("message")).where("message is not null").distinct()
    leaves = reach.join(answered, ["conv_id", "message"], "left_anti").select("conv_id", "message")
    # Only messages that have not reached their root yet are joined again.
    ended, waiting, jumps, before = reach.where("up is null"), reach.where("up is not null"), [], None
    while (still := waiting.count()) and still != before:
        before = still
        jumps.append(waiting.select("conv_id", "message", "up"))
        above = ended.union(waiting).select("conv_id", F.col("message").alias("up"), F.col("up").alias("next"),
                                            F.col("score").alias("more"), F.col("length").alias("longer"))
        reach = stored(waiting.join(above, ["conv_id", "up"]).select(
            "conv_id", "message", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("length") + F.col("longer")).alias("length")), "replies")
        ended, waiting = ended.union(reach.where("up is null")), reach.where("up is not null")
    ranked = Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("length")), F.desc("length"), "message")
    path = stored(ended.join(leaves, ["conv_id", "message"])
                  .withColumn("branch", F.row_number().over(ranked)).where(F.col("branch") <= branches)
                  .select("conv_id", "branch", "message"), "paths")
    # Far jumps first: few paths are long enough for them, so few rows are there to join until the last ones.
    for jump in reversed(jumps):
        path = path.union(stored(path.join(jump, ["conv_id", "message"]).select("conv_id", "branch", "up"), "paths"))
    return path.join(ended.select("conv_id", "message", F.col("length").alias("depth")), ["conv_id", "message"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One training text for each chosen path: (conv_id, branch, formatted, loss_spans).

    ``messages`` are (conv_id, message, parent, role, text, score); message is
    unique in its conversation.  A message whose parent is null or missing
    starts a tree; messages that answer each other in a circle belong to no
    path.  Null roles and texts count as empty.  loss_spans are the (start,
    length) of the assistant's texts in characters of ``formatted``.
    """
    said = messages.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = best_paths(messages, branches).join(said, ["conv_id", "message"]).select(
        "conv_id", "branch", F.struct("depth", (F.col("role") == "assistant").alias("learn"),
                                      F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
                                      escape(F.col("text")).alias("body")).alias("turn"))
    whole = turns.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    tail = END + "\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def advance(state, turn):
        body = state["at"] + F.length(turn["head"])
        span = F.struct(body.alias("start"), F.length(turn["body"]).alias("length"))
        return F.struct((body + F.length(turn["body"]) + len(tail)).alias("at"),
                        F.when(turn["learn"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return whole.select(
        "conv_id", "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("turns", start, advance)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds, with escapes undone."""
    pieces = F.split(formatted, re.escape(END) + "\n")
    body = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.substr(p, F.lit(len(START) + 1)))
    return F.transform(body, lambda p: F.struct(
        _unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, with escapes undone."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds when it is read back: counts and SHA-256 digests."""
    turns, loss = read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss_spans"))
    return (formatted.withColumn("turns", turns).withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars")))
