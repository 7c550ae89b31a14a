"""Formatting conversations from trees of replies.

Every message may have several replies.  A path from a first message to one without replies is a
conversation.  Paths are found by joining messages with their ancestors, in steps that double in
length; each path's messages are then written with turn marks, and the places that the
assistant wrote are kept as a loss mask.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.outputs import checkpoint

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into each ``<|`` (one more where there are some), so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as messages, each a reply to the turn before it.
    Rows with the same turn follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    name = F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), F.col("place").cast("string"))
    before = F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), (F.col("place") - 1).cast("string"))
    return conversations.select("conv_id", "role", "text", place.alias("place")).select(
        "conv_id", name.alias("message_id"), F.when(F.col("place") > 1, before).alias("reply_to"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, all_paths: bool = False) -> DataFrame:
    """(conv_id, leaf, distance, message_id): the messages of each conversation's best path, by
    distance from its last message, or of all paths.

    ``messages`` has conv_id, message_id (unique), reply_to and score.  A path's score is the sum of
    its messages'; a null counts as 0, and of equal paths the one with the smaller last id is best.
    A reply to an unknown message starts a path.  Messages that answer each other in a circle,
    and replies to them, have no first message and are on no path.
    """
    known = messages.select("message_id", "reply_to")
    up = checkpoint(known.join(known.select(F.col("message_id").alias("above")), F.col("reply_to") == F.col("above")).select(F.col("message_id").alias("below"), "above"))
    leaves = messages.join(up.select(F.col("above").alias("answered")).distinct(), F.col("message_id") == F.col("answered"), "left_anti")
    paths = leaves.select(F.col("message_id").alias("leaf"), F.lit(0).cast("long").alias("distance"), "message_id")
    count, step, endless = messages.count(), 1, None
    while step <= 2 * count:
        longer = checkpoint(paths.join(up, F.col("message_id") == F.col("below")).select("leaf", (F.col("distance") + step).alias("distance"), F.col("above").alias("message_id")))
        if longer.isEmpty():
            break
        if step > count:  # no path has more messages than there are
            endless = longer.select(F.col("leaf").alias("endless")).distinct()
            break
        paths = checkpoint(paths.union(longer))
        up = checkpoint(up.join(up.toDF("middle", "top"), F.col("above") == F.col("middle")).select("below", F.col("top").alias("above")))
        step *= 2
    if endless is not None:
        paths = paths.join(endless, F.col("leaf") == F.col("endless"), "left_anti")
    scored = paths.join(messages.select("message_id", "conv_id", "score"), "message_id")
    if all_paths:
        return scored.select("conv_id", "leaf", "distance", "message_id")
    totals = scored.groupBy("conv_id", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("total"))
    best = totals.groupBy("conv_id").agg(F.min(F.struct(-F.col("total"), F.col("leaf").alias("leaf")))["leaf"].alias("best"))
    return scored.join(best.select("best"), F.col("leaf") == F.col("best")).select("conv_id", "leaf", "distance", "message_id")


def format_conversations(messages: DataFrame, all_paths: bool = False) -> DataFrame:
    """(conv_id, formatted, loss_spans): the best path of each conversation, or all paths, as text.

    Each turn is written as a turn mark, its role, a line end, its text, an end mark and a line end.
    Control strings in roles and texts are escaped; ``read_turns`` restores them.  ``loss_spans``
    holds the first character and the length of each assistant text.  Null texts and roles are empty.
    """
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    written = messages.select("message_id", escape(role).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"), (F.col("role") == TRAINED_ROLE).alias("trained"))
    paths = best_paths(messages, all_paths).join(written, "message_id")
    turn = F.struct((-F.col("distance")).alias("place"), "role", "text", "trained")
    turns = paths.groupBy("conv_id", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["end"] + len(TURN_START) + F.length(turn["role"]) + 1
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        spans = F.when(turn["trained"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + F.length(turn["text"]) + len(TURN_END) + 1).alias("end"), spans.alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END + "\n"))), "")
    return turns.select("conv_id", text.alias("formatted"), F.aggregate("turns", begin, step)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    pattern = F.lit(r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n")
    role = lambda r: F.regexp_replace(F.regexp_replace(unescape(r), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    pairs = F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)), F.regexp_extract_all(formatted, pattern, F.lit(2)),
                       lambda r, t: F.struct(role(r).alias("role"), unescape(t).alias("text")))
    return pairs


def read_trained(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
