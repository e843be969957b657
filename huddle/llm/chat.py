"""Chat conversations rebuilt from event logs and rendered for training.

A log holds events of kind `message` (a whole message), `delta` (more text for it), `edit` (new text in its
place) and `regenerate` (start over; deltas follow). The fold keeps what counts last. Rendering marks turns
with control strings; the same strings inside texts are escaped, so parsing gives the very turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Strings that a tokenizer may read as control tokens: a backslash after their first character hides them.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
# Matches the empty place after the first character of a control string.
_AFTER_FIRST = "|".join(rf"(?<=\Q{c[0]}\E)(?=\Q{c[1:]}\E)" for c in CONTROLS)


def escape(text: Column) -> Column:
    """Double every backslash, then put one into every control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _AFTER_FIRST, r"\\")


def unescape(text: Column) -> Column:
    """Undo `escape`: a backslash gives way to the character behind it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from events: conv_id, message, role, text.

    `events` has conv_id, message (its place in the conversation), seq, kind, role and text. Texts from the
    last message, edit or regenerate event on are joined in order of seq; the role is the first one given.
    Events are sorted by (seq, kind, text), so ties and repeated rows fold the same way every time. Null
    texts count as empty; an event of unknown kind counts as a delta.
    """
    each = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role"))).alias("log")
    )
    restarts = F.transform("log", lambda e, i: F.when(e["kind"].isin("message", "edit", "regenerate"), i))
    kept = F.filter("log", lambda e, i: i >= F.coalesce(F.col("last"), F.lit(0)))
    return each.withColumn("last", F.array_max(restarts)).select(
        "conv_id", "message",
        F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"].alias("role"),
        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"),
    )


def segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def turn_segments(turn: Column) -> Column:
    """Control string and role, text, control string. In a role a line break is escaped too: the first plain one ends it."""
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\\n"))
    return F.array(
        segment(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
        segment(escape(turn["text"]), turn["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and segments, its formatted text in parts.

    Only parts with `loss` true are trained on: the assistant's texts. Messages are in order of `message`,
    ties by role and text, nulls first; a null role is written as an empty one. A conversation is one value in
    the output, so it has to fit into an executor's memory; there is no other limit.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", turn_segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """What lies under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text."""

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"(?s)^[^\\\n]*+(?:\\.[^\\\n]*+)*+", 0)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - (1 + len(END)))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, rf"\Q{START}\E"), lambda part: part != ""), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe them as read back from the output.

    Every row is one whole message, a repeated one too; rows of the same turn follow by role. Returns conv_id, n_turns, turns_sha256 (role, line break, text, line
    break per turn), loss_chars, loss_sha256 and formatted_chars.
    """
    place = F.struct("turn", "role", F.xxhash64("text"), F.monotonically_increasing_id())
    events = conversations.select("conv_id", place.alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    output = render(fold_events(events)).select("conv_id", "segments", formatted_text().alias("formatted"))
    read = output.select("conv_id", parse(F.col("formatted")).alias("turns"), loss_text().alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
