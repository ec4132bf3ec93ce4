"""Rebuild conversations from their event logs and render them as training text.

A log row is one event of one message::

    conv_id, seq, message, role, kind, text

``message`` numbers the messages of a conversation and ``seq`` orders its
events.  ``delta`` appends streamed text, ``edit`` replaces the text of its
message, and ``regenerate`` starts its message anew and discards all later
messages.  The fold needs no loop: an event survives unless a later event
overrides it, which one running minimum per conversation decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """Lengthen each ``<``, backslashes, ``|`` by one backslash, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    """Undo :func:`escape_text` exactly."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """Escape a role so that it also fits on the one header line of its turn."""
    return escape_text(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_text(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, message, role, text`` of an event log.

    Null text and roles count as empty, and unknown kinds append like
    ``delta``.  A message whose events were all discarded is gone.  Events
    that share a ``seq`` are ordered by their other columns, so reruns agree.
    All steps are keyed by ``conv_id`` and share one shuffle.
    """
    log = events.select(
        "conv_id", "seq", "message", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    newest_first = [F.desc("seq"), F.desc("message"), F.desc("kind"), F.desc("text"), F.desc("role")]
    before = Window.unboundedPreceding, -1
    in_conversation = Window.partitionBy("conv_id").orderBy(*newest_first).rowsBetween(*before)
    in_message = Window.partitionBy("conv_id", "message").orderBy(*newest_first).rowsBetween(*before)
    restarted = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(in_conversation)
    edited = F.max(F.col("kind") == "edit").over(in_message)
    kept = (log.repartition("conv_id")
            .withColumn("_restarted", restarted).withColumn("_edited", edited)
            .where((F.col("_restarted").isNull() | (F.col("_restarted") > F.col("message")))
                   & ~F.coalesce("_edited", F.lit(False))))
    piece = F.struct("seq", "kind", "text", "role")
    return (kept.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(piece)).alias("p"))
            .select("conv_id", "message", F.element_at("p.role", -1).alias("role"),
                    F.array_join("p.text", "").alias("text")))


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments``.

    ``segments`` is an array of ``(text, loss)``; joined, the texts are the
    training string, and ``loss`` marks the assistant's words.  A conversation
    is one training example, so its text is gathered in one row.
    """
    turn = F.struct("message", "role", "text")
    gathered = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(TURN_START), escape_role(t["role"]), F.lit("\n")), F.lit(False)),
            part(escape_text(t["text"]), t["role"] == "assistant"),
            part(F.lit(TURN_END + "\n"), F.lit(False)))

    return gathered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The training string of a rendered conversation."""
    return F.array_join(F.col(segments)["text"], "")


def parse_turns(formatted: Column) -> Column:
    """Read an array of ``(role, text)`` back from a training string."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 2**30)

    def turn(piece: Column) -> Column:
        body = F.regexp_replace(piece, r"<\|im_end\|>\n\z", "")
        line = F.instr(body, "\n")
        return F.struct(unescape_role(F.substring(body, F.lit(1), line - 1)).alias("role"),
                        unescape_text(F.substring(body, line + 1, F.length(body))).alias("text"))

    return F.transform(pieces, turn)


def loss_text(segments: str = "segments") -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_text(s["text"])), "")


def conversation_digest(rendered: DataFrame) -> DataFrame:
    """Turn counts and digests of each conversation, read back from its rendered form."""
    return (rendered.select("conv_id", formatted_text().alias("formatted"), loss_text().alias("loss"))
            .select("conv_id", parse_turns(F.col("formatted")).alias("turns"), "loss",
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
