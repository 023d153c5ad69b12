"""Chat logs to training text: rebuild final messages from events, then render them.

A log row says what happened to one message: ``delta`` appends streamed text, ``edit``
puts new text in place of the old, ``regenerate`` discards what was there so that the
deltas after it start afresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that mark turns in rendered text.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]"]
_CONTROL = r"</?s>|\[/?INST\]"
#: A run of backslashes is tried from its beginning only, so that long runs take no longer.
_RUN = r"(?<!\\)"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one backslash before every control string (and the backslashes before it)."""
    return F.regexp_replace(text, rf"{_RUN}(\\*(?:{_CONTROL}))", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_RUN}\\(\\*(?:{_CONTROL}))", "$1")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log ``conv_id, message, seq, kind, role, text`` into one row per message.

    Within a message, events count in order of ``seq``; ties fall back on kind and
    text.  A null text is empty, an unknown or null kind counts as ``delta``, and the
    role is the last one given.  Returns ``conv_id, message, role, text``.
    """
    fresh = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    row = F.struct("seq", fresh.alias("fresh"), F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(row)).alias("log"))
    flags = F.reverse(F.transform("log", lambda e: e["fresh"]))
    since = F.array_position(flags, F.lit(True)).cast("int")
    live = F.when(since > 0, F.slice("log", F.size("log") - since + 1, since)).otherwise(F.col("log"))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    return folded.select(
        "conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation, its turns in order of ``message``.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the code-point ranges
    ``start, end`` of ``formatted`` that a model should learn: the assistant's texts.
    Control strings inside texts and roles are escaped, so :func:`read_turns` gives the
    messages back exactly.  A conversation becomes one row whatever its length.
    """
    learned = F.col("role") == LEARNED_ROLE
    opening = F.concat(F.when(learned, F.lit("<s> ")).otherwise(F.lit("[INST] ")), _escape_role(F.col("role")), F.lit("\n"))
    closing = F.when(learned, F.lit(" </s>\n")).otherwise(F.lit(" [/INST]\n"))
    turn = messages.select("conv_id", "message", learned.alias("learned"), opening.alias("opening"), escape(F.col("text")).alias("body"), closing.alias("closing"))
    turn = turn.select(
        "conv_id", F.struct(
            "message", F.concat("opening", "body", "closing").alias("turn"), "learned",
            F.char_length("opening").alias("head"), F.char_length("body").alias("length"),
            F.char_length("closing").alias("tail")).alias("t"))
    whole = turn.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(s: Column, t: Column) -> Column:
        begin = s["at"] + t["head"]
        span = F.struct(begin.alias("start"), (begin + t["length"]).alias("end"))
        return F.struct(
            (begin + t["length"] + t["tail"]).alias("at"),
            F.when(t["learned"], F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    return whole.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.reduce("turns", start, add, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role, text``."""
    turn = F.lit(r"(?s)(?:<s>|\[INST\]) ([^\n]*)\n(.*?) (?:</s>|\[/INST\])\n")
    return F.arrays_zip(
        F.transform(F.regexp_extract_all(formatted, turn, F.lit(1)), _unescape_role).alias("role"),
        F.transform(F.regexp_extract_all(formatted, turn, F.lit(2)), unescape).alias("text"))


def learned_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped, nothing in between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Render a chat log and describe what reads back from the rendered text.

    One row per conversation: turn count, digests of all turns and of the learned text,
    and sizes in code points.  An empty log gives an empty result.
    """
    done = render(final_messages(events)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
