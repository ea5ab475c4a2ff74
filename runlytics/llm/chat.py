"""Chat transcripts as training text with a loss mask, built from Spark expressions only.

A conversation is written as ``<role>text</>`` blocks. Adjacent turns of one role are merged into
one block, in which ``<>`` stands between their texts. ``<``, ``>`` and ``&`` inside roles and texts are
escaped, so no text can imitate a marker and every transcript can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]
SLASH = "&sol;"
BETWEEN, END = "<>", "</>"


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def escape_role(role: Column) -> Column:
    """Escape a role, its slashes too, so that no role looks like the end of a block."""
    return F.replace(escape(role), F.lit("/"), F.lit(SLASH))


def merge_turns(turns: Column) -> Column:
    """Merge adjacent turns of one role into an array of (``role``, ``texts``).

    Each run of turns is cut out once, so that the work grows with the number of turns.
    """
    places = F.sequence(F.lit(0), F.size(turns) - 1)
    starts = F.filter(places, lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
    stops = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(turns)))

    def run(ends: Column) -> Column:
        members = F.slice(turns, ends["start"] + 1, ends["stop"] - ends["start"])
        texts = F.transform(members, lambda turn: turn["text"])
        return F.struct(F.get(turns, ends["start"])["role"].alias("role"), texts.alias("texts"))

    return F.transform(F.arrays_zip(starts.alias("start"), stops.alias("stop")), run)


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Write each conversation as one text.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number,
    then role and text where numbers are equal or null; repeated rows stay repeated turns. Null
    roles and texts count as empty. Rows without a ``conv_id`` form one conversation.

    Returns ``conv_id`` and ``segments``, an array of (``text``, ``loss``): joined, the texts
    are the transcript, and ``loss`` marks the texts of ``trained_role``, without markers.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    runs = chats.select("conv_id", merge_turns(F.col("turns")).alias("runs"))

    def marker(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def segments(run: Column) -> Column:
        def piece(text: Column, i: Column) -> Column:
            start = F.concat(F.lit("<"), escape_role(run["role"]), F.lit(">"))
            return F.array(
                marker(F.when(i == 0, start).otherwise(BETWEEN)),
                F.struct(escape(text).alias("text"), (run["role"] == trained_role).alias("loss")),
            )

        return F.concat(F.flatten(F.transform(run["texts"], piece)), F.array(marker(F.lit(END))))

    return runs.select("conv_id", F.flatten(F.transform("runs", segments)).alias("segments"))


def transcript(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def text_under_loss(segments: Column) -> Column:
    """The unescaped text that the loss mask covers."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Read a transcript back as an array of (``role``, ``text``), one for each turn."""
    blocks = F.filter(F.split(text, END), lambda block: block != "")

    def turns(block: Column) -> Column:
        start = F.substring_index(block, ">", 1)  # "<" and the role
        role = unescape(F.replace(F.substring(start, 2, F.length(start)), F.lit(SLASH), F.lit("/")))
        texts = F.split(F.substring(block, F.length(start) + 2, F.length(block)), BETWEEN)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))
