"""Removal of passages that repeat across or within documents, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import materialize, scratch_path

KEY = ["hash_a", "hash_b"]
WHITESPACE = " \t\n\x0b\f\r"
# Where a line with visible text starts. Blank lines belong to the line before them.
LINE_START = r"(?<=\n)(?=[^\S\n]*+\S)"
# Where a sentence ends, with the spaces after it. Words of one or two letters before the stop are
# taken for abbreviations. The pattern starts with the stop itself, so that most characters are
# passed over at once.
SENTENCE_END = (
    r"[.!?。！？](?:(?<=[。！？])|(?<=[\p{L}\p{N}]{3}[.!?])[\"'”’)\]]{0,2}\s{1,2})(?=[^\s」』”’）])"
)
# Marks where sentences part. Inside a line, a visible character never follows a line break.
MARK = "\n#"
# More than 50 words. Chinese and Japanese characters count as words, as no spaces part them.
LONG = r"\A(?>\s*+(?>[!-〿가-힣]++|\S)){51}"


def _is_long(text: Column) -> Column:
    return (F.octet_length(text) > 100) & text.rlike(LONG)


def _lines(text: Column) -> Column:
    """The lines of a text, each as an array: its sentences if it is long, else the whole line."""
    body = F.concat(F.regexp_replace(text, r"\A\s*\n", ""), F.lit("\n"))
    return F.transform(
        F.split(body, LINE_START),
        lambda line: F.when(
            _is_long(line), F.split(F.regexp_replace(line, SENTENCE_END, f"$0{MARK}"), MARK)
        ).otherwise(F.array(line)),
    )


def _passages(rows: DataFrame, window: int) -> DataFrame:
    """The hash, position and size of each run of pieces that counts as a passage.

    These are ``window`` pieces in a row, and fewer if they are long or the whole text.
    """
    keys = F.transform(F.flatten(_lines(F.col("text"))), lambda piece: F.rtrim(piece, F.lit(WHITESPACE)))
    runs = F.arrays_zip(*[F.slice("keys", k + 1, F.size("keys")).alias(f"k{k}") for k in range(window)])

    def passage(size: int) -> Column:
        own = [F.col(f"run.k{k}") for k in range(size)]
        counts = own[-1].isNotNull()
        if size < window:
            counts &= (F.col("n") == size) | _is_long(F.concat_ws(" ", *own))
        hashes = F.xxhash64(*own).alias("hash_a"), F.xxhash64(F.lit(size), *own).alias("hash_b")
        return F.when(counts, F.struct(F.lit(size).alias("size"), *hashes))

    found = [f"size{size}" for size in range(1, window + 1)]
    return (
        rows.where(F.col("text").rlike(r"\S"))
        .select("doc_id", "copy", keys.alias("keys"))
        .select("doc_id", "copy", "keys", F.size("keys").alias("n"))
        .select("doc_id", "copy", "n", F.posexplode(runs).alias("pos", "run"))
        .select("doc_id", "copy", "pos", *[passage(k + 1).alias(name) for k, name in enumerate(found)])
        .select("doc_id", "copy", "pos", F.inline(F.array_compact(F.array(*found))))
    )


def _gap(first: Column, last: Column) -> Column:
    """What stays in place of the removed pieces from ``first`` to ``last``.

    A line that goes as a whole takes its line break along. Other line breaks between kept
    pieces stay, and so do blank lines next to them.
    """
    line = lambda at: F.get("line_of", at)
    begins_inside = (first > 0) & (line(first - 1) == line(first))
    ends_inside = F.coalesce(line(last + 1) == line(last), F.lit(False))
    piece = F.get("pieces", last)
    end = F.substr(piece, F.length(F.rtrim(piece, F.lit(WHITESPACE))) + 1)
    breaks = F.regexp_replace(end, r"\A[^\n]+", "")
    return (
        F.when(ends_inside, F.when(begins_inside & (line(first) != line(last)), "\n").otherwise(""))
        .when(begins_inside, breaks)
        .otherwise(F.substr(breaks, F.lit(2)))
    )


def _remaining(text: Column) -> Column:
    """The text without the runs of pieces that start at ``firsts`` and end at ``lasts``."""

    def stretch(end: Column, i: Column) -> Column:
        begin = F.when(i == 0, 0).otherwise(F.get("lasts", i - 1) + 1)
        before = F.when(i == 0, "").otherwise(_gap(F.get("firsts", i - 1), F.get("lasts", i - 1)))
        return F.concat(before, F.array_join(F.slice("pieces", begin + 1, end - begin), ""))

    kept = F.transform(F.concat("firsts", F.array(F.size("pieces"))), stretch)
    return F.concat(F.regexp_extract(text, r"\A\s*\n", 0), F.array_join(kept, ""))


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every later occurrence of a passage that occurred before.

    A passage is a run of ``window`` lines, or of fewer that hold more than 50 words or are the
    whole text. The sentences of a line of more than 50 words count as lines of their own, so
    passages inside long paragraphs are found too. Blank lines and whitespace at line ends do
    not count, and blank lines go only between removed lines.

    Passages overlap, so a longer repeated one goes as a whole, and the first occurrence of
    each, by document id and position, is what later ones are measured against. A removed
    line therefore always has an earlier copy that stays. Passages are hashed once, into a table in
    the work folder. Only repeated ones are joined back, and their first occurrence is found
    beforehand by an aggregate that combines inside each task, so Spark can split the join where
    one passage fills a large part of it.

    Returns the columns of ``docs`` with the shortened text, and ``removed_lines``, the number of
    lines that went as a whole or in part. Null texts stay as they are. Rows with equal id and
    text are one document and lose the same lines. A column of ``docs`` that is itself called
    ``removed_lines`` is replaced.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_col).alias("copy"),
        F.col(text_col).alias("text"),
    )
    hashed = scratch_path(docs.sparkSession, "passages")
    _passages(rows, window).write.parquet(hashed)
    passages = docs.sparkSession.read.parquet(hashed)
    place = F.struct("doc_id", "copy", "pos")
    repeated = passages.groupBy(*KEY).agg(F.min(place).alias("first"), F.count("*").alias("n"))
    repeated = materialize(repeated.where("n > 1").drop("n"))
    later = passages.join(repeated, KEY).where(~place.eqNullSafe(F.col("first")))
    covered = later.groupBy("doc_id", "copy").agg(
        F.collect_set(F.sequence("pos", F.col("pos") + F.col("size") - 1)).alias("runs")
    )
    removed = covered.select("doc_id", "copy", F.array_sort(F.array_distinct(F.flatten("runs"))).alias("removed"))

    same = rows["doc_id"].eqNullSafe(removed["doc_id"]) & (rows["copy"] == removed["copy"])
    text, hit = F.col(f"row.`{text_col}`"), F.col("removed").isNotNull()
    rest = F.when(hit, _remaining(text))
    shortened = F.when(hit, F.left("rest", F.length("rest") - 1)).otherwise(text)
    # A generator hands its result on. As a plain column, Spark would copy it to each place of use.
    once = F.inline(F.array(F.struct(rest.alias("rest"))))
    columns = [(shortened if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in names]
    lost = F.size(F.array_distinct(F.transform("removed", lambda p: F.get("line_of", p))))
    return (
        rows.drop("text")
        .join(removed, same, "left")
        .select("row", "removed", F.when(hit, _lines(text)).alias("lines"))
        .select(
            "row",
            "removed",
            F.flatten("lines").alias("pieces"),
            F.flatten(F.transform("lines", lambda line, i: F.array_repeat(i, F.size(line)))).alias("line_of"),
            F.array_except("removed", F.transform("removed", lambda p: p + 1)).alias("firsts"),
            F.array_except("removed", F.transform("removed", lambda p: p - 1)).alias("lasts"),
        )
        .select("row", "removed", F.when(hit, lost).otherwise(0).alias("removed_lines"), once)
        .select(*columns, "removed_lines")
    )
