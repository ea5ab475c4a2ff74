"""Finding benchmark passages inside training documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..context import materialize
from .texts import ALPHANUMERIC_WORDS, id_and_text, text_slices, words_of

BLOCK_BYTES = 16 << 20
SPANS = "array<struct<start: long, stop: long>>"


class BenchmarkWindows:
    """All windows of some benchmark items over the vocabulary of these items.

    A window only occurs where all its words do, so a single word of it, its prefix in order of
    rarity, finds every place that can hold it.
    """

    def __init__(self, items: list[Row], size: int):
        texts = pa.array([item.text for item in items], pa.string())
        codes, self.vocabulary, bounds = words_of(texts, ALPHANUMERIC_WORDS)
        self.items = np.array([item.item for item in items], object)
        found = [
            (item, start, min(size, stop - first))
            for item, (first, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
            for start in range(first, max(first + 1, stop - size + 1))
            if stop > first
        ]
        self.item, starts, self.lengths = np.array(found, np.int64).reshape(-1, 3).T
        padded = np.concatenate([codes, np.zeros(size, codes.dtype)])
        self.words = padded[starts[:, None] + np.arange(size)]

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Index each window under its rarest word, given how often documents hold each word."""
        inside = np.arange(self.words.shape[1]) < self.lengths[:, None]
        self.at = np.where(inside, counts[self.words], np.iinfo(np.int64).max).argmin(1)
        prefix = self.words[np.arange(len(self.words)), self.at]
        self.order = np.argsort(prefix, kind="stable")
        self.first = np.searchsorted(prefix[self.order], np.arange(len(self.vocabulary) + 1))

    def positions(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in texts given as vocabulary codes (-1: other): start, window."""
        per_word = np.append(np.diff(self.first), 0)  # the last one is for code -1
        where = np.flatnonzero(per_word[words])
        times = per_word[words[where]]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        window = self.order[np.repeat(self.first[words[where]], times) + nth]
        place = np.repeat(where, times)
        text = np.searchsorted(bounds, place, "right") - 1
        start = place - self.at[window]
        fits = (start >= bounds[text]) & (start + self.lengths[window] <= bounds[text + 1])
        start, window = start[fits], window[fits]
        for k in range(self.words.shape[1]):
            over = k >= self.lengths[window]
            same = over | (words[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
            start, window = start[same], window[same]
        return start, window


def _vocabulary_codes(texts: pa.StringArray, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct, bounds = words_of(texts, ALPHANUMERIC_WORDS)
    known = pc.fill_null(pc.index_in(distinct, value_set=vocabulary), -1).to_numpy()
    return known[codes], bounds


def _word_counts(docs: DataFrame, vocabulary) -> np.ndarray:
    """How often all documents together hold each word of a vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.value) + 1, np.int64)
        for batch in text_slices(batches):
            words, _ = _vocabulary_codes(batch["text"], vocabulary.value)
            total += np.bincount(words + 1, minlength=len(total))
        used = np.flatnonzero(total[1:])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[1:][used])], ["word", "n"])

    rows = docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(vocabulary.value), np.int64)
    for row in rows:
        counts[row.word] = row.n
    return counts


def _mark(docs: DataFrame, windows) -> DataFrame:
    """Add the occurrences of some windows to the ``spans`` and ``items`` of all documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: BenchmarkWindows = windows.value
        for batch in text_slices(batches):
            words, bounds = _vocabulary_codes(batch["text"], index.vocabulary)
            start, window = index.positions(words, bounds)
            stop = start + index.lengths[window]
            text = np.searchsorted(bounds, start, "right") - 1
            spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
            for i in np.unique(text).tolist():
                own = text == i
                spans[i] = _merged(
                    [(s["start"], s["stop"]) for s in spans[i]]
                    + list(zip((start[own] - bounds[i]).tolist(), (stop[own] - bounds[i]).tolist(), strict=True))
                )
                items[i] = sorted({*items[i], *index.items[index.item[window[own]]]})
            columns = {name: batch[name] for name in batch.schema.names} | {
                "n_words": pa.array(np.diff(bounds)),
                "spans": pa.array(spans, batch["spans"].type),
                "items": pa.array(items, batch["items"].type),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, docs.schema)


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(stop, merged[-1]["stop"])
        else:
            merged.append({"start": start, "stop": stop})
    return merged


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    with_row: bool = False,
) -> DataFrame:
    """Find every window of ``size`` words that a document shares with a benchmark item.

    Words are runs of ASCII letters, digits and all characters beyond ASCII, compared without
    ASCII case. An item with fewer words is one window. Windows are looked up by their rarest
    word, counted over all documents, and confirmed word by word.

    The benchmark is taken in blocks of about ``BLOCK_BYTES``, so the index that tasks hold has
    a bounded size. One block covers common benchmarks; each further one passes over the
    documents again.

    Returns one row per input row, in no order: ``doc_id``, ``n_words``, ``spans`` (the word
    ranges that windows cover, merged) and ``items`` (the ids of the items found, as sorted
    strings). ``with_row`` adds ``row``, the input row itself. Null texts have no words. Items without an id
    are ignored.
    """
    marked = id_and_text(docs, id_col, text_col, with_row).select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text")
    ).where("item is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    context = docs.sparkSession.sparkContext
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        windows = BenchmarkWindows(part.collect(), size)
        windows.order_by_rarity(_word_counts(marked.select("text"), context.broadcast(windows.vocabulary)))
        marked = _mark(marked if block == 0 else materialize(marked), context.broadcast(windows))
    return marked.drop("text")
