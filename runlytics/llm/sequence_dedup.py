"""Removal of repeated word sequences along the compacted paths of a de Bruijn graph.

The edges of the graph are word k-mers, thinned out to those with the lowest hash of their
surroundings, which every window of words holds at the same place wherever it occurs. An edge that
occurs before points to its source, an earlier place with the same k-mer. Consecutive edges whose
sources lie equally far back form one unbranched path. They overlap or touch, so the source holds
the same words from the path's first edge to its last, and all windows inside are copies. Only
windows at the ends of paths are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .texts import CASED_WORDS, text_slices, words_of

BUCKET_BYTES = 16 << 20
NO_ID = -(1 << 63)
BASES = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95  # odd factors of two independent hashes
PLACES = "bucket long, key long, doc long, at long, source_doc long, source_at long"
SOURCES = "doc long, at long, source_doc long, source_at long"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _run_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """One hash for each run of ``length`` words: a polynomial in ``base``, from prefix sums."""
    count = max(0, len(words) - length + 1)
    powers = np.cumprod(np.full(len(words), base, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    inverse = np.cumprod(np.full(count, pow(base, -1, 1 << 64), np.uint64))
    value = (sums[length:] - sums[:count]) * inverse
    value = (value ^ (value >> np.uint64(32))) * np.uint64(base)
    return value ^ (value >> np.uint64(29))


class _Windows:
    """All windows of ``size`` words in a batch of texts, and the edges inside them.

    Words are numbered through the whole batch. ``main`` is the edge that every occurrence of a
    window holds. The edges from ``before`` to ``after`` cover the window on both sides.
    """

    def __init__(self, batch: pa.RecordBatch, size: int):
        self.size, self.length = size, size // 2 + 1
        self.codes, self.words, self.bounds = words_of(batch["text"], CASED_WORDS)
        hashes = np.fromiter(map(xxh3_64_intdigest, self.words.to_pylist()), np.uint64, len(self.words))
        self.hashes = hashes[self.codes]
        self.docs, self.bases = batch["doc"].to_numpy(), batch["base"].to_numpy()

        sizes = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.arange(max(0, len(self.codes) - size + 1))
        self.starts = starts[starts + size <= self.bounds[self.text_of[: len(starts)] + 1]]
        runs = _run_hashes(self.hashes, self.length, BASES[0])
        width = size - self.length + 1
        lowest = self.starts
        if len(self.starts):
            lowest = self.starts + sliding_window_view(runs, width).argmin(1)[self.starts]
        long = np.flatnonzero(sizes >= size)
        chosen = np.zeros(len(self.codes) + 1, np.int64)
        for where in (lowest, self.bounds[long], self.bounds[long + 1] - self.length):
            chosen[where] = 1
        self.edges = np.flatnonzero(chosen)
        earlier = np.cumsum(chosen) - chosen
        self.main = earlier[lowest]
        self.before = (earlier + chosen)[self.starts] - 1
        self.after = earlier[self.starts + size - self.length]

    def places(self, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document and the position, unique among texts that share an id, of some words."""
        text = self.text_of[where]
        return self.docs[text], self.bases[text] + where - self.bounds[text]

    def words_at(self, lists: pa.Array, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words at positions that are listed for each text, and which of them are its own."""
        text = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        inside = at - self.bases[text]
        own = (inside >= 0) & (inside < np.diff(self.bounds)[text])
        return (inside + self.bounds[text])[own], own

    def copied(self, sources: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Windows inside a path with a source, and those that must be compared one by one."""
        listed = sources.flatten()
        at, doc, place = (listed.field(i).to_numpy() for i in range(3))
        where, own = self.words_at(sources, at)
        source_doc, source_at = np.zeros(len(self.edges), np.int64), np.full(len(self.edges), -1)
        edge = np.searchsorted(self.edges, where)
        source_doc[edge], source_at[edge] = doc[own], place[own]

        own_doc, own_at = self.places(self.edges)
        copy = (source_at >= 0) & ((source_doc != own_doc) | (source_at != own_at))
        distance = source_at - own_at
        same = copy[1:] & copy[:-1] & (np.diff(self.text_of[self.edges]) == 0)
        same &= (np.diff(source_doc) == 0) & (np.diff(distance) == 0)
        path = np.cumsum(np.concatenate([[False], ~same])[: len(copy)])
        inside = copy[self.main] & (path[self.before] == path[self.after])
        return self.starts[inside], self.starts[(source_at[self.main] >= 0) & ~inside]

    def with_sources(self, where: np.ndarray, length: int, buckets: int) -> pa.RecordBatch:
        """Runs of ``length`` words with their earliest place in this batch.

        Only that place goes to the bucket of its run, so frequent runs do not gather there.
        The others already have a source, and go anywhere.
        """
        keys, second = (_run_hashes(self.hashes, length, base)[where] for base in BASES)
        doc, at = self.places(where)
        order = np.lexsort((at, doc))
        _, first, group, count = np.unique(
            keys[order], return_index=True, return_inverse=True, return_counts=True
        )
        source = np.empty_like(order)
        source[order] = order[first[group]]
        alone = np.empty(len(order), bool)
        alone[order] = count[group] == 1
        later = (doc[source] != doc) | (at[source] != at)
        spread = (doc.view(np.uint64) + at.view(np.uint64)) * np.uint64(BASES[0]) >> np.uint64(20)
        bucket = np.where(later, spread, second) % np.uint64(buckets)
        source_at = np.where(alone, -1, at[source])
        columns = [bucket.view(np.int64), keys.view(np.int64), doc, at, doc[source], source_at]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PLACES.split(", ")])


def _earliest(rows: pa.Table) -> pa.Table:
    """The earliest place of each run that occurs more than once, for all its places."""
    key, doc, at, source_doc, source_at = (rows[c].to_numpy() for c in rows.column_names[1:])
    open_ = (source_at < 0) | ((source_doc == doc) & (source_at == at))
    order = np.flatnonzero(open_)
    order = order[np.lexsort((at[order], doc[order], key[order]))]
    fresh = np.concatenate([[True], np.diff(key[order]) != 0])[: len(order)]
    first, group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
    count = np.diff(np.append(first, len(order)))
    repeated = (count[group] > 1) | (source_at[order] >= 0)
    source = order[first[group]][repeated]
    order = order[repeated]
    source_doc, source_at = source_doc.copy(), source_at.copy()
    source_doc[order], source_at[order] = doc[source], at[source]
    chosen = np.concatenate([np.flatnonzero(~open_), order])
    return pa.table({"doc": doc[chosen], "at": at[chosen], "source_doc": source_doc[chosen], "source_at": source_at[chosen]})


def _sources(places: DataFrame) -> DataFrame:
    return places.groupBy("bucket").applyInArrow(_earliest, SOURCES)


def _edge_places(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            windows = _Windows(batch, size)
            yield windows.with_sources(windows.edges, windows.length, buckets)

    return texts.mapInArrow(run, PLACES)


def _open_places(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            windows = _Windows(batch, size)
            _, open_ = windows.copied(batch["sources"])
            yield windows.with_sources(open_, size, buckets)

    return texts.mapInArrow(run, PLACES)


def _spans(covered: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of covered words of each text, counted from the text's first word."""
    first, last = covered.copy(), covered.copy()
    inner = np.ones(len(covered) + 1, bool)
    inner[bounds] = False
    first[1:] &= ~(covered[:-1] & inner[1:-1])
    last[:-1] &= ~(covered[1:] & inner[1:-1])
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    offsets = np.searchsorted(start, bounds)
    begin = np.repeat(bounds[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays([pa.array(start - begin), pa.array(stop - begin)], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans).cast(SPANS)


def _without_copies(texts: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            windows = _Windows(batch, size)
            inside, _ = windows.copied(batch["sources"])
            single, _ = windows.words_at(batch["copies"], batch["copies"].flatten().to_numpy())
            starts, total = np.concatenate([inside, single]), len(windows.codes) + 1
            change = np.bincount(starts, minlength=total) - np.bincount(starts + size, minlength=total)
            covered = np.cumsum(change)[:-1] > 0
            kept = np.concatenate([[0], np.cumsum(~covered)])[windows.bounds]
            words = windows.words.take(pa.array(windows.codes[~covered]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"],
                    pa.array(np.diff(windows.bounds)),
                    _spans(covered, windows.bounds),
                    pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words), " "),
                ],
                ["doc", "n_words", "spans", "text"],
            )

    return texts.mapInArrow(run, "doc long, n_words long, spans array<struct<start: long, stop: long>>, text string")


def remove_repeated_sequences(
    docs: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word of a sequence of ``size`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same document. Words are
    separated by ASCII white space and compared as they are. Sequences are judged on the texts as
    given, not on what is left of them, so the first occurrence always stays whole.

    Returns one row per input row, in no order: ``doc_id``, ``n_words``, ``spans`` (the word ranges
    that were removed) and ``text`` (the words that stay, joined by one space). Null texts have no
    words. Rows with equal id and text are one document and lose the same words. Different texts
    that share an id, or have none, are documents of their own, in a fixed order; documents without
    an id come first. Further columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 32).alias("base"),
        text.alias("text"),
    )
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    edges = _sources(_edge_places(texts, size, buckets)).groupBy("doc")
    edges = edges.agg(F.collect_list(F.struct("at", "source_doc", "source_at")).alias("sources"))
    found = texts.join(edges, "doc", "left")
    found = found.withColumn("sources", F.coalesce("sources", F.array().cast(edges.schema["sources"].dataType)))

    later = _sources(_open_places(found, size, buckets)).where("doc != source_doc or at != source_at")
    copies = later.groupBy("doc").agg(F.collect_list("at").alias("copies"))
    found = found.join(copies, "doc", "left")
    found = found.withColumn("copies", F.coalesce("copies", F.array().cast("array<long>")))
    return _without_copies(found, size).select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_words", "spans", "text"
    )
