"""Vectorised access to the texts of Arrow record batches, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
SMALL_SLICE_BYTES = 1 << 20  # for steps that need many times the memory of their texts
SLOTS_PER_ID, MOST_SLOTS = 16, 1 << 28


def id_and_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_row: bool = False
) -> DataFrame:
    """Only the id and the text (null: empty), under fixed names.

    Operators start from this projection, so further columns of ``docs`` are never read and
    cannot clash with the names that an operator adds. ``with_row`` adds all columns as one
    struct called ``row``, for operators that hand their input rows on.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if with_row else []),
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``limit`` bytes of text each.

    This bounds the memory of vectorised steps by the longest single text, whatever number of
    rows Spark puts into a batch. Memory that Arrow only keeps in reserve goes back to the system
    after each batch, so workers that wait for their next task stay small.
    """
    for batch in batches:
        total = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(total // limit)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            if start < stop:
                yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def with_text_of_row(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Add the ``text`` (null: empty) that the struct ``row`` holds, so it need not be sent twice."""
    for batch in batches:
        yield batch.append_column("text", pc.fill_null(batch["row"].field(text_col), ""))


class IdFilter:
    """Finds the rows of some ids while their table is scanned, without a shuffle of its texts.

    Each id marks one of many slots, whose bits all tasks hold. No row of the ids is lost; about one
    in ``SLOTS_PER_ID`` of the others passes too, and more where the ids are so many that
    ``MOST_SLOTS``, which bounds the memory, leaves fewer slots to each.
    """

    def __init__(self, ids: DataFrame):
        wanted = SLOTS_PER_ID * max(ids.count(), 64)
        self.slots = min(MOST_SLOTS, 1 << wanted.bit_length())
        marks = ids.select(self.slot().alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
        found = marks.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
        bits = np.zeros(self.slots // 64, np.int64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.bits = ids.sparkSession.sparkContext.broadcast(bits)

    def slot(self) -> Column:
        """The slot of each ``doc_id``."""
        return F.pmod(F.xxhash64("doc_id"), F.lit(self.slots))

    def apply(self, docs: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str):
        """``docs.mapInArrow(run, schema)`` on the rows that pass."""
        bits = self.bits

        def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = batch["_slot"].to_numpy()
                yield batch.filter(pa.array(bits.value[slot >> 6] >> (slot & 63) & 1 == 1)).drop_columns(["_slot"])

        return docs.withColumn("_slot", self.slot()).mapInArrow(lambda batches: run(passing(batches)), schema)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of the rows whose id is among ``ids``, each as often as it occurs."""
    found = IdFilter(ids).apply(docs.select("doc_id", "text"), iter, "doc_id long, text string")
    return found.join(ids.select("doc_id"), "doc_id", "left_semi")


def byte_values(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each text starts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data = texts.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_map(separators: bytes, keep_case: bool = False) -> np.ndarray:
    """A lookup table over bytes that turns ``separators`` into spaces and lower-cases A-Z,
    unless ``keep_case`` is set."""
    values = bytes(range(256))
    table = np.frombuffer(values if keep_case else values.lower(), np.uint8).copy()
    table[np.frombuffer(separators, np.uint8)] = ord(" ")
    return table


WHITESPACE_WORDS = byte_map(b"\t\n\v\f\r ")
CASED_WORDS = byte_map(b"\t\n\v\f\r ", keep_case=True)
ALPHANUMERIC_WORDS = byte_map(
    bytes(b for b in range(128) if not chr(b).isalnum())
)


def words_of(
    texts: pa.StringArray, table: np.ndarray
) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    """Split texts into words after mapping their bytes through ``table``.

    Returns the words of all texts in a row as codes, the distinct words that the codes stand
    for, and the bounds of each text in the row of codes.
    """
    values, offsets = byte_values(texts)
    mapped = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(table[values])
    )
    pieces = pc.split_pattern(mapped, " ")
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    ends = np.cumsum(pc.list_value_length(pieces).to_numpy())
    bounds = np.concatenate([[0], np.concatenate([[0], np.cumsum(real)])[ends]])
    return codes[real], coded.dictionary, bounds
