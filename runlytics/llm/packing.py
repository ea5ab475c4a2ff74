"""Packing documents into fixed-size training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .texts import SMALL_SLICE_BYTES, id_and_text, text_slices
from .tokens import piece_encoder

POOL_TOKENS = 4 << 20
PIECE = "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
SCHEMA = f"sequence_id long, ids binary, pieces array<{PIECE}>"
ARROW_PIECES = pa.list_(
    pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")])
)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the smallest room of at least ``need``."""
        node = need + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: everything larger lies right of its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node //= 2
                self.filled[node] = 0
        return room, window


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Assign pieces to windows of ``size``, longest first, each to the tightest open window."""
    open_windows, filled = OpenWindows(size), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, window = open_windows.take(length) or (size, len(filled))
        if window == len(filled):
            filled.append([])
        filled[window].append(piece)
        if room > length:
            open_windows.put(room - length, window)
    return filled


def pack_documents(
    docs: DataFrame,
    path: str,
    end_id: int,
    size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every text, close it with ``end_id`` and pack all ids into sequences.

    A document longer than ``size`` is first cut into full sequences; its rest and all shorter
    documents are packed by best fit, longest first, among about ``POOL_TOKENS`` ids of one
    task at a time. That bounds the memory of a task and needs no shuffle.

    Returns one row per sequence: ``sequence_id``, ``ids`` (little-endian unsigned 32-bit
    integers, at most ``size``, without padding) and ``pieces``, which say for each part of a
    document where it starts in the document and in the sequence. Null and empty texts hold the
    end id alone; repeated rows are packed once each.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = piece_encoder(path), TaskContext.get().partitionId() << 33
        pool: list[tuple[int | None, int, np.ndarray, int]] = []  # id, start, ids, doc length
        held = 0

        def sequences(windows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            pieces, ids = [], []
            for window in windows:
                offsets = np.cumsum([0] + [len(part[2]) for part in window]).tolist()
                pieces.append(
                    [
                        (doc_id, start, len(part), total, offset)
                        for (doc_id, start, part, total), offset in zip(window, offsets, strict=False)
                    ]
                )
                ids.append(b"".join(part.tobytes() for _, _, part, _ in window))
            numbers = np.arange(number, number + len(windows))
            number += len(windows)
            return pa.RecordBatch.from_arrays(
                [pa.array(numbers), pa.array(ids, pa.binary()), _pieces(pieces)],
                ["sequence_id", "ids", "pieces"],
            )

        def packed() -> pa.RecordBatch:
            lengths = np.array([len(part) for _, _, part, _ in pool], np.int64)
            return sequences([[pool[i] for i in window] for window in best_fit(lengths, size)])

        for batch in text_slices(batches, SMALL_SLICE_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            full = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                document = np.append(ids[a:b], np.uint32(end_id))
                rest = len(document) // size * size
                full += [
                    [(doc_id, start, document[start : start + size], len(document))]
                    for start in range(0, rest, size)
                ]
                if rest < len(document):
                    pool.append((doc_id, rest, document[rest:], len(document)))
                    held += len(document) - rest
            if full:
                yield sequences(full)
            if held >= POOL_TOKENS:
                yield packed()
                pool, held = [], 0
        if pool:
            yield packed()

    return id_and_text(docs, id_col, text_col).mapInArrow(pack, SCHEMA)


def _pieces(pieces: list[list[tuple]]) -> pa.ListArray:
    flat = [piece for row in pieces for piece in row]
    columns = [pa.array(column, pa.int64()) for column in zip(*flat, strict=True)]
    offsets = np.cumsum([0] + [len(row) for row in pieces])
    values = pa.StructArray.from_arrays(columns, fields=list(ARROW_PIECES.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
