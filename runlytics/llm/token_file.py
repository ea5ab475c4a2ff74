"""A compact file of token ids: frequent ids take one byte, rarer ones two to four.

Ids are replaced by their frequency rank over the whole corpus. Each rank is written with as
few bytes as it needs, and a separate stream of control bytes holds the lengths of four ranks
per byte. A reader finds the lengths of four values with one table lookup. Spark writes the
streams as binary Parquet columns, one row per document in ascending id order, so a lost
executor only costs its own tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..context import scratch_path
from .texts import id_and_text, text_slices
from .tokens import piece_encoder

PLACE = "doc_id long, part long, part_start long, n_tokens long"

# Lengths of the four values that each control byte describes, and the bits a length keeps.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
KEPT_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Write unsigned 32-bit values as control bytes and data bytes."""
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    octets = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), octets[np.arange(4) < lengths[:, None]].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Read ``count`` values back from their control and data bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    octets = np.frombuffer(data + bytes(3), np.uint8).astype(np.uint32)
    values = octets[starts]
    for k in (1, 2, 3):
        values |= octets[starts + k] << np.uint32(8 * k)
    return values & KEPT_BITS[lengths]


def _tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """The ids of each text with its place in the partition; two bytes each where ids allow it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = piece_encoder(path), TaskContext.get().partitionId(), 0
        largest = max(end_id, encoder.tokenizer.get_vocab_size() - 1)
        width = "<u2" if largest < 1 << 16 else "<u4"
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch["text"])
            ids, end = ids.astype(width), np.array([end_id], width).tobytes()
            texts = [ids[a:b].tobytes() + end for a, b in pairwise(bounds.tolist())]
            sizes = np.diff(bounds) + 1
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.full(len(batch), part)),
                    pa.array(starts),
                    pa.array(sizes),
                    pa.array(texts, pa.binary()),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )

    return docs.mapInArrow(run, f"{PLACE}, ids binary")


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    sizes, texts = batch["n_tokens"].to_pylist(), batch["ids"].to_pylist()
    return [np.frombuffer(ids, f"<u{len(ids) // n}") for ids, n in zip(texts, sizes, strict=True)]


def id_frequencies(tokenized: DataFrame) -> DataFrame:
    """How often each token id occurs in all documents (``token_id``, ``n``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _ids(batch):
                seen = np.bincount(ids, minlength=len(total))
                seen[: len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "n"])

    counted = tokenized.select("n_tokens", "ids").mapInArrow(run, "token_id long, n long")
    return counted.groupBy("token_id").agg(F.sum("n").alias("n"))


def write_token_file(
    docs: DataFrame,
    target: str,
    path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text with the tokenizer at ``path`` and write the ids below ``target``.

    ``target/ids`` holds the documents in ascending id order (rows without an id first, equal
    ids by text) and ``target/ranks`` the token id behind each rank. ``end_id`` closes each
    document. Null and empty texts hold the end id alone. Both folders must be new. Texts are
    tokenized once; their plain ids wait in the session's shared folder until all are counted.
    """
    spark, docs = docs.sparkSession, id_and_text(docs, id_col, text_col)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    plain = scratch_path(spark, "token-ids")
    _tokenize(ordered, path, end_id).write.option("compression", "zstd").parquet(plain)
    tokenized = spark.read.parquet(plain)

    counted = id_frequencies(tokenized).orderBy(F.desc("n"), "token_id")
    token_ids = [row.token_id for row in counted.collect()]  # at most one for each vocabulary id
    spark.createDataFrame(
        list(enumerate(token_ids)), "rank long, token_id long"
    ).write.parquet(f"{target}/ranks")
    rank_of = np.zeros(max(token_ids, default=0) + 1, np.uint32)
    rank_of[token_ids] = np.arange(len(token_ids))
    ranks = spark.sparkContext.broadcast(rank_of)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack_ranks(ranks.value[ids]) for ids in _ids(batch)]
            control, data = zip(*packed, strict=True) if packed else ((), ())
            yield (
                batch.drop_columns("ids")
                .append_column("control", pa.array(control, pa.binary()))
                .append_column("data", pa.array(data, pa.binary()))
            )

    packed = tokenized.mapInArrow(encode, f"{PLACE}, control binary, data binary")
    packed.write.option("compression", "zstd").parquet(f"{target}/ids")


def read_token_file(spark: SparkSession, target: str) -> DataFrame:
    """Read a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one, and ``ids`` holds the token ids
    as little-endian unsigned 32-bit integers.
    """
    ranks = spark.read.parquet(f"{target}/ranks").orderBy("rank").collect()
    token_ids = spark.sparkContext.broadcast(np.array([r.token_id for r in ranks], "<u4"))
    rows = spark.read.parquet(f"{target}/ids")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row for each part
    parts = parts.select("part", before.alias("before"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = zip(*(batch[c].to_pylist() for c in ("control", "data", "n_tokens")), strict=True)
            ids = [token_ids.value[unpack_ranks(*stream)].tobytes() for stream in streams]
            columns = [batch[c] for c in ("doc_id", "part", "part_start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(ids, pa.binary())],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )

    # One row for each file that was written.
    parts = F.broadcast(parts)
    decoded = rows.mapInArrow(
        decode, "doc_id long, part long, part_start long, n_tokens long, ids binary"
    )
    return decoded.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )
