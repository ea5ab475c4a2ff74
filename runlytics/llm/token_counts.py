"""Token counts of documents without encoding every word of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import id_and_text, text_slices
from .tokens import piece_encoder

SCHEMA = "doc_id long, n_bytes long, n_tokens long"


def frequent_lengths(path: str) -> tuple[pa.StringArray, np.ndarray]:
    """Token counts of the pieces that the tokenizer's own vocabulary holds whole.

    A BPE vocabulary is learnt by frequency, so its whole words are the frequent pieces of
    natural text. The table has at most one entry for each vocabulary entry, whatever the size
    of the corpus.
    """
    encoder = piece_encoder(path)
    ids = range(encoder.tokenizer.get_vocab_size())
    words = encoder.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=True)
    words = sorted({w for w in words if w and "�" not in w})
    lengths = [len(ids) // 4 for ids in encoder.encode_pieces(words)]
    return pa.array(words, pa.string()), np.array(lengths, np.int32)


def count_tokens(
    docs: DataFrame, path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every text with the tokenizer stored at ``path``.

    Pieces of text are looked up in a broadcast table of frequent piece lengths; the others are
    encoded once per worker and cached there. Nothing is shuffled, so a frequent word costs no
    more than a rare one. Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Null texts count as empty:
    no bytes and no tokens.
    """
    table: Broadcast = docs.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        frequent, lengths = table.value
        for batch in text_slices(batches):
            codes, pieces, ends = encoder.cut(batch["text"])
            at = pc.fill_null(pc.index_in(pieces, value_set=frequent), -1).to_numpy()
            sizes = lengths[at]
            rare = np.flatnonzero(at < 0)
            encoded = encoder.encode_pieces(pieces.take(pa.array(rare)).to_pylist())
            sizes[rare] = np.fromiter(map(len, encoded), np.int64, len(rare)) // 4
            total = np.concatenate([[0], np.cumsum(sizes[codes], dtype=np.int64)])[ends]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pc.binary_length(batch["text"]).cast(pa.int64()),
                    pa.array(np.diff(total, prepend=0)),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = id_and_text(docs, id_col, text_col).mapInArrow(count, SCHEMA)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
