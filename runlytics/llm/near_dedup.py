"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from ..context import materialize
from .components import connected_components
from .texts import WHITESPACE_WORDS, IdFilter, id_and_text, text_slices, words_of

ROWS_PER_BAND = 5
MISSED = 1e-5
SHINGLES_AT_ONCE = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive hashes."""
    count = len(hashes) - length + 1
    chained = hashes[:count] + np.uint64(length)
    for k in range(1, length):
        chained = (chained ^ (chained >> np.uint64(29))) * MIX + hashes[k : k + count]
    chained = (chained ^ (chained >> np.uint64(32))) * MIX
    return chained ^ (chained >> np.uint64(29))


def shingle_sets(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's word shingles.

    Words are separated by ASCII white space and compared without ASCII case. A text of fewer
    words is one shingle; a text without words has none.
    """
    codes, distinct, bounds = words_of(texts, WHITESPACE_WORDS)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))[codes]
    shingles = _chain(hashes, words) if len(hashes) >= words else hashes[:0]
    for start, stop in pairwise(bounds.tolist()):
        if 0 < stop - start < words:
            yield _chain(hashes[start:stop], stop - start)
        else:
            found = np.sort(shingles[start : max(start, stop - words + 1)])
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


@dataclass(frozen=True)
class MinMaxSketch:
    """Bands of min-max signatures for a similarity of at least ``percent`` / 100.

    Each random permutation of the shingle hashes gives two values, its minimum and its
    maximum. Both agree between two sets with a probability equal to their similarity, so half
    the permutations fill a signature. There are as many bands as leave a pair at the threshold
    without a common band in fewer than ``MISSED`` cases.
    """

    percent: int

    @property
    def bands(self) -> int:
        found = (self.percent / 100) ** ROWS_PER_BAND
        return 1 if found == 1 else math.ceil(math.log(MISSED) / math.log1p(-found))

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band of a set of shingles."""
        half = -(-self.bands * ROWS_PER_BAND // 2)
        factors, shifts = np.random.default_rng(7).integers(0, 1 << 32, (2, half), np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        low, high = np.full(half, 0xFFFFFFFF, np.uint32), np.zeros(half, np.uint32)
        for start in range(0, len(values), 2048):
            permuted = values[start : start + 2048] * (factors[:, None] | np.uint32(1))
            permuted += shifts[:, None]
            low, high = np.minimum(low, permuted.min(1)), np.maximum(high, permuted.max(1))
        signature = np.concatenate([low, high])[: self.bands * ROWS_PER_BAND].astype(np.uint64)
        bands = np.arange(self.bands, dtype=np.uint64)
        return _chain(np.vstack([signature.reshape(ROWS_PER_BAND, -1), bands]), ROWS_PER_BAND + 1)[0]


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    sketch = MinMaxSketch(percent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch["text"], words):
                some = len(shingles) > 0
                sizes.append(len(shingles))
                digests.append(
                    xxh3_64_digest(shingles.tobytes()) + xxh3_64_digest(shingles.tobytes(), 1) if some else None
                )
                keys.append(sketch.keys(shingles).view(np.int64) if some else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _sets(docs: DataFrame, words: int, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``wanted``, and of a few others."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], words)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return IdFilter(wanted).apply(docs, run, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def _join_labels(rows: pa.Table, percent: int) -> pa.Table:
    """Links between differently labelled rows of a bucket, as few as join all that are linked."""
    reps, label, keys = (rows[c].to_numpy() for c in ("rep", "label", "key"))
    sets = rows["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy()
    stops = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(reps)), sizes)
    inside = _chain(np.stack([sets.flatten().to_numpy(), keys[owner]]).view(np.uint64), 2)[0]
    order = np.argsort(inside, kind="stable")
    fresh = np.concatenate([[True], np.diff(inside[order]) != 0])
    first = np.append(np.flatnonzero(fresh), len(order))
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(fresh) - 1
    holders, times = owner[order], np.diff(first)

    label, found = np.unique(label, return_inverse=True)[1], []
    for row in range(len(reps)):
        own = group[stops[row] : stops[row + 1]]
        own = own[times[own] > 1]
        count = times[own]
        places = np.arange(count.sum()) + np.repeat(first[own] - np.cumsum(count) + count, count)
        common = np.bincount(holders[places], minlength=len(reps))
        close = np.flatnonzero(100 * common >= percent * (sizes + sizes[row] - common))
        for other in close[label[close] != label[row]]:
            if label[other] != label[row]:
                label[label == label[other]] = label[row]
                found.append((reps[row], reps[other]))
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups (``label``) that meet in a bucket (``key``), from whole sets.

    Small buckets share a task. One with many shingles is cut into blocks, and each pair of its
    blocks is a group of its own, so that a task holds about ``SHINGLES_AT_ONCE`` shingles. Tasks
    are planned from the sizes of the sets; the sets themselves join last.
    """
    sizes = sets.select(F.col("doc_id").alias("rep"), F.size("shingles").cast("long").alias("size"))
    rows = materialize(rows.join(sizes.groupBy("rep").agg(F.sum("size").alias("n")), "rep"))
    total = rows.agg(F.sum("n")).first()[0] or 0
    blocks = F.ceil(F.col("size") * 2 / SHINGLES_AT_ONCE)
    cut = materialize(rows.groupBy("key").agg(F.sum("n").alias("size")).select("key", blocks.alias("blocks")))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    pairs = (
        rows.join(cut, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("task", F.pmod("key", F.lit(1 + total * 2 // SHINGLES_AT_ONCE)))
        .join(sets.withColumnRenamed("doc_id", "rep"), "rep")
        .select("task", "own", "other", "key", "rep", "label", "shingles")
    )
    return (
        pairs.groupBy("task", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .applyInArrow(lambda table: _join_labels(table, percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` or more.

    Documents with equal shingle sets are represented by the one with the smallest id. Each
    representative is first compared with the smallest and the largest id of every signature
    bucket it falls into, which links large groups of near copies with few comparisons. Buckets
    whose members are still in different groups are then searched for links between these, so
    no link between two groups is lost, and no group is expanded into all its pairs. Every link
    is confirmed on the whole shingle sets. Aggregates are stored before rows look them up, so
    that adaptive execution can split the join of a frequent text or bucket over several tasks.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links reach) and ``kept`` (it is this document). Texts without words are linked
    with nothing. Rows that share an id are one document. Rows without an id take no part:
    their ``component_id`` is null and they are kept.
    """
    docs = id_and_text(docs, id_col, text_col)
    sketches = materialize(_sketches(docs, words, percent))
    known = sketches.where("doc_id is not null and digest is not null")
    same = materialize(known.groupBy("digest").agg(F.min("doc_id").alias("rep")))
    members = known.join(same, "digest").select("doc_id", "rep", "keys")
    keys = members.where("doc_id = rep").select("rep", F.explode("keys").alias("key"))
    ends = keys.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high"))
    shared = materialize(keys.join(materialize(ends.where("low < high")), "key"))

    wanted = shared.select(F.col("rep").alias("doc_id")).distinct()
    sets = materialize(_sets(docs, words, wanted))
    first = shared.select("rep", F.explode(F.array("low", "high")).alias("end")).where("rep != end")
    first = first.select(F.least("rep", "end").alias("a"), F.greatest("rep", "end").alias("b")).distinct()
    links = materialize(_confirmed(first, sets, percent))

    groups = connected_components(links)
    labelled = shared.join(groups, shared["rep"] == groups["node"], "left").select(
        "key", "rep", F.coalesce("component_id", "rep").alias("label")
    )
    split = labelled.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y"))
    apart = labelled.join(materialize(split.where("x < y").select("key")), "key")
    more = _links_between(apart, sets, percent)

    copies = members.where("doc_id != rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    groups = connected_components(links.union(more).union(copies))
    return (
        sketches.join(groups, sketches["doc_id"] == groups["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
