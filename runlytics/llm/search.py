"""Ranked lexical search by hashed sketches of term impacts.

What a term adds to a document's score is its weight, which depends on how many documents hold it,
times its impact, which depends only on the document. The impacts of all terms of a document fold
into a short row of numbers: each term has a coordinate, which keeps the greatest impact that falls
on it. Looked up for the terms of a query, the row gives an upper bound of the score, and only
documents whose bound reaches the best scores so far are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .texts import ALPHANUMERIC_WORDS, id_and_text, text_slices, words_of

COORDINATES = 1024
QUERY_BYTES, LEAST_QUERY = 1 << 20, 1 << 10  # of a block, and counted for a short query
ROWS_AT_ONCE = 1024
SCORED_AT_ONCE = 64
NO_ID = (1 << 63) - 1
PARTS = 256
WORDS, TEXTS = -1, -2  # keys of the totals among the counts of single terms


def _coordinates(words: pa.StringArray) -> np.ndarray:
    hashes = np.fromiter(map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
    return (hashes % np.uint64(COORDINATES)).astype(np.int64)


def _term_counts(texts: DataFrame, vocabulary) -> dict[int, int]:
    """How many texts hold each word of a vocabulary, and the number of all texts and words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary.value)
        holders, n_texts, n_words = np.zeros(size, np.int64), 0, 0
        for batch in text_slices(batches):
            codes, distinct, bounds = words_of(batch["text"], ALPHANUMERIC_WORDS)
            known = pc.fill_null(pc.index_in(distinct, value_set=vocabulary.value), -1).to_numpy()[codes]
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            pairs = np.unique((text * size + known)[known >= 0])
            holders += np.bincount(pairs % size, minlength=size) if size else 0
            n_texts, n_words = n_texts + int((np.diff(bounds) > 0).sum()), n_words + len(codes)
        held = np.flatnonzero(holders)
        terms, counts = [*held, WORDS, TEXTS], [*holders[held], n_words, n_texts]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(counts, pa.int64())], ["term", "n"])

    rows = texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    return {row.term: row.n for row in rows}


class _Queries:
    """A block of queries with the weights of their terms."""

    def __init__(self, items: list[Row]):
        texts = pa.array([item.text for item in items], pa.string())
        self.names = [item.item for item in items]
        self.codes, self.vocabulary, self.bounds = words_of(texts, ALPHANUMERIC_WORDS)

    def weigh(self, counts: dict[int, int]) -> None:
        self.n_texts, self.n_words = counts.get(TEXTS, 0), counts.get(WORDS, 0)
        weights = [
            math.floor(1000 * math.log((2 * self.n_texts + 2) / (2 * counts.get(term, 0) + 1)))
            for term in range(len(self.vocabulary))
        ]
        self.weights = np.array(weights, np.int64)[self.codes]
        query = np.repeat(np.arange(len(self.names)), np.diff(self.bounds))
        self.table = np.zeros((COORDINATES, len(self.names)))
        np.add.at(self.table, (_coordinates(self.vocabulary)[self.codes], query), self.weights)


class _Impacts:
    """The impact of every term in each text of a batch, with the sketches of the texts."""

    def __init__(self, texts: pa.StringArray, queries: _Queries):
        codes, words, bounds = words_of(texts, ALPHANUMERIC_WORDS)
        self.n_words = len(words)
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(len(texts)), sizes)
        self.pairs, times = np.unique(text * self.n_words + codes, return_counts=True)
        length = 75 + 25 * sizes * queries.n_texts // max(1, queries.n_words)
        self.text, word = np.divmod(self.pairs, max(1, self.n_words))
        self.values = 1_000_000_000 * times // (1000 * times + 12 * length[self.text])
        self.coordinate = _coordinates(words)[word]
        self.terms = pc.fill_null(pc.index_in(queries.vocabulary, value_set=words), -1).to_numpy()[queries.codes]

    def sketches(self, start: int, stop: int) -> np.ndarray:
        first, last = np.searchsorted(self.text, [start, stop])
        rows = np.zeros((stop - start, COORDINATES))
        np.maximum.at(
            rows, (self.text[first:last] - start, self.coordinate[first:last]), self.values[first:last]
        )
        return rows

    def scores(self, texts: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        known = terms >= 0
        wanted = texts[:, None] * self.n_words + terms[known]
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.values[at], 0) @ weights[known]


class _Best:
    """The ``k`` best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def threshold(self) -> int:
        """The least score that can still enter; at an equal score, a smaller id does."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        some = scores > 0
        scores, docs = np.append(self.scores, scores[some]), np.append(self.docs, docs[some])
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[order], docs[order]


def _best_of_tasks(texts: DataFrame, shared, k: int) -> DataFrame:
    """The ``k`` best documents of each query within every task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: _Queries = shared.value
        best = [_Best(k) for _ in queries.names]
        for batch in text_slices(batches):
            impacts, docs = _Impacts(batch["text"], queries), batch["doc_id"].to_numpy()
            for start in range(0, len(docs), ROWS_AT_ONCE):
                bounds = impacts.sketches(start, min(len(docs), start + ROWS_AT_ONCE)) @ queries.table
                reached = bounds >= [b.threshold for b in best]
                for q in np.flatnonzero(reached.any(0)):
                    own = slice(queries.bounds[q], queries.bounds[q + 1])
                    rows = np.flatnonzero(reached[:, q])
                    rows = rows[np.argsort(-bounds[rows, q])]
                    for some in np.split(rows, range(SCORED_AT_ONCE, len(rows), SCORED_AT_ONCE)):
                        if bounds[some[0], q] < best[q].threshold:
                            break
                        scores = impacts.scores(some + start, impacts.terms[own], queries.weights[own])
                        best[q].add(scores, docs[some + start])
        found = [len(b.docs) for b in best]
        columns = {
            "item": pa.array(np.repeat(np.array(queries.names, object), found), pa.string()),
            "doc_id": pa.array(np.concatenate([b.docs for b in best]), pa.int64()),
            "score": pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
        }
        yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(run, "item string, doc_id long, score long")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Rank all documents for each query and return its ``k`` best with a score above zero.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, compared without
    ASCII case. Rare terms weigh more, repeats inside a document count less and less, and long
    documents need more of them. Terms that a query repeats count again.

    Queries are taken in blocks of about ``QUERY_BYTES``; each block reads the documents twice,
    once for the counts and once for the scores. Every task hands on ``k`` documents a query.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal scores rank by id, those
    without an id last. Rows of one document id are ranked each on its own. Null texts have no
    terms. Different texts of one item id are one query, equal ones count once, and queries
    without an id are ignored.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    item = F.col(item_col)
    items = (
        queries.where(item.isNotNull())
        .groupBy(item.cast("string").alias("item"))
        .agg(F.array_join(F.array_sort(F.collect_set(item_text_col)), " ").alias("text"))
    )
    size = F.greatest(F.octet_length("text"), F.lit(LEAST_QUERY))
    blocks = 1 + (items.agg(F.sum(size)).first()[0] or 0) // QUERY_BYTES
    context = docs.sparkSession.sparkContext
    found = []
    for block in range(blocks):
        some = _Queries(items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect())
        if some.names:
            some.weigh(_term_counts(texts.select("text"), context.broadcast(some.vocabulary)))
            found.append(_best_of_tasks(texts, context.broadcast(some), k))
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item string, doc_id long, score long")]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)

    order = F.desc("score"), F.asc("doc_id")
    best = best.withColumn("part", F.spark_partition_id() % PARTS)
    for keys in (["item", "part"], ["item"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(
        F.col("item").cast(queries.schema[item_col].dataType).alias("item_id"),
        "rank",
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "score",
    )
