"""A text quality classifier: boosted trees over simple statistics of each document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import (
    SMALL_SLICE_BYTES,
    WHITESPACE_WORDS,
    byte_values,
    id_and_text,
    text_slices,
    with_text_of_row,
    words_of,
)

MAX_TRAINING_ROWS = 20_000
BYTE_CLASSES = 7  # upper case, lower case, digits, spaces, line feeds, other ASCII, the rest


def _byte_classes() -> np.ndarray:
    table = np.full(256, 5, np.int64)
    table[ord("A") : ord("Z") + 1] = 0
    table[ord("a") : ord("z") + 1] = 1
    table[ord("0") : ord("9") + 1] = 2
    table[[ord(" "), ord("\t")]] = 3
    table[ord("\n")] = 4
    table[128:] = 6
    return table


CLASS_OF_BYTE = _byte_classes()


def statistics(texts: pa.StringArray) -> np.ndarray:
    """One row of statistics per text; an empty text has only zeros.

    They cover length, the share of each class of characters, word and line lengths, the share
    of words without letters or with a sentence end, and how often words repeat.
    """
    count = len(texts)
    values, offsets = byte_values(texts)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(count) * BYTE_CLASSES, sizes)
    classes = np.bincount(owner + CLASS_OF_BYTE[values], minlength=count * BYTE_CLASSES)
    classes = classes.reshape(count, BYTE_CLASSES)

    codes, distinct, bounds = words_of(texts, WHITESPACE_WORDS)
    words = np.diff(bounds)
    text = np.repeat(np.arange(count), words)
    used, times = np.unique((text << 32) | codes, return_counts=True)
    most = np.zeros(count, np.int64)
    np.maximum.at(most, used >> 32, times)
    different = np.bincount(used >> 32, minlength=count)

    def share(pattern: str) -> np.ndarray:
        fits = pc.match_substring_regex(distinct, pattern).to_numpy(zero_copy_only=False)
        return np.bincount(text[fits[codes]], minlength=count) / np.maximum(words, 1)

    columns = [
        np.log1p(sizes),
        *(classes / np.maximum(sizes, 1)[:, None]).T,
        (classes[:, 0] + classes[:, 1] + classes[:, 6]) / np.maximum(words, 1),
        words / (classes[:, 4] + 1),
        different / np.maximum(words, 1),
        different / np.sqrt(np.maximum(words, 1)),
        most / np.maximum(words, 1),
        share(r"^\PL+$"),
        share(r"[.!?]$"),
    ]
    return np.where(sizes[:, None] > 0, np.stack(columns, 1), 0.0)


@dataclass(frozen=True)
class TreeArrays:
    """Boosted trees as flat arrays over all their nodes; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row, walking all rows down all trees at once."""
        if not len(self.roots):
            return np.full(len(rows), self.prior)
        node = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            beyond = np.take_along_axis(rows, self.feature[node], 1) > self.threshold[node]
            node = self.children[node, beyond.astype(np.int64)]
        return 1 / (1 + np.exp(-2 * self.value[node].sum(1)))


def _flatten(model) -> TreeArrays:
    nodes: list[list] = []
    roots = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        roots.append(len(nodes))
        waiting = [(tree._call_java("rootNode"), None, 0)]
        while waiting:
            node, parent, side = waiting.pop()
            here = len(nodes)
            if parent is not None:
                nodes[parent][2][side] = here
            if node.subtreeDepth():
                split = node.split()
                nodes.append([split.featureIndex(), split.threshold(), [here, here], 0.0])
                waiting += [(node.leftChild(), here, 0), (node.rightChild(), here, 1)]
            else:
                nodes.append([0, np.inf, [here, here], weight * node.prediction()])
    feature, threshold, children, value = map(np.array, zip(*nodes, strict=True))
    return TreeArrays(np.array(roots), feature, threshold, children, value, model.getMaxDepth(), 0.5)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TreeArrays:
    """Train on the documents that ``labels`` (``id_col`` and a 0/1 label) covers.

    At most about ``max_rows`` labelled documents are used, chosen by a hash of their id.
    Statistics are cut into histogram bins for the search of splits. Other labels and nulls are
    ignored. Without examples of both labels, every text gets the share of label 1 as its
    score, or 0.5 if there are none at all.
    """
    labels = labels.select(F.col(id_col).cast("long").alias("key"), F.col(label_col).cast("double").alias("label"))
    labels = labels.where("key is not null and label in (0, 1)").distinct()
    total, positive = labels.agg(F.count("*"), F.avg("label")).first()
    if positive in (None, 0.0, 1.0):
        return TreeArrays(*[np.zeros(0)] * 5, 0, 0.5 if positive is None else positive)
    share = min(1.0, max_rows / total)
    labels = labels.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SMALL_SLICE_BYTES):
            rows = pa.array(list(statistics(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["label"], rows], ["label", "statistics"])

    texts = id_and_text(docs, id_col, text_col)
    examples = texts.join(F.broadcast(labels), texts["doc_id"] == labels["key"]).select("text", "label")
    examples = examples.mapInArrow(run, "label double, statistics array<double>")
    examples = examples.select("label", array_to_vector("statistics").alias("features"))
    examples = examples.coalesce(docs.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        trees = GBTClassifier(maxIter=20, maxDepth=4, maxBins=64, stepSize=0.3, seed=1)
        return _flatten(trees.fit(examples))
    finally:
        examples.unpersist()


def score_quality(
    docs: DataFrame,
    model: TreeArrays,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_row: bool = False,
) -> DataFrame:
    """Score every text: ``doc_id`` and ``score`` (0 to 1, higher for label 1).

    ``with_row`` adds ``row``, the input row itself.

    Null texts count as empty; they get the score of a text without any characters.
    """
    texts = id_and_text(docs, id_col, text_col, with_row)
    trees = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = with_text_of_row(batches, text_col) if with_row else batches
        for batch in text_slices(batches, SMALL_SLICE_BYTES):
            scores = pa.array(trees.value.scores(statistics(batch["text"])))
            yield batch.drop_columns("text").append_column("score", scores)

    schema = texts.drop("text").schema.add("score", "double")
    return (texts.drop("text") if with_row else texts).mapInArrow(run, schema)
