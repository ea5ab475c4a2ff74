"""Removal of repeated sequences against a direct search over all windows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from runlytics.llm import sequence_dedup
from runlytics.llm.sequence_dedup import remove_repeated_sequences

SCHEMA = "doc_id long, text string, doc string, base int"


def without_repeats(docs, size):
    """The number of words and the words that stay, for documents in the order of their ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - size + 1):
            window = tuple(words[start : start + size])
            if window in seen:
                gone.update(range(start, start + size))
            seen.add(window)
        out[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def cleaned(spark, rows, size):
    docs = spark.createDataFrame([(i, t, "d", 1) for i, t in rows], SCHEMA).repartition(5)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return remove_repeated_sequences(docs, size).select("doc_id", "n_words", removed.alias("removed"), "text").collect()


@pytest.mark.parametrize("size", [4, 20])
@pytest.mark.parametrize("buckets", [1 << 10, 1 << 24])
def test_removed_words_match_a_direct_search(spark, monkeypatch, size, buckets):
    monkeypatch.setattr(sequence_dedup, "BUCKET_BYTES", buckets)
    rng = random.Random(size)
    new = lambda n, vocabulary=5000: [f"W{rng.randrange(vocabulary)}" for _ in range(n)]
    shared = [new(rng.randrange(size - 1, 4 * size)) for _ in range(12)]
    docs = {}
    for i in range(150):
        parts = [rng.choice([rng.choice(shared), new(rng.randrange(30)), new(9, 3)]) for _ in range(rng.randrange(9))]
        docs[i] = rng.choice([" ", "\n", " \t"]).join(w for part in parts for w in part)
        if i and rng.random() < 0.3:  # a copy of an earlier text, whole or with one word changed
            words = docs[rng.randrange(i)].split()
            if words and rng.random() < 0.7:
                words[rng.randrange(len(words))] = "changed"
            docs[i] = " ".join(words)
    docs |= {200: "", 201: None, 202: " \n", 203: "again " * 500, 204: "again " * 90, 205: "Again " * 90}
    found = {r.doc_id: (r.n_words, r.removed, r.text) for r in cleaned(spark, docs.items(), size)}
    assert found == without_repeats(docs, size)


def test_rows_that_share_an_id_or_have_none(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text), (5, text), (5, f"x {text}"), (None, f"y {text}"), (9, text)]
    found = sorted((r.doc_id or 0, r.n_words, r.removed) for r in cleaned(spark, rows, 20))
    assert found == [(0, 31, 0), (5, 30, 30), (5, 30, 30), (5, 31, 30), (9, 30, 30)]
    assert cleaned(spark, [], 20) == []
