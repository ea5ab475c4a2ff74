"""Lexical search against exact scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from runlytics.llm import search
from runlytics.llm.search import search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_texts, n_words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        found = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_texts // max(1, n_words)
            score = sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holders[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
            )
            if score > 0:
                found.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)}
    return out


def test_ranks_match_exact_scores(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"Wört{i}" for i in range(300)] + ["a", "b"]
    text = lambda n: rng.choice([" ", "-", ". "]).join(rng.choices(vocabulary, k=n))
    docs = [(i, text(rng.randrange(60))) for i in range(800)]
    docs += [(i + 1000, docs[i][1]) for i in range(40)] + [(3000, None), (3001, "."), (3002, "a " * 5000)]
    items = [(i, text(12)) for i in range(20)] + [(50, ""), (51, "unheard"), (52, "a a b")]
    for block in (1 << 20, 1 << 13):
        monkeypatch.setattr(search, "QUERY_BYTES", block)
        found = search_documents(
            spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(7),
            spark.createDataFrame(items, "item_id int, text string"),
            k=20,
        )
        assert found.schema["item_id"].dataType.simpleString() == "int"
        assert {tuple(r) for r in found.collect()} == ranked(docs, items, 20)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x y"), (1, "x y"), (1, "x y"), (2, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "x"), ("q", "x"), ("q", "x"), ("r", None)], "item_id string, text string")
    found = [(r.item_id, r.rank, r.doc_id) for r in search_documents(docs, items).orderBy("rank").collect()]
    assert found == [("q", 1, 1), ("q", 2, 1), ("q", 3, None)]
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs.limit(0), items).count() == 0
