"""The corpus pipeline on documents made for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from runlytics.llm.line_dedup import remove_repeated_lines
from runlytics.llm.quality import fit_quality, score_quality
from runlytics.llm.texts import texts_of


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(11)
    text = lambda n: " ".join(f"word{rng.randrange(9000)}" for _ in range(n)) + "."
    clean = {i: text(80) for i in range(20)}
    leak = text(30)
    rows = [*clean.items(), (30, clean[3]), (31, clean[4] + " more"), (32, f"{text(20)} {leak} {text(20)}"), (33, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id for row in packed for p in row.pieces) == [*clean, 33]


def test_shortened_texts_are_computed_once(spark):
    docs = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, n_chars long")
    splits = [
        cleaned._jdf.queryExecution().optimizedPlan().toString().count("split(")
        for cleaned in (remove_repeated_lines(docs), corpus_pipeline.drop_repeated_passages(spark, docs, ""))
    ]
    assert 0 < splits[1] <= splits[0]


def test_near_copies_are_found_before_and_after_passages_are_removed(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n: " ".join(f"word{rng.randrange(9000)}" for _ in range(n))
    alike, long = text(40), text(200)
    before = {1: f"{text(90)} {alike}", 2: f"{text(90)} {alike}", 3: long, 4: f"{long} {text(9)}", 5: text(50), 6: alike}
    now = before | {1: alike, 2: alike, 4: before[4][-60:]}
    schema = "doc_id long, text string, n_chars long"
    frame = lambda texts: spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], schema)
    frame(before).write.parquet(f"{tmp_path}/documents.parquet")
    del now[6]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, frame(now), str(tmp_path))
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == [(i, now[i]) for i in (1, 3, 5)]


def test_rows_carry_their_text_to_the_classifier_once(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (2, None, 0)], "doc_id long, text string, n_chars long")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scored = score_quality(docs, model, with_row=True)
    sent = scored._jdf.queryExecution().analyzed().children().head().output().toString()
    assert "row#" in sent and "text#" not in sent
    assert sorted(tuple(r.row) for r in scored.collect()) == [(1, "a b", 3), (2, None, 0)]


def test_texts_are_found_by_id(spark):
    docs = spark.range(20_000).selectExpr("id div 2 as doc_id", "string(id) as text")
    found = texts_of(docs, spark.range(0, 10_000, 7).toDF("doc_id")).collect()
    assert sorted(int(row.text) for row in found) == [i for i in range(20_000) if i // 2 % 7 == 0]
