"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes the documents its predecessor kept and returns those it keeps itself, with the
same columns. The last stage returns training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlytics.context import materialize, scratch_path, table_path
from runlytics.llm.decontaminate import benchmark_overlap
from runlytics.llm.jobs import ACCEPTED_SCORE, held_out
from runlytics.llm.line_dedup import remove_repeated_lines
from runlytics.llm.near_dedup import near_duplicates
from runlytics.llm.packing import pack_documents
from runlytics.llm.quality import fit_quality, score_quality
from runlytics.llm.texts import texts_of
from runlytics.llm.tokens import tokenizer_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out())), with_row=True)
    return scored.where(F.col("score") >= ACCEPTED_SCORE).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later copies of passages, and documents left without text."""
    cleaned = remove_repeated_lines(docs)
    some = (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    length = F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return cleaned.where(some).withColumn("n_chars", length.cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Documents are compared as they are now. Those that lost passages are also compared as they were
    before, because what is left of a near copy may no longer resemble its original.
    """
    whole = spark.read.parquet(table_path(data_dir, "documents"))
    now, before = docs.select("doc_id", "n_chars"), whole.select("doc_id", F.col("n_chars").alias("before"))
    shortened = now.join(before, "doc_id").where(~F.col("n_chars").eqNullSafe(F.col("before")))
    earlier = materialize(texts_of(whole, materialize(shortened.select("doc_id").distinct())))
    groups = near_duplicates(docs.select("doc_id", "text").union(earlier), words=5, percent=80)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage of ten words with a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return benchmark_overlap(docs, benchmark, with_row=True).where(F.size("items") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 token ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=50256, size=2048)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    target = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
