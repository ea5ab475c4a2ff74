"""Exact duplicates of whole texts, found with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import materialize
from .texts import id_and_text


def exact_duplicates(
    docs: DataFrame, salts: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group equal texts and choose the row with the smallest id of each group.

    Texts are equal when they are identical after each run of ASCII white space becomes one
    space. Copies are combined inside each task, then within one of ``salts`` parts of their
    digest's group, then over all parts, so a text that fills a third of the table reaches the
    last step as at most ``salts`` rows. The few rows left for copied texts are stored before all
    documents look up theirs, so that adaptive execution can split that join where one text is
    frequent. Every step groups by the whole text as well as by its
    digest. Should two different texts ever share a SHA-256, the job stops.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Null texts count as empty. Equal rows that share the smallest id, or that
    all lack an id, are one document and are all marked as kept.
    """
    spaced = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    texts = (
        id_and_text(docs, id_col, text_col)
        .select("doc_id", spaced.alias("text"))
        .withColumn("text_sha256", F.sha2("text", 256))
    )
    parts = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("salt", "text_sha256", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = (
        parts.repartition("text_sha256")
        .groupBy("text_sha256", "text")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .groupBy("text_sha256")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.count("*").alias("texts"),
        )
    )
    clash = F.raise_error(F.lit("two different texts have the same SHA-256")).cast("long")
    copied = materialize(
        groups.where("group_size > 1").select(
            "text_sha256",
            F.when(F.col("texts") == 1, F.col("keep_id")).otherwise(clash).alias("keep_id"),
            "group_size",
        )
    )
    return (
        texts.select("doc_id", "text_sha256")
        .join(copied, "text_sha256", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            "text_sha256",
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )
