"""The corpus jobs: each applies one operator to the whole of its table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import scratch_path, table_path
from .chat import format_chats, read_turns, text_under_loss, transcript
from .decontaminate import benchmark_overlap
from .exact_dedup import exact_duplicates
from .html_text import extract_text
from .line_dedup import remove_repeated_lines
from .near_dedup import near_duplicates
from .packing import pack_documents
from .quality import fit_quality, score_quality
from .search import search_documents
from .sequence_dedup import remove_repeated_sequences
from .token_counts import count_tokens
from .token_file import read_token_file, write_token_file
from .tokens import tokenizer_path

ACCEPTED_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fifth of all ids that no model is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a compact token file and check each one's ids as read back."""
    target = scratch_path(spark, "token-file")
    path = tokenizer_path("word_bpe_49k.json")
    write_token_file(_table(spark, data_dir, "documents"), target, path, end_id=2)
    ids = read_token_file(spark, target)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier place holds."""
    cleaned = remove_repeated_lines(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all web pages."""
    return extract_text(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of ten words from a benchmark item."""
    documents, benchmark = (_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def read_back_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest their turns and the text under the loss."""
    chats = format_chats(turns).select(
        "conv_id", transcript(F.col("segments")).alias("text"), text_under_loss(F.col("segments")).alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of each document, and whether it exceeds a context of 1024."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, learnt from labels outside the held-out fifth."""
    documents, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_quality(documents, labels.where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences of 2048 ids."""
    documents = _table(spark, data_dir, "documents")
    packed = pack_documents(documents, tokenizer_path("byte_bpe_50k.json"), end_id=1, size=2048)
    ids = F.substring("ids", 4 * F.col("offset") + 1, 4 * F.col("length"))
    return packed.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def unrepeated_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier sequence of 20, and what stays."""
    cleaned = remove_repeated_sequences(_table(spark, data_dir, "documents"), size=20)
    return cleaned.select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their terms."""
    documents, benchmark = (_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return search_documents(documents, benchmark, k=20)
