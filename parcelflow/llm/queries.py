"""The corpus operators applied to whole tables.

Each function takes a session and a folder with one Parquet table per name and returns one row per
document or conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage
from .jaccard import similar_groups
from .language_model import score_texts
from .mixing import mix_sources
from .phrases import build_index, find_phrases
from .quality import judge_quality
from .repeated_bytes import remove_repeated_bytes
from .repeated_lines import drop_repeated_lines
from .repeated_words import remove_repeated_words
from .resampling import resample
from .shards import shard_documents
from .toxicity import draw_labels, fit_toxicity, score_toxicity

TOXIC = 0.7  # score from which a document counts as toxic


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on each document, with the counts behind it."""
    return judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(table(spark, folder, "documents"), ngram=3, percent=90)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words found in each document."""
    found = find_phrases(build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing strings of 400 bytes that occur more than once leaves of each document."""
    return remove_repeated_bytes(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing windows of 35 words that occur more than once leaves of each document."""
    return remove_repeated_words(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with target weights takes from each document."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def fold(rows: int) -> Column:
    """Remainder that deals documents into ``rows`` folds by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % rows


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """Model from labelled documents, one fold of three left out for evaluation.

    The sample is drawn from the labels alone, so only its few thousand texts are fetched.
    """
    usable = labels.where(fold(3) != 1)
    seen = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    texts = docs.select("doc_id", "text").join(F.broadcast(draw_labels(usable)), "doc_id")
    return fit_toxicity(cut_lineage(texts.select("text", "toxic")), odds=seen.get(1, 0) / max(1, seen.get(0, 0)))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, from a model of the labelled ones outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them."""
    return score_texts(table(spark, folder, "documents").withColumn("held_out", fold(10) == 0))


def sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document, with the bytes of both."""
    return shard_documents(table(spark, folder, "documents")).select("doc_id", "shard", "n_bytes", "shard_bytes")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark in its words."""
    ranked = resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, longest=1)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What dropping lines that an earlier document holds too leaves of each document."""
    return drop_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
