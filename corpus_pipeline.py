"""Preparation of a training corpus, from raw documents to shards.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps, with the columns that
they came with; the last one adds the shard of each document.  Between stages the documents are
written to shared storage, so a lost executor repeats one stage at most.

    python corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.jaccard import similar_groups
from parcelflow.llm.mixing import mixed_documents
from parcelflow.llm.phrases import build_index, find_phrases
from parcelflow.llm.queries import TOXIC, table, toxicity_model
from parcelflow.llm.shards import shard_documents
from parcelflow.llm.toxicity import score_toxicity
from parcelflow.sources.storage import cut_lineage

KEY = "_document_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject; documents without text stay."""
    model = toxicity_model(docs, table(spark, folder, "labels"))
    scored = score_toxicity(docs.withColumnRenamed("score", "_score"), model)
    return scored.where(F.col("score") < TOXIC).drop("score").withColumnRenamed("_score", "score").select(*docs.columns)


def row_key() -> Column:
    """Text that tells documents apart by id and text, so that rows without an id or with equal ids are judged singly.

    Keys sort by id, shorter ids first as numbers do, and those without an id come last.
    """
    number = F.col("doc_id").cast("string")
    return F.concat_ws(" ", F.coalesce(F.concat(F.lpad(F.length(number).cast("string"), 9, "0"), number), F.lit("~")),
                       F.coalesce(F.md5("text"), F.lit("-")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80 percent of their five-word shingles: the smallest id.

    Rows equal in id and text are one document, also where the id is null.
    """
    groups = similar_groups(docs.select(row_key().alias("doc_id"), "text"), ngram=5, percent=80)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(KEY)).distinct()
    return docs.withColumn(KEY, row_key()).join(copies, KEY, "left_anti").dropDuplicates([KEY]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no ten-word passage of a benchmark item stands."""
    index = build_index(docs.select(row_key().alias("doc_id"), "text"))
    leaks = find_phrases(index, table(spark, folder, "benchmark")).where("n_hit > 0")
    leaks = leaks.select(F.col("doc_id").alias(KEY)).distinct()
    return docs.withColumn(KEY, row_key()).join(leaks, KEY, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources come to their target weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = cut_lineage(docs)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).repartition("shard").write.partitionBy("shard").parquet(sys.argv[2])
