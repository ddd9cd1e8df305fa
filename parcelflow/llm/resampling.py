"""Drawing documents that look like a target collection, by importance weights on hashed word runs.

A document's weight is the log ratio of how likely the target and the whole corpus are to hold its word runs.
Adding Gumbel noise to the weights and taking the highest sums draws documents without replacement, each with
a chance in proportion to its ratio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import ordered_positions
from ..sources.storage import cut_lineage
from .textarrays import Words, crc32, join_words, letters_digits, lower_ascii, text_bytes

BATCH = 1000  # texts looked at together
ACCURACY = 10_000  # of the sketch that brackets the cutoff


def run_buckets(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of each run of 1 to ``longest`` consecutive words, and the words of each text."""
    data, offsets = text_bytes(column)
    words = Words(lower_ascii(data), offsets, letters_digits())
    if longest > 1:  # a run is then one stretch of bytes, with one space between words
        words = Words(*text_bytes(join_words(words, np.ones(len(words), bool))), letters_digits())
    text, last = words.text_of(), words.ends_of_text()
    texts, codes = [], []
    for n in range(1, longest + 1):
        start = np.flatnonzero(np.arange(len(words)) + n <= last)
        texts.append(text[start])
        codes.append(crc32(words.data, words.start[start], words.end[start + n - 1]) % np.uint32(buckets))
    return np.concatenate(texts), np.concatenate(codes).astype(np.int64), np.diff(words.first)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Number of word runs in each bucket over the column ``text``; only these numbers reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH):
                _, codes, _ = run_buckets(batch.column(0).slice(low, BATCH), longest, buckets)
                total += np.bincount(codes, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    size, total, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (total + size) / ((s + 1.0) * (wanted + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's word runs."""
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH):
                part = batch.slice(low, BATCH)
                text, codes, words = run_buckets(part.column(1), longest, buckets)
                many = np.bincount(text, minlength=len(words))
                weight = np.bincount(text, gains[codes], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (words, many, weight))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel variable drawn from a hash of ``seed`` and the document's id."""
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(code, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


def cutoff_bracket(scores: DataFrame, drawn: int, total: int) -> tuple[int, int, int]:
    """Scores ``low`` and ``high`` between which the ``drawn``-th highest lies, and how many are above ``high``.

    A quantile sketch proposes the bracket and exact counts outside it decide.  If the cutoff is not inside, the
    bracket widens; at the widest it holds all scores.
    """
    share, reach = 1 - drawn / total, 2 / ACCURACY
    while True:
        low, high = scores.agg(F.percentile_approx(
            "score", [max(0.0, share - reach), min(1.0, share + reach)], ACCURACY)).first()[0]
        above, below = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < drawn <= total - below:
            return low, high, above
        reach *= 8


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             least: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least`` words, preferring those like ``target``.

    Both tables need a column ``text``.  Words are runs of letters and digits with A-Z in lower case, and all runs of
    1 to ``longest`` of them count.  Returns one row per document: ``doc_id``, ``n_words``, ``n_features`` (word
    runs), ``weight``, ``score`` (weight plus noise) and ``rank``, which is 1 for the highest score and null for
    documents that are not drawn.  Equal scores go by smaller ``doc_id``, those without an id last.

    A null or empty text has no words and weight 0.  Repeated rows are drawn one by one.  With an empty target all
    gains come from the corpus alone.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scores = cut_lineage(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise(seed)))
    known = scores.where(F.col("n_words") >= least)
    total = known.count()
    drawn = percent * total // 100
    if not drawn:
        return scores.withColumn("rank", F.lit(None).cast("bigint"))
    low, high, before = cutoff_bracket(known, drawn, total)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Only the bracket is sorted to find the cutoff; the documents above it are sorted for their ranks.
    inside = ordered_positions(known.where(F.col("score").between(low, high)), order, "place")
    above = ordered_positions(known.where(F.col("score") > high), order, "rank")
    place = F.col("place") + before
    return (above.unionByName(inside.withColumn("rank", F.when(place <= drawn, place)).drop("place"))
            .unionByName(scores.where((F.col("n_words") < least) | (F.col("score") < low)).withColumn(
                "rank", F.lit(None).cast("bigint"))))
