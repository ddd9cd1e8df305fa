"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams and a text the average of its words, so a misspelling that
was never seen still shares most of its vectors with the word that it hides.  Embeddings and the softmax
above them are trained together.  With two classes and averages below it, the trained model comes down
to one number for each n-gram, which is all that scoring needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .textarrays import Words, letters_digits, lower_ascii, mix, text_bytes

BUCKETS = 1 << 18
LENGTHS = (3, 4, 5)
SAMPLE_ROWS = 2500  # of each label
SAMPLE_BYTES = 16 << 20  # of text in the whole sample
BATCH = 1000  # texts scored at a time
SCALE = 100.0  # of the averages, which are small in long texts
DECAYS = (1e-3, 1e-4, 1e-5)  # of the weights, to choose from


class Bags:
    """Texts as bags of distinct words, and words as bags of n-gram buckets."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        data, offsets = text_bytes(column)
        words = Words(lower_ascii(data), offsets, letters_digits())
        _, shown, word = np.unique(words.hash, return_index=True, return_inverse=True)
        self.word, self.text, self.texts = word.astype(np.int32), words.text_of().astype(np.int32), len(offsets) - 1
        self.length = np.maximum(np.diff(words.first), 1)
        start, size = words.start[shown], words.end[shown] - words.start[shown]
        # Distinct words, each between two marks, in one array.
        room = size + 2
        begin = np.cumsum(room) - room
        flat = np.full(int(room.sum()) + 8, 1, np.uint8)
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        flat[np.repeat(begin + 1, size) + inner] = words.data[np.repeat(start, size) + inner]
        eight = np.ndarray(len(flat) - 7, "<u8", flat, strides=(1,))
        into = lambda names: (mix(names) % np.uint64(BUCKETS)).astype(np.int32)
        bucket, owner = [into(words.hash[shown] + np.uint64(7))], [np.arange(len(shown), dtype=np.int32)]
        del words, data, inner, word
        for n in LENGTHS:
            many = np.maximum(room - n + 1, 0)
            at = np.repeat(begin, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            bucket.append(into((eight[at] & np.uint64((1 << 8 * n) - 1)) + np.uint64(n << 56)))
            owner.append(np.repeat(np.arange(len(shown), dtype=np.int32), many))
        self.bucket, self.owner = np.concatenate(bucket), np.concatenate(owner)
        self.grams = np.bincount(self.owner, minlength=len(shown))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Average over each text's words of the average over their n-grams."""
        word = np.bincount(self.owner, weights[self.bucket], len(self.grams)) / self.grams
        return np.bincount(self.text, word[self.word], self.texts) / self.length


class Sample:
    """Labelled texts as the model sees them: each distinct word of a text once, with its share of the text."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        bags = Bags(texts)
        self.y, self.texts, self.grams = np.asarray(toxic, float), bags.texts, bags.grams
        pairs, many = np.unique(bags.text.astype(np.int64) * len(bags.grams) + bags.word, return_counts=True)
        self.text, self.word = np.divmod(pairs, max(1, len(bags.grams)))
        self.part = many / bags.length[self.text]
        del pairs, many
        present = np.bincount(bags.bucket, minlength=BUCKETS) > 0
        self.buckets, self.gram, self.owner = np.flatnonzero(present), (np.cumsum(present) - 1)[bags.bucket], bags.owner

    def up(self, weights: np.ndarray) -> np.ndarray:
        """Average of the n-grams' ``weights`` in each text."""
        word = np.bincount(self.owner, weights[self.gram], len(self.grams)) / self.grams
        return np.bincount(self.text, word[self.word] * self.part, self.texts)

    def down(self, texts: np.ndarray) -> np.ndarray:
        """Sum over all texts of a number of each text times each n-gram's share of it."""
        word = np.bincount(self.word, texts[self.text] * self.part, len(self.grams)) / self.grams
        return np.bincount(self.gram, word[self.owner], len(self.buckets))

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """How far each n-gram's weight moves in the fit, from the texts flagged in ``rows``.

        This is the likelihood ratio between one rate for each label and one rate for both, so an n-gram of few
        texts counts too if they are of one label; and rare n-grams reach as far as frequent ones.
        """
        count = []
        for label in (0, 1):
            own = np.bincount(self.word[(rows & (self.y == label))[self.text]], minlength=len(self.grams))
            count.append(np.bincount(self.gram, own[self.owner], len(self.buckets)))
        both, total = count[0] + count[1], max(1.0, count[0].sum() + count[1].sum())
        ratio = sum(c * np.log(np.maximum(c, 1) / np.maximum(both * (c.sum() / total), 1e-300)) for c in count)
        share = self.down(rows / max(1, rows.sum()))
        reach = np.maximum(ratio, 0) / np.sqrt(share + 1e-7)
        return reach / np.sqrt((reach ** 2 * share).sum() / max(share.sum(), 1e-300) + 1e-300)

    def weigh(self, rows: np.ndarray) -> np.ndarray:
        """Weights of the texts in ``rows`` with which both labels count alike."""
        toxic, clean = self.y * rows, (1 - self.y) * rows
        return 0.5 * (toxic / max(1, toxic.sum()) + clean / max(1, clean.sum()))

    def fit(self, rows: np.ndarray, decay: float, size: int, rounds: int, rate: float,
            seed: int) -> tuple[np.ndarray, float]:
        """Weights of the n-grams and a bias, from embeddings and a softmax trained together on ``rows``."""
        rng = np.random.default_rng(seed)
        embedding, top, bias = rng.normal(0, 0.1, (len(self.buckets), size)), rng.normal(0, 0.1, size), np.zeros(1)
        reach, share = SCALE * self.reach(rows), self.weigh(rows)
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (embedding, top, bias)]
        for step in range(1, rounds + 1):
            z = self.up(reach * (embedding @ top)) + bias
            miss = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - self.y) * share
            gram = reach * self.down(miss)
            slopes = (gram[:, None] * top + decay * embedding, gram @ embedding + decay * top, np.array([miss.sum()]))
            for p, slope, (mean, square) in zip((embedding, top, bias), slopes, state):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return reach * (embedding @ top), float(bias[0])


def train(texts: pa.Array, toxic: np.ndarray, size: int = 8, rounds: int = 60, rate: float = 0.05,
          seed: int = 1) -> tuple[np.ndarray, float]:
    """One number for each n-gram and a bias; both labels weigh alike in the fit.

    All n-grams of the texts take part.  What keeps the model from learning single texts is the decay of its
    weights, and that is the one which does best on every fourth text of each label when the others are fitted.
    """
    sample = Sample(texts, toxic)
    place = np.where(sample.y > 0, np.cumsum(sample.y > 0), np.cumsum(sample.y == 0))
    apart, decay = place % 4 == 2, DECAYS[0]
    if len(np.unique(sample.y[apart])) == 2:
        def loss(decay: float) -> float:
            weights, bias = sample.fit(~apart, decay, size, rounds, rate, seed)
            z = sample.up(weights) + bias
            return float((sample.weigh(apart) * np.logaddexp(0, np.where(sample.y > 0, -z, z))).sum())
        decay = min(DECAYS, key=loss)
    own, bias = sample.fit(np.ones(sample.texts, bool), decay, size, rounds, rate, seed)
    weights = np.zeros(BUCKETS, np.float32)
    weights[sample.buckets] = own
    return weights, bias


def draw_labels(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` rows of each value of ``toxic``, by hash of ``doc_id``: a bounded choice of what to read."""
    return _first_rows(labels.where("doc_id is not null").select("doc_id", "toxic"), F.xxhash64("doc_id"), "doc_id", rows=rows)


def _first_rows(labelled: DataFrame, *order: Column | str, rows: int) -> DataFrame:
    clean, toxic = (labelled.where(F.col("toxic") == k).orderBy(*order).limit(rows) for k in (0, 1))
    return clean.union(toxic)


def fit_toxicity(labelled: DataFrame, rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES,
                 odds: float | None = None) -> tuple[np.ndarray, float]:
    """Model from texts with a label (``text``, ``toxic`` 0 or 1).

    The fit runs in one task over a sample chosen by hash: at most ``rows`` different texts of each label, and no
    more of them once they reach half of ``size`` bytes.  The driver gets the finished model only.  ``odds`` are those of a toxic text among all, by default as
    in ``labelled``.  Rows without a text or a label are left out; without examples of both labels every text gets
    the same score, near the label that there is.
    """
    known = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    seen = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        return np.zeros(BUCKETS, np.float32), 10.0 if 1 in seen else -10.0
    drawn = _first_rows(known.distinct(), F.xxhash64("text"), "text", rows=rows).withColumn("draw", F.xxhash64("text"))
    earlier = Window.partitionBy("toxic").orderBy("draw", "text").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.octet_length("text")).over(earlier), F.lit(0))
    sample = drawn.withColumn("before", before).where(F.col("before") < size // 2)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches(batches)
        weights, bias = train(texts.column("text"), texts.column("toxic").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([bias])], ["weights", "bias"])

    fitted = (sample.select("draw", "text", "toxic").repartition(1).sortWithinPartitions("draw", "text")
              .mapInArrow(fit, "weights binary, bias double").collect()[0])
    return np.frombuffer(fitted.weights, np.float32), fitted.bias + float(np.log(odds or seen[1] / seen[0]))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a text is toxic; only ``text`` is looked at.

    A null or empty text gets the score of a text without telling words.  A column named ``score`` is replaced.
    """
    own = [c for c in docs.columns if c != "score"]
    weights, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH):
                part = batch.slice(low, BATCH)
                z = np.clip(Bags(part.column("text")).logits(weights) + bias, -500, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in own] + [pa.array(1 / (1 + np.exp(-z)))], [*own, "score"])

    schema = docs.select(*own, F.lit(0.0).alias("score")).schema
    return docs.select(*own).mapInArrow(run, schema)
