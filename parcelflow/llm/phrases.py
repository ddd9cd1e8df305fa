"""Phrase and proximity search in a corpus, for taking test items out of training data.

The index is positional and inverted: for each term, the places where it stands.  It is split by
documents, so every shard answers a phrase on its own and no posting travels.  A phrase is looked up
from its rarest term in the shard: that term's places, moved back by its offset, are the possible
starts, and each further term's list thins them out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import Words, covered, letters_digits, lower_ascii, text_bytes

SHARD_ROWS = 1000
QUERY_BYTES = 8 << 20  # text of test items that one search holds in memory
GAP = 1 << 12  # places left free between documents, so that no phrase crosses over
HITS = "array<struct<doc int, start int, length int, item string>>"


def build_index(docs: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Positional inverted index of ``docs`` (``doc_id``, ``text``): one row per shard.

    ``terms`` holds the hashes of the shard's distinct terms in order, ``counts`` the length of each
    term's list and ``places`` the lists; ``sizes`` has the number of words of each document.  It can be
    written as a table and searched many times.  A null or empty text is indexed with no words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, shard_rows):
                shard = batch.slice(low, shard_rows)
                data, offsets = text_bytes(shard.column("text"))
                words = Words(lower_ascii(data), offsets, letters_digits())
                order = np.argsort(words.hash, kind="stable")
                terms, counts = np.unique(words.hash[order], return_counts=True)
                places = (order + words.text_of()[order] * GAP).astype("<i8")
                ids = shard.column("doc_id")
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([np.diff(words.first).astype("<i8").tobytes()], pa.binary()),
                    pa.array([terms.tobytes()], pa.binary()),
                    pa.array([counts.astype("<i4").tobytes()], pa.binary()),
                    pa.array([places.tobytes()], pa.binary())],
                    names=["doc_ids", "sizes", "terms", "counts", "places"])

    return docs.select("doc_id", "text").mapInArrow(
        index, f"doc_ids array<{id_type}>, sizes binary, terms binary, counts binary, places binary")


class Phrases:
    """Windows of test items: hashes of their terms, their lengths and their items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = Words(*_lowered([t for _, t in items]), letters_digits())
        size = np.diff(words.first)
        count = np.where(size == 0, 0, np.maximum(size - window + 1, 1))
        self.item = np.repeat(np.arange(len(items)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = words.first[:-1][self.item] + within
        self.length = np.minimum(size[self.item], window)
        column = np.arange(window)
        self.real = column < self.length[:, None]
        padded = np.append(words.hash, np.uint64(0))
        self.terms = padded[np.where(self.real, start[:, None] + column, len(words))]
        self.names = pa.array([i for i, _ in items], pa.string())


def _lowered(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    return lower_ascii(data), offsets


def look_up(phrases: Phrases, terms: np.ndarray, counts: np.ndarray, places: np.ndarray,
            slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase, start)`` of each place where a phrase stands in the shard.

    With ``slop``, a term may stand up to that many words before or after its own place.
    """
    if not len(terms) or not len(phrases.item):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rank = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    here = (terms[rank] == phrases.terms) | ~phrases.real
    alive = np.flatnonzero(here.all(axis=1))
    rank, real = rank[alive], phrases.real[alive]
    order = np.argsort(np.where(real, counts[rank], np.iinfo(np.int32).max), axis=1, kind="stable")
    ends = np.cumsum(counts, dtype=np.int64)
    postings = (np.repeat(np.arange(len(terms)), counts) << 40) | places  # in order: list by list
    rare = rank[np.arange(len(alive)), order[:, 0]] if len(alive) else np.empty(0, np.int64)
    many = counts[rare].astype(np.int64)
    row = np.repeat(np.arange(len(alive)), many)
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(ends[rare] - many, many)
    start = places[at] - order[row, 0]
    for k in range(1, phrases.terms.shape[1]):
        column = order[row, k]
        used = real[row, column]
        low = (rank[row, column].astype(np.int64) << 40) | np.maximum(start + column - slop, 0)
        near = np.minimum(np.searchsorted(postings, low), len(postings) - 1)
        found = (postings[near] >= low) & (postings[near] <= low + 2 * slop)
        keep = found | ~used
        row, start = row[keep], start[keep]
    fits = start >= 0
    return alive[row[fits]], start[fits]


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0,
                 query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Occurrences of the windows of ``items`` (``item_id``, ``text``) in an index.

    A window is ``window`` words of an item in a row; a shorter item is one window.  With ``slop`` 0 the
    words must stand just so, else each may be off by ``slop`` places.  Items are searched in blocks of
    at most ``query_bytes`` of text (or one item), one after the other, so memory stays bounded however
    many there are.

    Returns one row per indexed document: ``doc_id``, ``n_words``, ``hit`` (for each stretch of words
    inside an occurrence its first word and length), ``n_hit`` (words inside) and ``items`` (ids of
    the items found, as sorted strings).  Items without words match nothing; an item without an id
    counts towards the words but isn't named.  Repeated items count once.
    """
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    asked = items.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / query_bytes))
    index = index.withColumn("hits", F.array().cast(HITS))

    def search(items: list[tuple[str | None, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = Phrases(items, window)
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1)
                    part = lambda name, kind: np.frombuffer(row.column(name)[0].as_py(), kind)
                    sizes, places = part("sizes", "<i8"), part("places", "<i8")
                    found, start = look_up(phrases, part("terms", "<u8"), part("counts", "<i4"), places, slop)
                    first = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * GAP
                    doc = np.searchsorted(first, start, side="right") - 1
                    begin = start - first[doc] if len(doc) else start
                    hits = pa.StructArray.from_arrays([
                        pa.array(doc, pa.int32()), pa.array(begin, pa.int32()),
                        pa.array(phrases.length[found], pa.int32()),
                        phrases.names.take(pa.array(phrases.item[found]))], ["doc", "start", "length", "item"])
                    before = row.column("hits").flatten()
                    hits = pa.concat_arrays([before.cast(hits.type), hits])
                    lists = pa.ListArray.from_arrays(pa.array([0, len(hits)], pa.int32()), hits)
                    yield pa.RecordBatch.from_arrays(
                        [lists if n == "hits" else row.column(n) for n in row.schema.names], row.schema.names)
        return run

    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for number in range(blocks):
        rows = asked.where(block == number).distinct().collect()
        index = index.mapInArrow(search([(r.item, r.text) for r in rows]), index.schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = np.frombuffer(batch.column("sizes")[i].as_py(), "<i8")
                hits = batch.column("hits").slice(i, 1).flatten()
                doc, start, length = (hits.field(k).to_numpy() for k in range(3))
                first = np.concatenate([[0], np.cumsum(sizes)])
                hit = covered(first[doc] + start, length.astype(np.int64), int(first[-1]))
                edge = np.zeros(len(hit) + 1, dtype=bool)
                edge[first] = True
                begin = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
                end = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
                owner = np.searchsorted(first, begin, side="right") - 1
                spans = pa.StructArray.from_arrays([
                    pa.array(begin - first[owner], pa.int32()), pa.array(end - begin, pa.int32())],
                    ["first", "length"])
                names: list[set[str]] = [set() for _ in sizes]
                for d, name in set(zip(doc.tolist(), hits.field(3).to_pylist())):
                    if name is not None:
                        names[d].add(name)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_ids").slice(i, 1).flatten(), pa.array(sizes, pa.int64()),
                    pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[first]), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32()), spans),
                    pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                    names=["doc_id", "n_words", "n_hit", "hit", "items"])

    return index.select("doc_ids", "sizes", "hits").mapInArrow(
        report, f"doc_id {id_type}, n_words bigint, n_hit bigint, hit array<struct<first int, length int>>, "
                "items array<string>")
