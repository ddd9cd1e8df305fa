"""Removal of long word sequences that the corpus holds more than once, by level-wise doubling.

A window of words can only be repeated if the shorter windows inside it are.  The first level asks
which short windows occur more than once anywhere; only where two of them meet is a window of twice
the length formed and asked about, until the wanted length is reached or no candidate is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .questions import Corpus, answered, distinct, elsewhere, questions
from .textarrays import Runs, Words, covered, join_words, not_space, text_bytes

SHORTEST = 16


def level_lengths(window: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths of the levels, each at most twice the one before."""
    lengths = [window]
    while lengths[0] >= 2 * shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def remove_repeated_words(docs: DataFrame, window: int = 35, shortest: int = SHORTEST) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    Words are separated by ASCII white space and compared as they are.  Windows lie in one document
    and are judged on the input, so all copies go, the first one too.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space.

    A null or empty text has no words; a document shorter than a window keeps all.  Repeated rows
    count as copies of each other.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    corpus = Corpus(docs)
    levels, ranges = level_lengths(window, shortest), corpus.ranges
    widths = ["<u4"] * (len(levels) - 1) + ["<u8"]  # only the last answer has to be exact

    def fits(words: Words, length: int) -> np.ndarray:
        return np.arange(len(words)) + length <= words.ends_of_text()

    def keys_of(words: Words, starts: np.ndarray, length: int):
        hashes = Runs(words.hash).windows(length)
        return distinct(hashes[starts])

    def ask(docs: pa.Table, level: int, candidates: np.ndarray, words: Words) -> pa.Table:
        keys, _, count = keys_of(words, np.flatnonzero(candidates), levels[level])
        carry = np.packbits(candidates).tobytes() if level else None
        return questions(docs.column("block")[0].as_py(), keys, count, ranges,
                         key_type=widths[level], carry=carry)

    def repeated(words: Words, level: int, found: bytes, carry: bytes) -> np.ndarray:
        """Starts of the windows of a level that occur more than once."""
        out = fits(words, levels[level]) if not level else np.unpackbits(
            np.frombuffer(carry, np.uint8), count=len(words)).astype(bool)
        starts = np.flatnonzero(out)
        _, inverse, _ = keys_of(words, starts, levels[level])
        out[starts] = (np.frombuffer(found, np.uint8) & 1).astype(bool)[inverse]
        return out

    def first(docs: pa.Table) -> pa.Table:
        words = Words(*text_bytes(docs.column("text")), not_space())
        return ask(docs, 0, fits(words, levels[0]), words)

    def double(level: int):
        def run(docs: pa.Table, found: bytes, carry: bytes) -> pa.Table:
            words = Words(*text_bytes(docs.column("text")), not_space())
            short = repeated(words, level - 1, found, carry)
            shift = levels[level] - levels[level - 1]
            both = np.zeros(len(words), dtype=bool)
            both[:max(0, len(words) - shift)] = short[:-shift] & short[shift:]
            return ask(docs, level, both & fits(words, levels[level]), words)
        return run

    def last(docs: pa.Table, found: bytes, carry: bytes) -> pa.Table:
        words = Words(*text_bytes(docs.column("text")), not_space())
        starts = np.flatnonzero(repeated(words, len(levels) - 1, found, carry))
        gone = covered(starts, window, len(words))
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        return pa.table({
            "doc_id": docs.column("doc_id"), "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()), "kept": join_words(words, ~gone)})

    asked = corpus.first(first)
    for level in range(1, len(levels)):
        asked = corpus.then(answered(asked, elsewhere, key_type=widths[level - 1]), double(level))
    return corpus.then(answered(asked, elsewhere, key_type=widths[-1]), last,
                       f"doc_id {corpus.id_type}, n_words bigint, n_removed bigint, kept string")
