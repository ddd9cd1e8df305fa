"""Removal of long byte strings that the corpus holds more than once, by a depth-limited radix sort.

Suffixes are told apart only through the first ``window`` bytes: two suffixes that agree so far are a
repeated window.  Each pass sorts by one more digit and goes on only with groups that are still
larger than one.  Three things keep this far below one entry per byte:

* A digit is a 64-bit name of a stretch of bytes, so a pass compares a whole stretch at once.
* The first pass sorts a sample.  Every window contains an *anchor*, the stretch in it whose name is
  smallest; equal windows have equal anchors at the same place.  A window whose anchor occurs once
  is unique.
* Neighbouring windows with the same anchor form a *run*.  The second pass sorts whole runs: where a
  run occurs twice, so do all its windows.  The third pass finds anchors with several different
  runs, and only these runs' windows are sorted one by one in the last pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .questions import Corpus, answered, distinct, elsewhere, questions
from .textarrays import Runs, covered, keep_bytes, mix, string_array, text_bytes

PIECE = 4 << 20  # bytes hashed at a time; a longer text is a piece of its own
PLACE = np.uint64((1 << 28) - 1)
RUN = np.dtype([("at", "<i8"), ("windows", "<u2"), ("anchor", "<u2"), ("state", "u1")])
REPEATED, ASKS = 1, 2


def remove_repeated_bytes(docs: DataFrame, window: int = 400, spread: int = 65) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes; strings lie in one document and are judged on the input, so all
    copies go, the first one too, and overlaps within a document count.  ``spread`` is the number of
    places at which a window's anchor can start; a larger value means fewer anchors and longer runs.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept``, the remaining bytes.  These are binary, since a cut may fall inside a
    character.  A null text is empty; a text shorter than ``window`` keeps all.  Repeated rows count
    as copies of each other.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    corpus = Corpus(docs)
    ranges = corpus.ranges
    anchor = window - spread + 1
    names = mix(np.arange(1, 257, dtype=np.uint64))

    def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, Runs]]:
        """Stretches of whole texts with their hashes."""
        low = 0
        while low < len(offsets) - 1:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + PIECE, "right")) - 1)
            start, end = int(offsets[low]), int(offsets[high])
            if end - start >= window:
                yield start, end, Runs(names[data[start:end]])
            low = high

    def anchored(start: int, end: int, hashes: Runs, offsets: np.ndarray) -> np.ndarray:
        """Runs of a piece: windows in a row that have the same anchor."""
        best = (hashes.windows(anchor) & ~PLACE) | np.arange(end - start - anchor + 1, dtype=np.uint64)
        span = 1
        while 2 * span <= spread:
            best = np.minimum(best[:-span], best[span:])
            span *= 2
        if span < spread:
            best = np.minimum(best[:span - spread], best[spread - span:])
        place = (best & PLACE).astype(np.int64)
        cuts = offsets[(offsets > start) & (offsets < end)] - start
        whole = fits(cuts, len(place))
        new = whole.copy()
        new[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new)
        last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
        runs = np.zeros(len(first), RUN)
        runs["at"], runs["windows"], runs["anchor"] = start + first, last - first + 1, place[first] - first
        return runs

    def fits(cuts: np.ndarray, size: int) -> np.ndarray:
        """Flags of the windows that don't cross any of ``cuts``."""
        depth = np.zeros(size + window + 1, dtype=np.int32)
        np.add.at(depth, np.maximum(cuts - window + 1, 0), 1)
        np.add.at(depth, cuts, -1)
        return np.cumsum(depth)[:size] == 0

    def each(docs: pa.Table, runs: np.ndarray | None, of):
        """``of(hashes, runs, start)`` for the runs of each piece, joined; and the runs."""
        data, offsets = text_bytes(docs.column("text"))
        found, out = [np.zeros(0, RUN)], [np.empty(0, np.uint64)]
        for start, end, hashes in pieces(data, offsets):
            own = anchored(start, end, hashes, offsets) if runs is None else runs[
                np.searchsorted(runs["at"], start):np.searchsorted(runs["at"], end)]
            found.append(own)
            out.append(of(hashes, own, own["at"] - start))
        return np.concatenate(found), np.concatenate(out)

    def anchor_names(hashes: Runs, runs: np.ndarray, at: np.ndarray) -> np.ndarray:
        return hashes.hash(at + runs["anchor"], at + runs["anchor"] + anchor)

    def run_names(hashes: Runs, runs: np.ndarray, at: np.ndarray) -> np.ndarray:
        whole = hashes.hash(at, at + runs["windows"] + (window - 1))
        return mix(whole + runs["anchor"].astype(np.uint64) * np.uint64(65537) + runs["windows"])

    def window_starts(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
        count = runs["windows"].astype(np.int64)
        return np.repeat(at - np.cumsum(count) + count, count) + np.arange(count.sum())

    def window_names(hashes: Runs, runs: np.ndarray, at: np.ndarray) -> np.ndarray:
        asks = (runs["state"] & ASKS) > 0
        starts = window_starts(runs[asks], at[asks])
        return hashes.hash(starts, starts + window)

    def ask(docs: pa.Table, keys: np.ndarray, runs: np.ndarray | None, key_type: str = "<u8") -> pa.Table:
        values, _, count = distinct(keys)
        return questions(docs.column("block")[0].as_py(), values, count, ranges, key_type=key_type,
                         carry=None if runs is None else runs.tobytes())

    def anchors(docs: pa.Table) -> pa.Table:
        return ask(docs, each(docs, None, anchor_names)[1], None, "<u4")

    def whole_runs(docs: pa.Table, found: bytes, carry: bytes) -> pa.Table:
        runs, keys = each(docs, None, anchor_names)
        often = np.frombuffer(found, np.uint8)[distinct(keys)[1]] & 1
        runs = runs[often > 0]
        return ask(docs, each(docs, runs, run_names)[1], runs)

    def shared_anchors(docs: pa.Table, found: bytes, carry: bytes) -> pa.Table:
        runs = np.frombuffer(carry, RUN).copy()
        keys = each(docs, runs, run_names)[1]
        _, inverse, _ = distinct(keys)
        said = np.frombuffer(found, np.uint8)[inverse]
        one = np.zeros(len(runs), dtype=bool)  # the first of equal runs in this block
        one[np.unique(inverse, return_index=True)[1]] = True
        runs["state"] = (said & 1) * REPEATED + (((said & 1) == 0) | ((said & 2) > 0) & one) * ASKS
        asks = runs[(runs["state"] & ASKS) > 0]
        return ask(docs, each(docs, asks, anchor_names)[1], runs)

    def single_windows(docs: pa.Table, found: bytes, carry: bytes) -> pa.Table:
        runs = np.frombuffer(carry, RUN).copy()
        asks = np.flatnonzero(runs["state"] & ASKS)
        keys = each(docs, runs[asks], anchor_names)[1]
        several = np.frombuffer(found, np.uint8)[distinct(keys)[1]] & 1
        runs["state"][asks[several == 0]] &= 255 - ASKS
        runs = runs[runs["state"] > 0]
        return ask(docs, each(docs, runs, window_names)[1], runs)

    def last(docs: pa.Table, found: bytes, carry: bytes) -> pa.Table:
        data, offsets = text_bytes(docs.column("text"))
        runs = np.frombuffer(carry, RUN)
        keys = each(docs, runs, window_names)[1]
        often = np.frombuffer(found, np.uint8)[distinct(keys)[1]] & 1
        asks = runs[(runs["state"] & ASKS) > 0]
        single = window_starts(asks, asks["at"])[often > 0]
        whole = runs[(runs["state"] & REPEATED) > 0]
        gone = covered(np.concatenate([single, whole["at"]]), np.concatenate([
            np.full(len(single), window), whole["windows"].astype(np.int64) + (window - 1)]), len(data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        starts = offsets[:-1][offsets[:-1] < len(data)]
        begins[starts] = gone[starts]
        out, lengths = keep_bytes(data, offsets, ~gone)
        spans = np.concatenate([[0], np.cumsum(begins)])[offsets]
        size = np.diff(offsets)
        return pa.table({
            "doc_id": docs.column("doc_id"), "n_bytes": pa.array(size, pa.int64()),
            "n_removed": pa.array(size - lengths, pa.int64()), "n_spans": pa.array(np.diff(spans), pa.int64()),
            "kept": string_array(out, lengths, binary=True)})

    asked = answered(corpus.first(anchors), elsewhere, key_type="<u4")
    for step in (whole_runs, shared_anchors, single_windows):
        asked = answered(corpus.then(asked, step), elsewhere)
    return corpus.then(asked, last, f"doc_id {corpus.id_type}, n_bytes bigint, n_removed bigint, "
                                    "n_spans bigint, kept binary")
