"""Questions that blocks of documents put to the whole corpus.

Many corpus jobs need one fact about each of a document's many windows: does this window occur
anywhere else, how often does this word occur.  A row per window would make the shuffle many times
larger than the corpus.  Here documents are dealt into blocks, and each block sends every
*distinct* key of its own once, packed with its neighbours into binary columns, to the range of keys
that it belongs to.  There the totals are formed and the answers go back to the block, in the order in
which the block asked.  A key that is common everywhere arrives at most once per block, so a hot
key is no hot task.

All steps are lazily planned: the shuffle that deals documents into blocks is the same in every
step, so Spark runs it once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 512
BLOCK_BYTES = 4 << 20  # of text in a block, on average
QUESTION = "range int, block int, keys binary, weights binary, carry binary"
ANSWER = "block int, range int, found binary, carry binary"


class Corpus:
    """Documents dealt into blocks, and the number of key ranges that fits their number.

    A block has about ``rows_per_block`` rows, or fewer where texts are long, so that it holds about
    ``bytes_per_block`` of text at most.

    ``docs`` needs the columns ``doc_id`` and ``text``; of the others only those in ``keep`` stay.
    """

    def __init__(self, docs: DataFrame, rows_per_block: int = BLOCK_ROWS, keep: tuple[str, ...] = (),
                 bytes_per_block: int = BLOCK_BYTES):
        rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
        self.blocks = max(1, math.ceil(rows / rows_per_block), math.ceil((size or 0) / bytes_per_block))
        self.ranges = max(64, self.blocks // 16)
        number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.blocks)).cast("int")
        self.docs = docs.select(number.alias("block"), "doc_id", "text", *keep)
        self.id_type = docs.schema["doc_id"].dataType.simpleString()

    def first(self, ask: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Questions of each block, before any answer."""
        return self.docs.groupBy("block").applyInArrow(lambda docs: ask(in_order(docs)), QUESTION)

    def then(self, answers: DataFrame, step: Callable, schema: str = QUESTION) -> DataFrame:
        """``step(docs, found, carry)`` for each block with the answers to its last questions."""
        def run(docs: pa.Table, back: pa.Table) -> pa.Table:
            return step(in_order(docs), *received(back))
        return (self.docs.groupBy("block").cogroup(answers.groupBy("block"))
                .applyInArrow(run, schema))


def in_order(docs: pa.Table) -> pa.Table:
    """Rows of a block in an order that does not depend on how they arrived."""
    return docs.take(pc.sort_indices(docs, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))


def questions(block: int, keys: np.ndarray, weights: np.ndarray, ranges: int, *,
              key_type: str = "<u8", weight_type: str = "u1", carry: bytes | None = None) -> pa.Table:
    """Rows that carry a block's ``keys`` (sorted, distinct) to their ranges.

    With ``key_type="<u4"`` only the lower half of each key travels: the range already tells the
    upper bits, so few different keys are taken for equal.
    """
    upper = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cut = np.searchsorted(upper, np.arange(ranges + 1))
    used = np.flatnonzero(np.diff(cut))
    key_bytes = keys.astype(key_type).tobytes()
    weight_bytes = weights.astype(weight_type).tobytes()
    k, w = np.dtype(key_type).itemsize, np.dtype(weight_type).itemsize
    rows = [(int(r), key_bytes[cut[r] * k:cut[r + 1] * k], weight_bytes[cut[r] * w:cut[r + 1] * w])
            for r in used] or [(block % ranges, b"", b"")]
    carried: list[bytes | None] = [None] * len(rows)
    carried[block % len(rows)] = carry  # spread over the ranges
    return pa.table({
        "range": pa.array([r for r, _, _ in rows], pa.int32()),
        "block": pa.array([block] * len(rows), pa.int32()),
        "keys": pa.array([x for _, x, _ in rows], pa.binary()),
        "weights": pa.array([x for _, _, x in rows], pa.binary()),
        "carry": pa.array(carried, pa.binary()),
    })


def answered(asked: DataFrame, answer: Callable[..., np.ndarray], *,
             key_type: str = "<u8", weight_type: str = "u1") -> DataFrame:
    """``answer(group, weights, first, block)`` for all questions of a range, sent back to the blocks.

    ``group`` numbers equal keys alike, ``weights`` are those sent along, ``first`` flags one question of
    each group, that of the lowest block, and ``block`` tells who asked.
    """
    def run(rows: pa.Table) -> pa.Table:
        rows, keys, weights = opened(rows, key_type, weight_type)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = ordered[1:] != ordered[:-1]
        group = np.empty(len(keys), dtype=np.int32)
        group[order] = np.cumsum(fresh, dtype=np.int32) - 1
        first = np.zeros(len(keys), dtype=bool)
        first[order[fresh]] = True
        asked_by = np.repeat(rows.column("block").to_numpy(), keys_sent(rows, key_type))
        return replies(rows, answer(group, weights, first, asked_by), key_type)
    return asked.groupBy("range").applyInArrow(run, ANSWER)


def opened(rows: pa.Table, key_type: str, weight_type: str) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The questions to a range in the order of their blocks, with all their keys and weights."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("block", "ascending")]))
    join = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    return rows, join("keys", key_type), join("weights", weight_type)


def keys_sent(rows: pa.Table, key_type: str) -> np.ndarray:
    return pc.binary_length(rows.column("keys")).to_numpy() // np.dtype(key_type).itemsize


def replies(rows: pa.Table, found: np.ndarray, key_type: str) -> pa.Table:
    """What was ``found`` for each key of :func:`opened` questions, as rows that go back to the blocks."""
    ends = np.cumsum(keys_sent(rows, key_type)) * found.dtype.itemsize
    data = found.tobytes()
    out = [data[low:high] for low, high in zip([0, *ends[:-1]], ends)]
    return pa.table({"block": rows.column("block"), "range": rows.column("range"),
                     "found": pa.array(out, pa.binary()), "carry": rows.column("carry")})


def totals(group: np.ndarray, weights: np.ndarray, first: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Sum of the weights of each question's key."""
    if not len(group):
        return np.empty(0, np.int64)
    return np.bincount(group, weights)[group].astype(np.int64)


def elsewhere(group: np.ndarray, weights: np.ndarray, first: np.ndarray, block: np.ndarray) -> np.ndarray:
    """1 where the key occurs at least twice in the corpus, plus 2 on one question of each key."""
    if not len(group):
        return np.empty(0, np.uint8)
    often = np.bincount(group, weights)[group] >= 2
    return often.astype(np.uint8) + 2 * first.astype(np.uint8)


def first_holder(group: np.ndarray, weights: np.ndarray, first: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The first row that holds the key, as :func:`row_number` counts, or 0 where no other block has it.

    Here the weights are the rows' places in their blocks.
    """
    holder = np.zeros(int(group.max(initial=-1)) + 1, np.int64)
    holder[group[first]] = row_number(block[first].astype(np.int64), weights[first])
    return np.where(np.bincount(group, minlength=len(holder))[group] > 1, holder[group], 0)


def row_number(block: np.ndarray | int, place: np.ndarray) -> np.ndarray:
    """Number from 1 of the row at ``place`` of an ordered block."""
    return (block << 24) + place.astype(np.int64) + 1


def received(back: pa.Table) -> tuple[bytes, bytes]:
    """A block's answers in the order of its keys, and what it carried along."""
    back = back.take(pc.sort_indices(back, sort_keys=[("range", "ascending")]))
    found = b"".join(back.column("found").to_pylist())
    carry = b"".join(x for x in back.column("carry").to_pylist() if x)
    return found, carry


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the index of each key among them, and 1 or 2 occurrences."""
    values, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    return values, inverse, np.minimum(count, 2)
