"""Groups of spelling variants in the vocabulary of a text corpus.

Two words are near if one inserted, deleted or replaced character turns one into the other.  That edit leaves the
first or the second half of a word as it is.  So each word is looked up by either half exactly, and from there on
across the other half with one error.  The lookup runs in an index of all suffixes of the vocabulary: matching one
more character narrows the range of suffixes that begin with what was matched so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage
from .textarrays import Words, lower_ascii, not_space, string_array, text_bytes

BATCH = 1000  # texts looked at together
CELL_WORDS = 50_000  # words in one index, about
ASKED = 1 << 13  # words looked up together
RATIO = 10  # how much more frequent the usual form of a word is


def latin_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, and their numbers of letters."""
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    lead = data == 0xC3  # first byte of the letters from U+00C0 to U+00FF
    letter = ((data >= 97) & (data <= 122)) | lead
    letter[1:] |= lead[:-1]
    words = Words(np.where(letter, data, 32).astype(np.uint8), offsets, not_space())
    leads = np.concatenate([[0], np.cumsum(lead)])
    return words, words.end - words.start - (leads[words.end] - leads[words.start])


def vocabulary(docs: DataFrame, shortest: int, often: int) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least ``shortest`` letters that occur ``often``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH):
                words, letters = latin_words(batch.column(0).slice(low, BATCH))
                long = letters >= shortest
                start, size = words.start[long], (words.end - words.start)[long]
                at = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
                seen = pc.value_counts(string_array(words.data[at], size))
                yield pa.RecordBatch.from_arrays(seen.flatten(), ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= often)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in their order, by doubling the length that is compared."""
    rank, known, size = text.astype(np.int64), 1, len(text)
    while True:
        then = np.zeros(size, np.int64)
        then[:-known] = rank[known:] + 1
        both = rank * (size + 256 + int(text.max())) + then
        order = np.argsort(both, kind="stable")
        both = both[order]
        rank[order] = np.concatenate([[0], np.cumsum(both[1:] != both[:-1])])
        known *= 2
        if rank[order[-1]] == size - 1 or known >= size:
            return order


class SuffixIndex:
    """Distinct words, each between two marks, searched from the last letter to the first.

    A range of suffixes is a pair ``low``, ``high`` of ranks.  The letters that stand before the suffixes, sorted
    with their ranks, tell where the range moves when one more letter is put in front.
    """

    def __init__(self, words: list[str]):
        marked = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), "<u4")
        letters, self.text = np.unique(marked, return_inverse=True)
        self.letters, self.size = len(letters), len(marked)
        self.marks = np.flatnonzero(self.text == 0)
        self.order = suffix_order(self.text)
        before = self.text[self.order - 1]
        by = np.argsort(before, kind="stable")
        self.moves = before[by] * self.size + by

    def before(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.moves, letter * self.size + rank)

    def near(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked word and one that is near it and has the same last ``exact`` letters, each pair once."""
        who, at = asked, self.marks[asked + 1] - 1
        low, high = np.zeros(len(who), np.int64), np.full(len(who), len(self.marks), np.int64)
        for k in range(int(exact.max(initial=0))):
            on = np.flatnonzero(exact > k)
            letter = self.text[at[on]]
            low[on], high[on] = self.before(letter, low[on]), self.before(letter, high[on])
            at[on] -= 1
        spent = tuple(np.empty(0, np.int64) for _ in range(4))  # lookups that have used their one error
        found = []
        while len(who) or len(spent[0]):
            # A range with one suffix holds the word itself only.
            more = high - low > 1
            who, at, low, high = who[more], at[more], low[more], high[more]
            letter = self.text[at]
            every = np.arange(1, self.letters)
            lows, highs = self.before(every, low[:, None]), self.before(every, high[:, None])
            row, column = np.nonzero((highs > lows) & (every != letter[:, None]))
            extra = who[row], at[row], lows[row, column], highs[row, column]
            other = letter[row] > 0
            replaced = extra[0][other], extra[1][other] - 1, extra[2][other], extra[3][other]
            # Of several equal letters in a row, the first one counts as the missing one.
            missing = (letter > 0) & (self.text[at - 1] != letter)
            left_out = who[missing], at[missing] - 1, low[missing], high[missing]

            one, place, first, last = (np.concatenate(parts) for parts in zip(spent, extra, replaced, left_out))
            sign = self.text[place]
            first, last = self.before(sign, first), self.before(sign, last)
            alive = last > first
            done = alive & (sign == 0)
            found.append((one[done], np.searchsorted(self.marks, self.order[first[done]])))
            alive &= ~done
            spent = one[alive], place[alive] - 1, first[alive], last[alive]

            on = letter > 0
            who, at, low, high = who[on], at[on] - 1, self.before(letter[on], low[on]), self.before(letter[on], high[on])
        return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (asked[:0], asked[:0])


def look_up(cell: pa.Table) -> pa.Table:
    """Near words of one cell: for each asked ``word`` how many, and the most frequent one."""
    from_end = cell.column("from_end")[0].as_py()
    cell = cell.group_by("word").aggregate([("n", "max"), ("asked", "max"), ("indexed", "max")]).sort_by("word")
    words, n = cell.column("word").to_pylist(), cell.column("n_max").to_numpy()
    asked, indexed = cell.column("asked_max").to_numpy(), cell.column("indexed_max").to_numpy()
    spelt = words if from_end else [w[::-1] for w in words]
    index = SuffixIndex(spelt)
    letters = np.diff(index.marks) - 1
    exact = letters - letters // 2 if from_end else letters // 2
    out = []
    who = np.flatnonzero(asked)
    for start in range(0, len(who), ASKED):
        some = who[start:start + ASKED]
        a, b = index.near(some, exact[some])
        fits = indexed[b] > 0
        if not from_end:  # pairs that agree in both halves are found from the end
            fits &= np.fromiter((not spelt[y].startswith(spelt[x][:len(spelt[x]) - exact[x]]) for x, y in zip(a, b)), bool, len(a))
        a, b = a[fits], b[fits]
        order = np.lexsort((b, -n[b], a))
        a, b = a[order], b[order]
        one, best, many = np.unique(a, return_index=True, return_counts=True)
        out.append((one, b[best], many))
    one, best, many = (np.concatenate(parts) for parts in zip(*out)) if out else 3 * (np.empty(0, np.int64),)
    pick = lambda places: cell.column("word").take(pa.array(places, pa.int64())).combine_chunks()
    return pa.table({"word": pick(one), "n_near": pa.array(many, pa.int64()),
                     "near": pick(best), "near_n": pa.array(n[best], pa.int64())})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word ``near`` with ``near_n``, for words that have any.

    Each word goes to the cells of its first and of its last half, and to those in which a word with one letter more
    or less would look for it.  Words that share a half meet in one cell; when they are more than ``cell_words``, they
    are dealt into parts and a cell holds two of these, so that no task gets them all.
    """
    size = F.char_length("word")
    half = lambda more, end: (F.ceil((size + more) / 2) if end else F.floor((size + more) / 2)).cast("int")
    halves = F.array_distinct(F.array(*[F.struct(F.lit(end).alias("from_end"), half(more, end).alias("size"))
                                        for end in (True, False) for more in (-1, 0, 1)]))
    routed = words.select("word", "n", F.explode(halves).alias("half")).select(
        "word", "n", "half.from_end", F.when(F.col("half.from_end"), F.right("word", "half.size"))
        .otherwise(F.left("word", "half.size")).alias("key"),
        (F.col("half.size") == F.when(F.col("half.from_end"), half(0, True)).otherwise(half(0, False))).cast("int").alias("own"))
    routed = cut_lineage(routed)
    cells = math.ceil(routed.count() / cell_words) or 1
    large = (routed.groupBy("from_end", "key").agg(F.count("*").alias("size")).where(F.col("size") > cell_words)
             .select("from_end", "key", F.ceil(F.col("size") / cell_words).cast("int").alias("parts")))
    dealt = routed.join(large, ["from_end", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    paired = dealt.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    role = lambda first, second, asked, indexed: F.struct(
        F.col(first).alias("first"), F.col(second).alias("second"), asked.alias("asked"), F.lit(indexed).alias("indexed"))
    roles = F.when(F.col("parts") == 1, F.array(role("part", "other", F.col("own"), 1))).otherwise(F.array(
        role("part", "other", F.lit(0), 1), role("other", "part", F.col("own"), 0)))
    placed = paired.withColumn("role", F.explode(roles)).select(
        "from_end", "word", "n", "role.asked", "role.indexed",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("key"), F.lit(cells)))
        .otherwise(F.xxhash64("key", "role.first", "role.second")).alias("cell"))
    found = placed.groupBy("from_end", "cell").applyInArrow(look_up, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def spelling_variants(docs: DataFrame, shortest: int = 7, often: int = 2, ratio: int = RATIO,
                      cell_words: int = CELL_WORDS) -> DataFrame:
    """Each word of the column ``text`` with the usual form that it is a variant of.

    Words are runs of Latin letters in lower case (A-Z only) with at least ``shortest`` letters and ``often``
    occurrences.  Returns ``word``; ``form``, its most frequent near word (of equals the first in code-point order)
    if that occurs at least ``ratio`` times as often, else null; ``root``, the end of the chain of forms or the word
    itself; ``n``, its occurrences; ``n_near``, its number of near words; and ``form_n``, the form's occurrences.

    Null and empty texts hold no words; repeated rows count as often as they occur; other columns are ignored.
    """
    words = cut_lineage(vocabulary(docs, shortest, often))
    usual = F.col("near_n") >= ratio * F.col("n")
    formed = cut_lineage(words.join(near_words(words, cell_words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")))
    # Each round doubles the length of chain that is known; counts grow with each link, so chains end.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = cut_lineage(links.join(ahead, "root", "left"))
        links = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            break
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
