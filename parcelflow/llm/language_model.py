"""Scores of texts under a hierarchical Pitman-Yor language model of the corpus.

Every word of the corpus is a context with a restaurant of its own, in which the words that follow it are
seated at tables.  Each table sends one customer to the parent restaurant, which all contexts share and
whose own parent is an even choice among all words.  How many tables there are is sampled by Gibbs sweeps,
and the probabilities are averaged over the samples.

All of this lives in Spark tables that grow with the corpus.  Pairs of neighbouring words are dealt into squares by
both words, so that a square knows few of either and no frequent word fills one.  In each sweep the squares ask
the ranges of words about theirs.  Customers who are alone with their dish in a restaurant always have one table,
so pairs that occur once are only counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage, discard
from .questions import ANSWER, QUESTION, Corpus, opened, questions, received, replies
from .textarrays import Words, lower_ascii, not_space, text_bytes

STRENGTH = 1.0  # concentration of every restaurant
BURN_IN = 2  # sweeps before the first sample
SAMPLES = 3
BLOCK = 4096, 8 << 20  # rows and bytes of text that are scored together
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and as a context for the start
#: A pair that occurs more than once: its count, its tables, and their sum over the samples.
PAIR = np.dtype([(c, "<u4") for c in ("context", "word", "n", "tables", "sampled")])
#: What a square tells about a word when it opens: pairs that end in it, those of them that occur once, and such pairs after it.
OPENING = np.dtype([(c, "<u4") for c in ("contexts", "alone", "alone_after")])
#: What it tells in a sweep: tables at which the word is the dish, and tables in the word's own restaurant.
TABLES = np.dtype([("dish", "<u4"), ("own", "<u4")])
#: What it learns in return: the word's discounted customers in the parent, and all tables of its restaurant.
SEATED = np.dtype([("above", "<f4"), ("own", "<u4")])
#: A block's word: its count, and its place in its range.
PLACE = np.dtype([("n", "<u4"), ("at", "<u4")])
#: Sizes of records in the binary columns of a block's questions, and of a square's first ones.
ASKED, OPENED = {"keys": 8, "weights": 4}, {"keys": 4, "weights": OPENING.itemsize, "carry": PAIR.itemsize}
#: Answers, and rows of ``block`` -1 with the words of a range and their ``sums``.
HALL = ANSWER + ", sums array<bigint>"


def about_word() -> np.dtype:
    """What a block learns about a word: its count, and for each sample its tables as a context and its chance in the parent."""
    return np.dtype([("n", "<u4"), ("own", "<f4", SAMPLES), ("parent", "<f4", SAMPLES)])


def word_room() -> np.dtype:
    """A word in its range; ``own`` and ``parent`` hold tables and discounted customers in each sample."""
    return np.dtype([("name", "<u4"), *OPENING.descr, ("tables", "<u4"), ("own", "<f4", SAMPLES), ("parent", "<f4", SAMPLES)])


def words_of(column: pa.Array | pa.ChunkedArray) -> Words:
    data, offsets = text_bytes(column)
    return Words(lower_ascii(data), offsets, not_space())


def tokens_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, context's hash and text of each token, the end of each text included."""
    words = words_of(column)
    texts = len(words.first) - 1
    text = np.repeat(np.arange(texts), np.diff(words.first) + 1)
    token = np.full(len(text), END)
    token[np.arange(len(words)) + words.text_of()] = words.hash  # leaves room for one end in each text
    return token, np.concatenate([[END], token[:-1]])[:len(token)], text


def pair_keys(context: np.ndarray, word: np.ndarray, ranges: int) -> np.ndarray:
    """One key for two names of 32 bits.  ``ranges``, a power of 4, cuts such keys into squares of contexts and words."""
    side = np.uint64(ranges.bit_length() // 2)
    rest = np.uint64(32) - side
    context, word = context.astype(np.uint64), word.astype(np.uint64)
    low = (np.uint64(1) << rest) - np.uint64(1)
    return ((((context >> rest) << side | word >> rest) << rest | context & low) << rest) | word & low


def names_of(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Context and word of :func:`pair_keys`."""
    side = np.uint64(ranges.bit_length() // 2)
    rest = np.uint64(32) - side
    low, high = (np.uint64(1) << rest) - np.uint64(1), (np.uint64(1) << side) - np.uint64(1)
    context = (keys >> (np.uint64(64) - side)) << rest | (keys >> rest) & low
    return context.astype(np.uint32), (((keys >> (rest + rest)) & high) << rest | keys & low).astype(np.uint32)


def seat(customers: np.ndarray, tables_beside: np.ndarray, parent: np.ndarray, discount: float,
         rng: np.random.Generator) -> np.ndarray:
    """Tables at which each dish's customers sit after seating them anew, given all other dishes.

    A customer opens a table with the chance that the process gives it; the large crowds are seated in steps
    of a twentieth of those who sit already, within which that chance hardly moves.
    """
    tables = np.minimum(customers, 1).astype(float)
    sitting = tables.copy()
    left = np.flatnonzero(customers > 1)
    while len(left):
        n, t = sitting[left], tables[left]
        opens = (STRENGTH + discount * (tables_beside[left] + t)) * parent[left]
        come = np.minimum(np.maximum(1, n // 20), customers[left] - n)
        tables[left] += rng.binomial(come.astype(np.int64), opens / (opens + n - discount * t))
        sitting[left] += come
        left = left[sitting[left] < customers[left]]
    return tables


def by_byte(rows: pa.Table, sizes: dict[str, int], back: bool = False) -> pa.Table:
    """``rows`` with the first bytes of all records of a column before all second ones and so on, or put ``back``.

    Neighbouring records are alike in their upper bytes, so this makes shuffles and copies about half as large.
    """
    for name, size in sizes.items():
        shape = (size, -1) if back else (-1, size)
        turned = [x and np.frombuffer(x, np.uint8).reshape(shape).T.tobytes() for x in rows.column(name).to_pylist()]
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(turned, pa.binary()))
    return rows


def discount_of(once: int, twice: int) -> float:
    """Discount that suits the numbers of things counted once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once + twice else 0.5


def ask_words(square: int, pairs: np.ndarray, told: np.dtype, ranges: int, word: dict, context: dict, carry: bytes) -> pa.Table:
    """Questions of a square about all words of ``pairs``, with sums of what it tells of them as ``word`` and as ``context``."""
    names, at = np.unique(np.concatenate([pairs["word"], pairs["context"]]), return_inverse=True)
    weights = np.zeros(len(names), told)
    for side, values in ((at[:len(pairs)], word), (at[len(pairs):], context)):
        for column, value in values.items():
            weights[column] = np.bincount(side, value, len(names))
    keys = names.astype(np.uint64)
    return questions(square, keys << np.uint64(32) | keys, weights, ranges, key_type="<u4", weight_type=told, carry=carry)


def open_square(square: int, pairs: np.ndarray, ranges: int) -> pa.Table:
    """First questions of a square, which from then on carries only its pairs that occur more than once."""
    alone = pairs["n"] == 1
    asked = ask_words(square, pairs, OPENING, ranges, {"contexts": np.ones(len(pairs)), "alone": alone}, {"alone_after": alone},
                      pairs[~alone].tobytes())
    return by_byte(asked, OPENED)


@dataclass
class Model:
    """``hall``: answers to the last sweep, which carry the pairs, and the words.  ``parents``: customers of the parent and
    chance of a new word in it, for each sample."""

    hall: DataFrame
    discount: float
    parents: list[tuple[float, float]]

    @property
    def unseen(self) -> list[float]:
        return [new for _, new in self.parents]

    def stored(self, ranges: int) -> DataFrame:
        """``range`` and ``data``: the words of each range, and numbered after them the pairs of each square."""
        return (self.hall.where("block < 0").select("range", F.col("found").alias("data"))
                .union(self.hall.where("block >= 0 and carry is not null").select(F.col("block") + ranges, "carry")))

    @property
    def words(self) -> DataFrame:
        """``name``, and for each sample its ``tables`` as a context and its chance in the ``parent``."""
        kind, parents = word_room(), np.array(self.parents)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch.column("found").to_pylist():
                    room = np.frombuffer(data, kind)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(room["name"].astype(np.int32)),
                         pa.array(list(room["own"]), pa.list_(pa.float32())),
                         pa.array(list(chance_above(room["parent"], parents).astype("<f4")), pa.list_(pa.float32()))],
                        ["name", "tables", "parent"])
        return self.hall.where("block < 0").mapInArrow(rows, "name int, tables array<float>, parent array<float>")

    @property
    def pairs(self) -> DataFrame:
        """``context``, ``word`` and mean ``tables`` of pairs that occur more than once."""
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch.column("carry").to_pylist():
                    pairs = np.frombuffer(data, PAIR)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pairs["context"].astype(np.int32)), pa.array(pairs["word"].astype(np.int32)),
                         pa.array(pairs["sampled"] / SAMPLES)], ["context", "word", "tables"])
        return self.hall.where("block >= 0 and carry is not null").mapInArrow(rows, "context int, word int, tables double")


def chance_above(customers: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Chance in the parent of words with so many discounted customers there."""
    return customers / (STRENGTH + parents[:, 0]) + parents[:, 1]


def sample_restaurants(counts: DataFrame, ranges: int = 64, seed: int = 1) -> Model:
    """Gibbs samples of the seating for pairs of neighbours (``context``, ``word``, ``n``), each pair once."""
    def run(rows: pa.Table) -> pa.Table:
        pairs = np.zeros(len(rows), PAIR)
        for column in ("context", "word", "n"):
            pairs[column] = rows.column(column).to_numpy()
        return open_square(rows.column("square")[0].as_py(), pairs, ranges)

    once, twice = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    square = F.pmod(F.hash("context", "word"), F.lit(ranges)).alias("square")
    return sample_squares(counts.select(square, "context", "word", "n").groupBy("square").applyInArrow(run, QUESTION),
                          discount_of(once, twice), ranges, seed)


def sample_squares(asked: DataFrame, discount: float, ranges: int, seed: int = 1) -> Model:
    """Gibbs samples of the seating, from the first questions of all squares (see :func:`open_square`)."""
    kind = word_room()

    def hall(rows: pa.Table, found: np.ndarray, room: np.ndarray, at: int, sums: list[int]) -> pa.Table:
        out = replies(rows, found, "<u4")
        out = out.append_column("sums", pa.nulls(len(out), pa.list_(pa.int64())))
        return pa.concat_tables([out, pa.table([[-1], [at], [room.tobytes()], [None], [sums]], schema=out.schema)])

    def found_words(rows: pa.Table) -> pa.Table:
        rows, names, told = opened(by_byte(rows, OPENED, back=True), "<u4", OPENING)
        names, at = np.unique(names, return_inverse=True)
        room = np.zeros(len(names), kind)
        room["name"], room["tables"] = names, 1
        for column in OPENING.names:
            room[column] = np.bincount(at, told[column], len(names))
        sums = [len(names), int((room["contexts"] == 1).sum()), int((room["contexts"] == 2).sum())]
        return hall(rows, np.empty(len(at), "V0"), room, rows.column("range")[0].as_py(), sums)

    def totals(state: DataFrame, n: int) -> list[int]:
        return [x or 0 for x in state.where("block < 0").agg(*[F.sum(F.col("sums")[i]) for i in range(n)]).first()]

    state = cut_lineage(asked.groupBy("range").applyInArrow(found_words, HALL), clean=True)
    types, once, twice = totals(state, 3)
    upper, above, parents = discount_of(once, twice), types, []

    def sweep(state: DataFrame, number: int, above: int, parent: tuple[float, float] | None) -> DataFrame:
        def seat_pairs(back: pa.Table) -> pa.Table:
            square = back.column("block")[0].as_py()
            found, carry = received(back)
            pairs = np.frombuffer(carry, PAIR).copy()
            if parent is None:
                # A crowd of n has about n ** discount tables, a start from which few sweeps are needed.
                pairs["tables"] = np.floor(pairs["n"] ** discount)
            else:
                names, at = np.unique(np.concatenate([pairs["word"], pairs["context"]]), return_inverse=True)
                about = np.frombuffer(found, SEATED)
                chance = about["above"][at[:len(pairs)]] / (STRENGTH + parent[0]) + parent[1]
                beside = about["own"][at[len(pairs):]].astype(float) - pairs["tables"]
                pairs["tables"] = seat(pairs["n"].astype(float), beside, chance, discount, np.random.default_rng([seed, number, 0, square]))
            if number >= BURN_IN:
                pairs["sampled"] += pairs["tables"]
            return ask_words(square, pairs, TABLES, ranges, {"dish": pairs["tables"]}, {"own": pairs["tables"]}, pairs.tobytes())

        def seat_words(rows: pa.Table, stored: pa.Table) -> pa.Table:
            at = (rows if len(rows) else stored).column("range")[0].as_py()
            room = np.frombuffer(b"".join(stored.column("found").to_pylist()), kind).copy()
            rows, names, told = opened(rows, "<u4", TABLES)
            place = np.searchsorted(room["name"], names)
            # The parent's customers are the tables of all contexts.
            sent = room["alone"] + np.bincount(place, told["dish"], len(room))
            own = room["alone_after"] + np.bincount(place, told["own"], len(room))
            tables = seat(sent, above - room["tables"].astype(float), np.full(len(room), 1 / (types + 1)), upper,
                          np.random.default_rng([seed, number, 1, at]))
            room["tables"] = tables
            found = np.zeros(len(room), SEATED)
            found["above"], found["own"] = sent - upper * tables, own
            if number >= BURN_IN:
                room["own"][:, number - BURN_IN], room["parent"][:, number - BURN_IN] = own, found["above"]
            return hall(rows, found[place], room, at, [int(tables.sum()), int(sent.sum())])

        asked = state.where("block >= 0").select("block", "range", "found", "carry").groupBy("block").applyInArrow(seat_pairs, QUESTION)
        words = state.where("block < 0").select("range", "found")
        return cut_lineage(asked.groupBy("range").cogroup(words.groupBy("range")).applyInArrow(seat_words, HALL), clean=True)

    for number in range(BURN_IN + SAMPLES):
        before, state = state, sweep(state, number, above, parents[-1] if parents else None)
        discard(before)
        above, customers = totals(state, 2)
        parents.append((customers, (STRENGTH + upper * above) / (types + 1) / (STRENGTH + customers)))
    return Model(state, discount, parents[BURN_IN:])


def count_neighbours(asked: DataFrame, ranges: int) -> DataFrame:
    """Training counts behind questions about words (the first ``ranges``) and pairs (as many again).

    Rows with a ``block`` of text tell what it asked about: the :data:`PLACE` of each word; for each pair 0, 1, or 2 and more for
    the place among pairs that occur more than once.  Rows with ``carry`` or ``weights`` are the first questions of the squares.
    ``sums`` has the number of words and tokens of a range, and of pairs that occur once and twice.
    """
    def run(rows: pa.Table) -> pa.Table:
        at = rows.column("range")[0].as_py()
        rows, keys, weights = opened(by_byte(rows, ASKED, back=True), "<u8", "<u4")
        distinct, inverse = np.unique(keys, return_inverse=True)
        n = np.bincount(inverse, weights, len(distinct)).astype(np.int64)
        seen = n > 0
        if at < ranges:
            place = np.zeros(len(distinct), PLACE)
            place["n"] = n
            place["at"][seen] = np.unique(distinct[seen] >> np.uint64(32), return_inverse=True)[1]
            sums, further = [int(seen.sum()), int(n.sum()), 0, 0], []
        else:
            place = np.minimum(n, 1).astype("<u4")
            place[n > 1] = 2 + np.arange((n > 1).sum())
            pairs = np.zeros(int(seen.sum()), PAIR)
            pairs["context"], pairs["word"] = names_of(distinct[seen], ranges)
            pairs["n"] = n[seen]
            sums, further = [0, 0, int((n == 1).sum()), int((n == 2).sum())], [open_square(at - ranges, pairs, ranges)]
        known = replies(rows, place[inverse], "<u8")
        known = pa.table({"range": known.column("range"), "block": known.column("block"), "keys": known.column("found"),
                          "weights": pa.nulls(len(known), pa.binary()), "carry": pa.nulls(len(known), pa.binary())})
        out = pa.concat_tables([by_byte(known, {"keys": place.itemsize}), *further])
        return out.append_column("sums", pa.array([sums] + [None] * (len(out) - 1), pa.list_(pa.int64())))

    return asked.groupBy("range").applyInArrow(run, QUESTION + ", sums array<bigint>")


def look_up(known: DataFrame, model: Model, ranges: int) -> DataFrame:
    """Answers to the questions of :func:`count_neighbours`: :func:`about_word` for words, discounted counts for pairs."""
    kind, about, discount, parents = word_room(), about_word(), model.discount, np.array(model.parents)

    def run(rows: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({"block": pa.array([], pa.int32()), "range": pa.array([], pa.int32()),
                             "found": pa.array([], pa.binary()), "carry": pa.array([], pa.binary())})
        words = rows.column("range")[0].as_py() < ranges
        rows = by_byte(rows, {"keys": PLACE.itemsize if words else 4}, back=True)
        data, keys = b"".join(stored.column("data").to_pylist()), b"".join(rows.column("keys").to_pylist())
        if words:
            place, room = np.frombuffer(keys, PLACE), np.frombuffer(data, kind)
            found, there = np.zeros(len(place), about), place["n"] > 0
            found["n"] = place["n"]
            found["own"][there] = room["own"][place["at"][there]]
            found["parent"][there] = chance_above(room["parent"], parents)[place["at"][there]]
            return replies(rows, found, PLACE)
        place, pairs = np.frombuffer(keys, "<u4"), np.frombuffer(data, PAIR)
        own = np.concatenate([[0, 1 - discount], pairs["n"] - discount * pairs["sampled"] / SAMPLES])
        return replies(rows, own.astype("<f4")[place], "<u4")

    return known.groupBy("range").cogroup(model.stored(ranges).groupBy("range")).applyInArrow(run, ANSWER)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text under a model of the rows whose column ``held_out`` is not true.

    Tokens are the words between ASCII white space with A-Z in lower case, and one end for each text.  All
    words that the model has never seen are one event, as in the simple additive model beside it
    (``base_score``: each count plus 0.1).  Restaurants know words by 32 bits of their hash, so of ten million
    words about one in a thousand shares its restaurant with another; counts of words use all 64 bits.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``.  A null or empty text is its end only.  Repeated rows count each
    time.  A null ``held_out`` counts as false.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    corpus = Corpus(docs, BLOCK[0], ("held_out",), BLOCK[1])
    ranges = 64
    while ranges < corpus.blocks // 4:
        ranges *= 4

    def keys_of(rows: pa.Table):
        token, context, text = tokens_of(rows.column("text"))
        names = lambda hashes: hashes >> np.uint64(32)
        return token, context, text, pair_keys(names(context), names(token), ranges)

    def ask(rows: pa.Table) -> pa.Table:
        token, _, text, pair = keys_of(rows)
        training = (~rows.column("held_out").to_numpy())[text]
        block, out = rows.column("block")[0].as_py(), []
        for keys in (token, pair):
            keys, inverse = np.unique(keys, return_inverse=True)
            out.append(questions(block, keys, np.bincount(inverse, training, len(keys)), ranges, weight_type="<u4"))
        further = pa.array(out[1].column("range").to_numpy() + np.int32(ranges))
        return by_byte(pa.concat_tables([out[0], out[1].set_column(0, "range", further)]), ASKED)

    counts = cut_lineage(count_neighbours(corpus.first(ask), ranges), clean=True)
    types, tokens, once, twice = [x or 0 for x in counts.agg(*[F.sum(F.col("sums")[i]) for i in range(4)]).first()]
    model = sample_squares(counts.where("weights is not null").drop("sums"), discount_of(once, twice), ranges)
    discount, unseen, kind = model.discount, np.array(model.unseen), about_word()

    def score(rows: pa.Table, found: bytes, carry: bytes) -> pa.Table:
        token, context, text, pair = keys_of(rows)
        distinct, word = np.unique(token, return_inverse=True)
        _, both = np.unique(pair, return_inverse=True)
        about = np.frombuffer(found, kind, len(distinct))
        own = np.frombuffer(found, "<f4", offset=about.nbytes)[both]
        before = np.concatenate([[np.searchsorted(distinct, END)], word[:-1]])
        seen, crowd = about["n"][word], about["n"][before]
        parent = np.where(about["n"][:, None] > 0, about["parent"], unseen)
        # Discounted customers of the word itself, and the share of new tables times its chance in the parent.
        chance = own + sum((STRENGTH + discount * about["own"][before, s]) * parent[word, s] for s in range(SAMPLES)) / SAMPLES
        chance = np.log10(chance / (STRENGTH + crowd))
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (types + 1)))
        total = lambda values: np.bincount(text, values, len(rows))
        return pa.table({
            "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"),
            "n_tokens": pa.array(total(np.ones(len(text))).astype(np.int64)),
            "n_known": pa.array(total(seen > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(rows), tokens), pa.int64()),
            "base_score": pa.array(total(base)), "score": pa.array(total(chance))})

    answers = cut_lineage(look_up(counts.where("weights is null").select("range", "block", "keys", "carry"), model, ranges), clean=True)
    discard(counts)
    discard(model.hall)
    return corpus.then(answers, score, f"doc_id {corpus.id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
                                       "train_tokens bigint, base_score double, score double")
