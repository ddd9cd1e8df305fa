"""Join of documents whose sets of word n-grams are similar, without comparing all pairs.

1. *Candidates.*  Two sets with Jaccard similarity ``t`` differ in few n-grams.  Cut the space of
   n-grams into half as many parts again as that number, and the two sets agree wholly on a third of
   them.  Each document asks the corpus which of its parts occur elsewhere; those with fewer are done.
   Small sets ask for pairs of their smallest n-grams, of which linked sets share at least one.
2. *Groups.*  Sets that share a part are similar and form a group, named by the first row that holds the
   part.  As linked sets share many parts, each set leaves out the groups in which it has fewest
   (:func:`groups_to_join`).  Large groups are dealt over many tasks (:func:`group_links`).
3. *Token-group matrix.*  Each group stores the union of its members' n-grams.  A set's overlap with
   that union bounds its overlap with every member, so only groups that pass the bound are opened and
   compared exactly.

No link is lost: each step leaves out only pairs that cannot reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage
from .components import connected_components
from .questions import Corpus, answered, first_holder, questions, row_number
from .textarrays import Runs, Words, lower_ascii, mix, not_space, text_bytes

SMALL = 64  # sets up to this size use pairs of n-grams, larger ones use parts
GROWTH = 1.3  # ratio of the sizes for which the number of parts is the same
EXTRA = 0.5  # parts beyond the number of differing n-grams, as a share of that number
GROUP = 1000  # sets of a group that one task compares


class Sets:
    """Distinct word n-grams of each text of a block, sorted within the text."""

    def __init__(self, column: pa.ChunkedArray, ngram: int):
        data, offsets = text_bytes(column)
        words = Words(lower_ascii(data), offsets, not_space())
        runs, count = Runs(words.hash), np.diff(words.first)
        start = np.flatnonzero(np.arange(len(words)) + ngram <= words.ends_of_text())
        short = np.flatnonzero((count > 0) & (count < ngram))
        token = np.concatenate([runs.hash(start, start + ngram),
                                mix(runs.hash(words.first[short], words.first[short + 1]) + count[short].astype(np.uint64))])
        text = np.concatenate([words.text_of()[start], short]).astype(np.uint32)
        order = np.argsort(token, kind="stable")
        order = order[np.argsort(text[order], kind="stable")]
        token, text = token[order], text[order]
        new = np.ones(len(token), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (text[1:] != text[:-1])
        self.token, self.text = token[new], text[new]
        self.size = np.bincount(self.text, minlength=len(count))
        self.first = np.concatenate([[0], np.cumsum(self.size)])


def sum_by(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of 64-bit values modulo 2**64; exact, since halves are added as floating-point integers."""
    low = np.bincount(place, (values & np.uint64(0xFFFFFFFF)).astype(float), size)
    high = np.bincount(place, (values >> np.uint64(32)).astype(float), size)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def signatures(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, key, level, need)`` such that two linked sets have ``need`` keys of one level in common."""
    t, out = percent / 100, []
    least = (sets.size * percent + 99) // 100  # n-grams that a linked set must share
    small = np.flatnonzero((sets.size > 1) & (sets.size <= SMALL))
    one = np.flatnonzero(sets.size == 1)

    def add(rows: np.ndarray, key: np.ndarray, level: np.ndarray | int = 0, need: np.ndarray | int = 1) -> None:
        out.append(np.broadcast_arrays(rows, key, level, need))

    add(one, sets.token[sets.first[one]])
    # Of the first (size - least + 2) n-grams in order, a linked set has at least two.
    prefix = (sets.size - least + 2)[small]
    for j in range(1, int(prefix.max(initial=0))):
        for i in range(j):
            rows = small[prefix > j]
            a, b = sets.token[sets.first[rows] + i], sets.token[sets.first[rows] + j]
            add(rows, mix(a * np.uint64(3) + b))
    level = lambda size: np.floor(np.log(np.maximum(size, SMALL + 1) / (SMALL + 1)) / np.log(GROWTH) + 1e-9).astype(np.int64)
    widest = np.floor(sets.size / t + 1e-9).astype(np.int64)
    low, high = level(sets.size), level(widest)
    for up in range(int((high - low).max(initial=0)) + 1):
        texts = np.flatnonzero((widest > SMALL) & (low + up <= high))
        if not len(texts):
            continue
        largest = (SMALL + 1) * GROWTH ** (low[texts] + up + 1)
        differing = np.floor(2 * largest * (1 - t) / (1 + t) + 1e-9).astype(np.int64)
        parts = differing + 1 + (EXTRA * differing).astype(np.int64)
        begin = np.cumsum(parts) - parts
        where = np.full(len(sets.size), -1)
        where[texts] = np.arange(len(texts))
        own = where[sets.text]
        token, own = sets.token[own >= 0], own[own >= 0]
        part = ((token >> np.uint64(40)).astype(np.int64) * parts[own]) >> 24
        place, total = begin[own] + part, int(parts.sum())
        key = sum_by(place, mix(token + np.uint64(1)), total)
        filled = np.flatnonzero(np.bincount(place, minlength=total))
        owner = np.repeat(np.arange(len(texts)), parts)[filled]
        own_level = low[texts] + up
        salt = (filled - begin[owner]) * 1000 + own_level[owner]
        # Sets also agree on parts that are empty in both, which have no key.
        need = np.maximum(np.bincount(owner, minlength=len(texts)) - differing, 1)
        add(texts[owner], mix(key[filled] + mix(salt.astype(np.uint64))), own_level[owner] + 1, need[owner])
    return tuple(np.concatenate(column) for column in zip(*out))


def groups_to_join(text: np.ndarray, level: np.ndarray, need: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """Distinct ``(text, holder)`` columns such that two linked texts have a holder in common.

    ``holder`` is the first row with the key, or 0 for a key that no other text has.  A text that shares fewer
    than ``need`` keys of a level has no partner there.  Of two texts that share ``need`` keys, each may
    do without just under half of them, so the holders of fewest keys are left out.
    """
    text, level, need, holder = (x[holder > 0] for x in (text, level, need, holder))
    order = np.lexsort((holder, level, text))
    text, level, need, holder = (x[order] for x in (text, level, need, holder))
    new_level = np.ones(len(text), dtype=bool)
    new_level[1:] = (text[1:] != text[:-1]) | (level[1:] != level[:-1])
    new = new_level.copy()
    new[1:] |= holder[1:] != holder[:-1]
    first = np.flatnonzero(new)
    keys = np.diff(np.append(first, len(text)))
    place = np.cumsum(new_level)[first] - 1
    enough = np.bincount(place, keys) >= need[new_level] if len(place) else np.empty(0, bool)
    order = np.lexsort((holder[first], keys, place))
    first, keys, place = first[order], keys[order], place[order]
    total = np.cumsum(keys)
    before = (total - keys)[np.searchsorted(place, place)]
    kept = first[enough[place] & (total - before > (need[first] - 1) // 2)]
    return np.unique(np.stack([text[kept], holder[kept]]), axis=1)


def linked(tokens: list[np.ndarray], members: int, percent: int) -> np.ndarray:
    """For each set a root such that linked sets have the same; the first ``members`` form the group.

    Pairs of two sets beyond the members aren't compared.
    """
    root = np.arange(len(tokens))
    if not members:
        return root

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    size = np.array([len(t) for t in tokens])
    joined = np.concatenate(tokens[:members])
    owner = np.repeat(np.arange(members), size[:members])
    order = np.argsort(joined, kind="stable")
    union, count = np.unique(joined[order], return_counts=True)
    owner, ends = owner[order], np.cumsum(count)
    smallest = size[:members].min()
    for q, own in enumerate(tokens):
        at = np.minimum(np.searchsorted(union, own), len(union) - 1)
        at = at[union[at] == own]
        # Overlap with the union bounds the overlap with each member.
        if len(at) * (100 + percent) < percent * (size[q] + smallest):
            continue
        many = count[at]
        posting = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(ends[at] - many, many)
        shared = np.bincount(owner[posting], minlength=members)
        for m in np.flatnonzero(shared * (100 + percent) >= percent * (size[q] + size[:members])):
            a, b = find(q), find(int(m))
            root[max(a, b)] = min(a, b)
    return np.array([find(x) for x in range(len(tokens))])


def similar_groups(docs: DataFrame, ngram: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by ``100 * |A and B| >= percent * |A or B|`` on word n-grams.

    Texts are compared with A-Z in lower case; words are separated by ASCII white space.  A text with
    fewer than ``ngram`` words has its whole sequence as its one n-gram.  ``percent`` must be over 50.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``,
    the smallest ``doc_id`` that links lead to, itself included.  A null or empty text has no n-grams
    and is linked with nothing.  Repeated rows are linked like other equal texts.  A row without
    ``doc_id`` links others like any row but never names a group; it gets the group's name, or null if no
    row of the group has an id.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    corpus = Corpus(docs)
    ranges = corpus.ranges

    def ask(docs: pa.Table) -> pa.Table:
        text, keys, _, _ = signatures(Sets(docs.column("text"), ngram), percent)
        values, shown = np.unique(keys, return_index=True)
        return questions(docs.column("block")[0].as_py(), values, text[shown], ranges,
                         key_type="<u4", weight_type="<u4")

    def describe(docs: pa.Table, found: bytes, carry: bytes) -> pa.Table:
        sets, block = Sets(docs.column("text"), ngram), docs.column("block")[0].as_py()
        text, keys, level, need = signatures(sets, percent)
        _, shown, inverse, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        holder = np.frombuffer(found, "<i8")
        holder = np.where((holder == 0) & (count > 1), row_number(block, text[shown]), holder)[inverse]
        pairs = groups_to_join(text, level, need, holder)
        texts = len(docs)
        at = np.searchsorted(pairs[0], np.arange(texts + 1))
        names = [sum_by(sets.text, mix(sets.token + np.uint64(k)), texts).view(np.int64) for k in (11, 12)]
        tokens = [packed(sets.token[sets.first[i]:sets.first[i + 1]]) if at[i + 1] > at[i] else None
                  for i in range(texts)]
        return pa.table({
            "doc_id": docs.column("doc_id"), "n_shingles": pa.array(sets.size, pa.int64()),
            "set_a": pa.array(names[0]), "set_b": pa.array(names[1]),
            "row": pa.array(row_number(block, np.arange(texts))),
            "like": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(pairs[1])),
            "tokens": pa.array(tokens, pa.binary())})

    rows = cut_lineage(corpus.then(
        answered(corpus.first(ask), first_holder, key_type="<u4", weight_type="<u4"), describe,
        f"doc_id {corpus.id_type}, n_shingles bigint, set_a bigint, set_b bigint, row bigint, "
        "like array<bigint>, tokens binary"))

    # Equal texts and other equal sets count as one from here on, named by one of their rows.
    same = ["set_a", "set_b"]
    maybe = rows.where("tokens is not null")
    sets = cut_lineage(maybe.groupBy(*same).agg(F.min("row").alias("row"), F.min("doc_id").alias("least")))
    grouped = sets.join(maybe.select("row", F.explode("like").alias("group")), "row").select(
        F.col("row").alias("name"), "row", "group")
    found = connected_components(group_links(grouped, maybe.select("row", "tokens"), percent))
    placed = sets.join(found, sets.row == found.node, "left").select(*same, "least", F.coalesce("component", "row").alias("of"))
    smallest = placed.groupBy("of").agg(F.min("least").alias("component"))
    named = placed.join(smallest, "of").select(*same, "component")
    return (rows.select("doc_id", "n_shingles", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.coalesce("component", "doc_id")).alias("component_id")))


def group_links(sets: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what belongs together among sets (``name``, ``row``, ``group``).

    A group of up to ``GROUP`` sets is compared in one task.  A larger one is dealt into chunks of that
    size.  First all chunks are compared with one set, the centre: what links to it belongs together
    without further comparison, which settles most of a large group of near copies.  The sets that
    remain are dealt into parts, and each part is compared with each chunk.  So no task holds more than a
    part and a chunk, however large the group is.
    """
    several = sets.groupBy("group").agg(F.count("*").alias("sets"), F.min("row").alias("centre")).where("sets > 1")
    chunks = F.ceil(F.col("sets") / GROUP).cast("int")
    placed = (sets.join(several, "group").withColumn("chunks", chunks)
              .withColumn("chunk", F.pmod(F.xxhash64("row"), "chunks").cast("int")))
    centre, every_chunk = F.expr("row = centre"), F.expr("sequence(0, chunks - 1)")
    near = cut_lineage(compared(placed.select(
        "name", "row", "group", F.lit(0).alias("part"), (centre | (F.col("chunks") == 1)).alias("member"),
        F.explode(F.when(centre, every_chunk).otherwise(F.array("chunk"))).alias("chunk")), tokens, percent))

    large = placed.where("chunks > 1 and row <> centre")
    rest = large.join(near.select("group", "row"), ["group", "row"], "left_anti")
    parts = rest.groupBy("group").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    members = rest.join(parts, "group").select(
        "name", "row", "group", F.pmod(F.xxhash64("row", F.lit(1)), "parts").cast("int").alias("part"),
        F.lit(True).alias("member"), F.explode(every_chunk).alias("chunk"))
    others = large.join(parts, "group").select(
        "name", "row", "group", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
        F.lit(False).alias("member"), "chunk")
    links = near.select("a", "b").union(compared(members.union(others), tokens, percent).select("a", "b"))
    return links.where("a <> b")


def compared(placed: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links among sets that share a ``group``, ``part`` and ``chunk``, of which at least one is a ``member``.

    Returns ``group``, ``row`` and name ``a`` of each set linked with an earlier one, whose name is ``b``.
    """
    # All places of a set travel with its one copy of the tokens until the last shuffle.
    sent = (placed.groupBy("name", "row").agg(F.collect_list(F.struct("group", "part", "chunk", "member")).alias("to"))
            .join(tokens, "row").select("name", "row", "tokens", F.explode("to").alias("to"))
            .select("name", "row", "tokens", "to.*"))
    name_type = placed.schema["name"].dataType.simpleString()

    def compare(rows: pa.Table) -> pa.Table:
        # Members first; the order within them must not depend on how rows arrived, so that a repeated task gives equal links.
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("member", "descending"), ("row", "ascending")]))
        members = sum(rows.column("member").to_pylist())
        root = linked([unpacked(tokens) for tokens in rows.column("tokens").to_pylist()], members, percent)
        other = pa.array(np.flatnonzero(root != np.arange(len(root))))
        first = pa.array(root[other.to_numpy()])
        return pa.table({"group": rows.column("group").take(other), "row": rows.column("row").take(other),
                         "a": rows.column("name").take(other), "b": rows.column("name").take(first)})

    return sent.groupBy("group", "part", "chunk").applyInArrow(
        compare, f"group bigint, row bigint, a {name_type}, b {name_type}")


def packed(tokens: np.ndarray) -> bytes:
    """The upper six bytes of each token, enough to tell the n-grams of two texts apart."""
    return tokens.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")
