"""Phrase search against a brute-force scan of small made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from parcelflow.llm.phrases import build_index, find_phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up(seed: int):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["a", "the", "É", "b1", "Of", "x,y", "dé"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 12, 15, 40, 10, 1])]
    items += [(50, None), (51, ""), (52, "..."), (53, items[1][1]), (1, items[1][1]), (None, "the É b1")]
    docs = [(i, text(rng.randint(0, 30)) + " ! " + rng.choice(items[:5])[1].upper().replace("É", "É")
             + "\n" + text(5)) for i in range(50)]
    return docs + [(90, None), (91, ""), (92, "--"), (93, "a " * 5000)], items


@pytest.mark.parametrize("query_bytes", [1 << 20, 60])
def test_hits_and_items_equal_a_scan(spark, query_bytes):
    docs, items = made_up(5)
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string"), shard_rows=7)
    got = {r.doc_id: r for r in find_phrases(
        index, spark.createDataFrame(items, "item_id long, text string"), 10, query_bytes=query_bytes).collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            for k in range(max(1, len(w) - 9) if w else 0):
                part = w[k:k + 10]
                for s in range(len(own) - len(part) + 1):
                    if own[s:s + len(part)] == part:
                        hit.update(range(s, s + len(part)))
                        found.add(str(item)) if item is not None else None
        row = got[i]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found)), i
        assert {s.first + k for s in row.hit for k in range(s.length)} == hit


def test_near_words_match_with_slop_only(spark):
    docs = spark.createDataFrame([(1, "one two extra three four"), (2, "four far away one")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    index = build_index(docs)
    assert [r.n_hit for r in find_phrases(index, items).orderBy("doc_id").collect()] == [0, 0]
    near = find_phrases(index, items, slop=1).orderBy("doc_id").collect()
    assert near[0]["items"] == ["7"] and near[1]["items"] == []


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, items string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_phrases(build_index(none), items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_hit for r in find_phrases(build_index(one), items).collect()] == [0]
