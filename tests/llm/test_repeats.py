"""Repeated words and bytes against brute-force versions on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from parcelflow.llm.repeated_bytes import remove_repeated_bytes
from parcelflow.llm.repeated_words import level_lengths, remove_repeated_words

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents(seed: int) -> list[tuple[int, str | None]]:
    """Documents that share passages, copies and edits of each other, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(20, 90))) for _ in range(6)]
    rows: list[tuple[int, str | None]] = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages))
        rows.append((i, rng.choice([" ", "\n", "  \t"]).join(parts)))
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    for i in range(10):
        words = rows[i][1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append((200 + i, " ".join(words)))
    return rows + [(300, None), (301, ""), (302, " \n "), (303, "x"), (304, "ab " * 200),
                   (305, "z" * 2000), (306, "long " + "y" * 3000 + " word")]


@pytest.mark.parametrize("window", [7, 35])
def test_words_covered_by_repeated_windows_go(spark, window):
    rows = made_up_documents(window)
    words = {i: SPACE.findall(t or "") for i, t in rows}
    seen = Counter(tuple(w[s:s + window]) for w in words.values()
                   for s in range(len(w) - window + 1))
    got = remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"),
                                window, shortest=4).collect()
    assert len(got) == len(rows)
    for row in got:
        w = words[row.doc_id]
        gone = set()
        for s in range(len(w) - window + 1):
            if seen[tuple(w[s:s + window])] > 1:
                gone.update(range(s, s + window))
        assert (row.n_words, row.n_removed) == (len(w), len(gone)), row.doc_id
        assert row.kept == " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("window,spread", [(30, 9), (100, 17), (400, 65)])
def test_bytes_covered_by_repeated_strings_go(spark, window, spread):
    rows = made_up_documents(window)
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[s:s + window] for b in data.values() for s in range(len(b) - window + 1))
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"),
                                window, spread).collect()
    assert len(got) == len(rows)
    for row in got:
        b = data[row.doc_id]
        gone = [False] * len(b)
        for s in range(len(b) - window + 1):
            if seen[b[s:s + window]] > 1:
                gone[s:s + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(b), sum(gone), spans), row.doc_id
        assert bytes(row.kept) == bytes(x for x, g in zip(b, gone) if not g)


def test_levels_at_most_double():
    assert level_lengths(35) == [18, 35]
    assert level_lengths(300)[-1] == 300
    assert all(b <= 2 * a for a, b in zip(level_lengths(300), level_lengths(300)[1:]))


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, block int, range int")
    assert remove_repeated_words(empty).collect() == []
    assert remove_repeated_bytes(empty).collect() == []
