"""Similar documents against a comparison of all pairs of small made-up documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from parcelflow.llm import jaccard
from parcelflow.llm.components import connected_components

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    w = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def made_up(seed: int):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdEé") for _ in range(4))
    rows, number = [], 0
    for size in (1, 2, 3, 5, 9, 14, 25, 40, 64, 70, 90, 200, 420):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(9):
                w = list(base)
                for _ in range(rng.randint(0, 1 + size // 40)):
                    w[rng.randrange(len(w))] = word()
                if rng.random() < .3:
                    w = w + [word() for _ in range(rng.randint(0, 1 + size // 15))]
                rows.append((number, " ".join(w)))
                number += 1
    rng.shuffle(rows)
    return rows + [(9000, None), (9001, ""), (9002, " "), (9003, rows[0][1]), (9003, rows[0][1])]


@pytest.mark.parametrize("ngram,percent,group", [(3, 90, 1000), (5, 80, 4)])
def test_groups_equal_all_pairs(spark, monkeypatch, ngram, percent, group):
    monkeypatch.setattr(jaccard, "GROUP", group)
    rows = made_up(percent)
    sets = [shingles(t, ngram) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    pairs = [(x, y) for x in range(len(rows)) for y in range(x) if sets[x] and sets[y]
             and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y])]
    while changed:
        changed = False
        for x, y in pairs:
            if label[x] != label[y]:
                label[x] = label[y] = min(label[x], label[y])
                changed = True
    got = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), ngram, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(
        (i, len(s), c) for (i, _), s, c in zip(rows, sets, label))
    assert len(set(label)) < len(rows) - 50


def test_rows_without_an_id_still_link_others(spark):
    # Made-up texts: the one without an id is near both others, which are not near each other.
    words = [f"w{i}" for i in range(60)]
    near = lambda first, last: " ".join(["x"] * first + words[first:60 - last] + ["y"] * last)
    rows = [(7, near(5, 0)), (None, near(0, 0)), (3, near(0, 5)), (None, "alone here"), (None, None), (5, "other text")]
    got = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90 - 8).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 3), (3, 3), (5, 5), (7, 3)]


def test_large_group_is_settled_by_its_centre_and_by_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP", 3)
    # Made-up sets of one group: 0-19 are alike, 20-27 are alike but unlike the others, 28 and 29 are alone.
    kinds = [range(100)] * 20 + [range(200, 300)] * 8 + [range(400, 500), range(600, 700)]
    token = lambda i, kind: jaccard.packed(np.array(sorted(set(kind) - {kind[i]}), np.uint64) << np.uint64(20))
    sets = spark.createDataFrame([(i, i + 1, 5) for i in range(30)], "name long, row long, group long")
    tokens = spark.createDataFrame([(i + 1, token(i, k)) for i, k in enumerate(kinds)], "row long, tokens binary")
    found = connected_components(jaccard.group_links(sets, tokens, 80)).collect()
    assert dict(map(tuple, found)) == {i: 0 if i < 20 else 20 for i in range(28)}


def test_texts_that_share_only_passages_join_no_group():
    none = np.empty(0, np.int64)
    assert jaccard.groups_to_join(none, none, none, none).shape == (2, 0)
    # Text 0 shares two keys where three are needed; text 1 shares five, one of them with another holder.
    text = np.array([0, 0, 0, 1, 1, 1, 1, 1])
    holder = np.array([7, 7, 0, 7, 7, 7, 7, 9])
    got = jaccard.groups_to_join(text, np.ones(8, int), np.full(8, 3), holder)
    assert got.T.tolist() == [[1, 7]]


def test_empty_table(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string, a int")).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}, 200: 200}
