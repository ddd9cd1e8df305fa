"""Near words against a comparison of all pairs, on small made-up vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from parcelflow.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(texts, shortest, often, ratio):
    n = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        n.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= shortest)
    n = {w: k for w, k in n.items() if k >= often}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v is not None and n[v] >= ratio * n[w] else None for w, v in form.items()}

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w
    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


@pytest.mark.parametrize("letters,shortest,cell_words", [("ab", 7, 50_000), ("abcé", 3, 40), ("aaab", 2, 15)])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters, shortest, cell_words):
    rng = random.Random(cell_words)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 10))) for _ in range(150)]
    for w in list(words):  # made-up misspellings
        at = rng.randint(0, len(w))
        words.append(rng.choice([w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + "ß" + w[at + 1:]]))
    texts = [rng.choice([" ", "-", "1", "ā", "\n"]).join(rng.choice([w, w.upper()]) for w in rng.choices(
        words, [rng.choice([1, 1, 5, 200]) for _ in words], k=40)) for _ in range(100)]
    texts += [None, "", "Ω", "z" * 5000, "z" * 5000, "z" * 4999 + " " + "z" * 4999]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = sorted(map(tuple, spelling_variants(docs, shortest, 2, 3, cell_words).collect()))
    assert got == plain(texts, shortest, 2, 3)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
