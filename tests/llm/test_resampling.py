"""Resampled documents against a plain version on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from parcelflow.llm.resampling import cutoff_bracket, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, percent, longest, buckets, least, seed):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [text for _, text in rows]), (t, target)):
        for text in texts:
            for run in runs(text, longest)[1]:
                counts[bucket(run)] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    out = []
    for doc_id, text in rows:
        words, own = runs(text, longest)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(run)] for run in own)
        out.append([doc_id, len(words), len(own), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    known = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(known[:percent * len(known) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("longest,percent,least", [(1, 10, 20), (3, 55, 5), (2, 100, 1)])
def test_ranks_equal_a_plain_version(spark, longest, percent, least):
    rng = random.Random(longest)
    word = lambda: rng.choice(["Alpha", "beta", "été", "日本", "x1", "the", "THE", "q" * 300]) + rng.choice(["", "", "s"])
    rows = [(i, rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "--"), (None, "the " * 40), (7, rows[7][1]), (1003, "été " * 3000)]
    target = ["the beta beta été", None, "x1 x1s " * 9]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int")
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, 97, least, 5).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows, target, percent, longest, 97, least, 5)


def test_bracket_holds_the_cutoff_among_ties(spark):
    scores = spark.createDataFrame([(v,) for v in [5] * 500 + [9] * 3 + [1] * 100], "score long")
    for drawn in (1, 3, 4, 503, 504, 603):
        low, high, above = cutoff_bracket(scores, drawn, 603)
        cut = sorted([5] * 500 + [9] * 3 + [1] * 100, reverse=True)[drawn - 1]
        assert low <= cut <= high and above == sum(v > high for v in [5] * 500 + [9] * 3 + [1] * 100)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).collect() == []
    assert [r.rank for r in resample(docs, docs.limit(0), percent=100, least=1).collect()] == [1]
