"""Mixing against targets worked out by repeated sharing, on made-up sources."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parcelflow.llm.mixing import mix_sources, mixed_documents, source_targets


def shared_out(sizes: dict, most: int = 3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return full | target
        full |= over


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(1)
    for case in range(4):
        sizes = {s: rng.choice([0, 1, 10, 5000, 100000]) for s in [None, "", "a", "B", "é", "b", "zz", "y"]}
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(frame).collect()}
        want = shared_out(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in sizes), (case, sizes, got, want)


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, " w" * rng.randint(1, 300), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(900)]
    rows += [(5000, None, "a", "x"), (5001, "", "lone", "x"), (None, "w w", "b", "x"), (0, rows[0][1], rows[0][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7)).collect()
    key = lambda r: (str(r.doc_id), r.size, r.copies)
    assert len(got) == len(rows) and sorted(map(key, got)) == sorted(map(key, again))
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) < 0.02 * own[0].target
    assert max(r.copies for r in got) <= 3
    assert mixed_documents(docs).count() == sum(r.copies for r in got)
    assert mixed_documents(docs).columns == docs.columns
    clash = docs.select("doc_id", "text", "source", *[F.lit("own").alias(c) for c in (
        "draw", "rate", "seed", "of", "size", "target", "copies", "source_size", "doc", "s1")])
    mixed = mixed_documents(clash)
    assert mixed.columns == clash.columns and mixed.count() == mixed_documents(docs).count()
    assert mixed.distinct().select("draw", "rate", "seed", "of", "size", "target", "copies", "doc").distinct().collect() == [("own",) * 8]
    assert {"draw", "rate", "doc"} < set(mix_sources(clash).columns) and mix_sources(clash).count() == len(rows)
    assert mix_sources(docs.limit(0)).collect() == []
