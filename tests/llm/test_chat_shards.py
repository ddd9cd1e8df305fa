"""Chat formatting as an exact round trip, and shards of made-up documents."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from parcelflow.llm.chat import conversation_digests, escape, format_conversations, read_turns, unescape
from parcelflow.llm.shards import shard_documents, write_shards


def test_turns_come_back_exactly(spark):
    # Made-up turns full of control strings, some of them looking escaped already.
    bits = ["</s>", "[INST]", "[/INST]", "<|end|>", "<|start|>", "<|message|>", "<\\|", "<\\\\|", "|", "<", "[", "\\", "é\n", " ok "]
    rng = random.Random(4)
    text = lambda: "".join(rng.choice(bits) for _ in range(rng.randint(0, 9)))
    rows = [(c, t, rng.choice(["user", "assistant", "system", "<|end|>\n"]), text()) for c in range(60) for t in range(rng.randint(1, 11))]
    rows += [(100, None, None, None), (100, 1, "user", None), (100, 1, "user", None), (100, 1, "assistant", "b"), (100, 1, "assistant", "a")]
    rows += [(None, 1, "user", "whose?"), (None, 2, "assistant", "nobody's")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(frame).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == 62
    for c, r in got.items():
        turns = sorted((x for x in rows if x[0] == c), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        said = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == digest("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(said), digest(said))
    texts = spark.createDataFrame([(x[3],) for x in rows if x[3]], "t string").withColumn("e", escape(F.col("t")))
    assert texts.where((unescape(F.col("e")) != F.col("t")) | F.col("e").contains("<|") | F.col("e").contains("[INST]")).count() == 0
    assert conversation_digests(frame.limit(0)).collect() == []


def test_best_branch_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "more", 0.5), (2, 7, 8, "user", "lost", None), (3, 1, 2, "user", "loop", 1.0), (3, 2, 1, "user", "loop", 1.0)]
    frame = spark.createDataFrame(rows, "conv_id long, id long, parent long, role string, text string, score double")
    best = {r.conv_id: [t.text for t in r.turns] for r in
            format_conversations(frame).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert best == {1: ["q", "good", "more"], 2: ["lost"]}
    assert format_conversations(frame, branches=5).count() == 3


def test_shards_fit_and_split_only_where_needed(spark, scratch_dir):
    rng = random.Random(5)
    rows = [(i, "é" * rng.choice([1, 10, 40, 400]), "x") for i in range(3000)]
    rows += [(9000, None, "x"), (9001, "", "x"), (9002, "b" * 9000, "x")] + [(9003, "same", "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(docs, limit=5000).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((i, t or "") for i, t, _ in rows)
    sums: dict[str, int] = {}
    for r in got:
        sums[r.shard] = sums.get(r.shard, 0) + r.n_bytes
    assert all(sums[r.shard] == r.shard_bytes for r in got)
    large = [s for s, n in sums.items() if n > 5000]
    assert large == [next(r.shard for r in got if r.doc_id == 9002)] and sum(r.shard == large[0] for r in got) <= 3
    names = sorted(sums)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies in another
    for s in sums:  # two halves that fit together would not have been split
        other = s[:-1] + ("1" if s[-1] == "0" else "0")
        assert other not in sums or sums[s] + sums[other] > 5000
    assert {r.shard for r in shard_documents(docs, limit=1 << 30).collect()} == {""}
    assert shard_documents(docs.limit(0)).collect() == []
    clash = docs.select("doc_id", "text", *[F.col("doc_id").alias(c) for c in ("code", "cell", "bytes", "doc")])
    kept = shard_documents(clash, limit=5000)
    assert kept.columns == [*clash.columns, "n_bytes", "shard", "shard_bytes"]
    assert all(r.doc_id == r.code == r.cell == r.bytes == r.doc for r in kept.collect())
    write_shards(docs, scratch_dir + "/out", limit=100000)
    assert spark.read.parquet(scratch_dir + "/out").count() == len(rows)
