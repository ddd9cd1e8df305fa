"""Toxicity and language-model scores on made-up texts, judged on held-out rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from parcelflow.llm import language_model, toxicity
from parcelflow.llm.language_model import sample_restaurants, score_texts
from parcelflow.llm.toxicity import draw_labels, fit_toxicity, score_toxicity

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def test_unseen_misspellings_are_found(spark):
    # Made-up words; "grumblat" and "zortwick" stand for insults.
    rng = random.Random(6)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    text = lambda bad, n: " ".join([rng.choice(plain) for _ in range(n)] + [rng.choice(bad) for _ in range(n // 15) if bad])
    rows = [(text(["grumblat", "zortwick"], 60), 1) for _ in range(150)] + [(text([], 60), 0) for _ in range(600)]
    rows += [(None, 1), ("", 0), ("x", None), (rows[0][0], 1)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(1, text(["grumblats", "zzortwick", "Grumblat!"], 80)) for _ in range(50)] + [(0, text([], 80)) for _ in range(200)]
    docs = spark.createDataFrame([*new, (0, None), (0, "")], "toxic int, text string").withColumn("score", F.lit("old"))
    got = score_toxicity(docs, model).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 252
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in got]) > 0.97


def test_few_toxic_texts_with_many_insults_are_enough(spark):
    # Made-up words; the long ones stand for insults.
    rng = random.Random(8)
    make = lambda letters, low, high: "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))
    plain, bad = [make("aeioulmnrst", 2, 8) for _ in range(400)], [make("bdgkouwz", 7, 10) for _ in range(10)]
    text = lambda insults: " ".join(rng.sample(rng.choices(plain, k=120) + rng.sample(bad, insults), 120 + insults))
    model = fit_toxicity(spark.createDataFrame([(text(3 * (i < 30)), int(i < 30)) for i in range(280)], "text string, toxic int"))
    new = [(int(i < 50), text(3 * (i < 50))) for i in range(250)]
    got = score_toxicity(spark.createDataFrame(new, "toxic int, text string"), model).collect()
    found = [r.toxic for r in got if r.score >= 0.7]
    assert sum(found) >= 40 and len(found) - sum(found) <= 4


def test_the_sample_is_bounded_and_copies_of_one_text_do_not_fill_it(spark):
    # Made-up texts; "grumblat" stands for an insult.
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(None, 1), (901, None)], "doc_id long, toxic int")
    drawn = draw_labels(labels, rows=40).collect()
    assert sorted(r.toxic for r in drawn) == [0] * 40 + [1] * 40
    rows = [("a hot text with no insult", 0)] * 3000 + [(f"word{i} here and there", 0) for i in range(50)]
    rows += [(f"grumblat word{i} here", 1) for i in range(50)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"), rows=51, odds=1.0)
    got = score_toxicity(spark.createDataFrame([("grumblat word7 here",), ("word9 here and there",)], "text string"), model).collect()
    assert got[0].score > 0.7 > 0.3 > got[1].score


def test_the_driver_gets_the_finished_model_and_no_texts(spark, monkeypatch):
    # Made-up texts; "grumblat" stands for an insult.
    rows = [(f"word{i} here and there", 0) for i in range(40)] + [(f"grumblat word{i} here", 1) for i in range(40)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    fetched = []
    for way in ("collect", "toArrow"):
        def fetch(frame, own=getattr(type(labelled), way)):
            fetched.extend(frame.columns)
            return own(frame)
        monkeypatch.setattr(type(labelled), way, fetch)
    weights, bias = fit_toxicity(labelled)
    assert "text" not in fetched and len(weights) == toxicity.BUCKETS and weights.any() and math.isfinite(bias)


def test_base_score_is_exact_and_the_model_beats_it_on_held_out_rows(spark):
    rng = random.Random(7)
    often = ["the", "of", "And", "to"]
    word = lambda: rng.choice(often) if rng.random() < .5 else "w%d" % int(rng.paretovariate(0.6))
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 120))), i % 10 == 0) for i in range(500)]
    rows += [(900, None, False), (901, "", True), (902, " \n", None), (903, "new1 new2 É", True), (1, rows[1][1], False)]
    tokens = lambda t: SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    count = Counter(w for _, t, held in rows if not held for w in tokens(t))
    n, v = sum(count.values()), len(count)
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + .1) / (n + .1 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def seat_one_by_one(pairs: Counter, discount: float, upper: float, sweeps: int) -> dict:
    """Mean probability of each word after each context: customers are seated singly, all dishes in turn."""
    rng, theta = random.Random(3), 1.0
    words, contexts = sorted({w for _, w in pairs}), sorted({c for c, _ in pairs})
    tables = {p: 1 for p in pairs}
    above, mean = {w: 1 for w in words}, Counter()

    def reseat(n: int, beside: int, chance: float, d: float) -> int:
        t = 1
        for sitting in range(1, n):
            new = (theta + d * (beside + t)) * chance
            t += rng.random() < new / (new + sitting - d * t)
        return t

    for sweep in range(sweeps):
        sent = Counter()
        for (_, w), t in tables.items():
            sent[w] += t
        for w in words:
            above[w] = reseat(sent[w], sum(above.values()) - above[w], 1 / (len(words) + 1), upper)
        total = theta + sum(sent.values())
        new = (theta + upper * sum(above.values())) / (len(words) + 1)
        parent = {w: (sent[w] - upper * above[w] + new) / total for w in words} | {"?": new / total}
        for c in contexts:
            own = {w: (n, tables[c, w]) for (x, w), n in pairs.items() if x == c}
            for w in parent:
                n, t = own.get(w, (0, 0))
                mean[c, w] += (n - discount * t + (theta + discount * sum(t for _, t in own.values())) * parent[w]) / (
                    theta + sum(n for n, _ in own.values())) / sweeps
        for c, w in pairs:
            beside = sum(t for (x, _), t in tables.items() if x == c) - tables[c, w]
            tables[c, w] = reseat(pairs[c, w], beside, parent[w], discount)
    return mean


def test_restaurants_agree_with_customers_seated_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BURN_IN", 6)
    monkeypatch.setattr(language_model, "SAMPLES", 6)
    rng = random.Random(5)
    pairs = Counter((int(rng.paretovariate(1)) % 12, int(rng.paretovariate(.8)) % 12) for _ in range(900))
    pairs.update({(c, c): 1 for c in range(12)})
    model = sample_restaurants(spark.createDataFrame([(c, w, n) for (c, w), n in pairs.items()], "context int, word int, n long"))
    sizes = list(pairs.values())
    inside = Counter(w for _, w in pairs)
    share = lambda counts: min(.95, max(.05, counts.count(1) / max(1, counts.count(1) + 2 * counts.count(2)))) if {1, 2} & set(counts) else .5
    assert math.isclose(model.discount, share(sizes))
    want = seat_one_by_one(pairs, model.discount, share(list(inside.values())), sweeps=300)
    words = {r.name: r for r in model.words.collect()}
    tables = {(r.context, r.word): r.tables for r in model.pairs.collect()}
    for c in range(12):
        crowd = sum(n for (x, _), n in pairs.items() if x == c)
        got = {}
        for w in [*range(12), "?"]:
            parent = model.unseen if w == "?" else words[w].parent
            n = pairs.get((c, w), 0)
            new = np.mean([(1 + model.discount * t) * p for t, p in zip(words[c].tables, parent)])
            got[w] = (n - model.discount * tables.get((c, w), min(n, 1)) + new) / (1 + crowd)
        assert math.isclose(sum(got.values()), 1, abs_tol=1e-5)  # dishes and one new word
        assert all(abs(got[w] - want[c, w]) < 0.03 for w in got), (c, got)


def test_every_word_is_a_context(spark):
    # Made-up pairs of rare words: each first word is always followed by its own second word.
    rng = random.Random(9)
    text = lambda: " ".join(f"a{i} b{i}" for i in (rng.randrange(300) for _ in range(40)))
    rows = [(i, text(), i % 10 == 0) for i in range(400)]
    held = [r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect() if r.held_out]
    # Knowing the pairs saves nearly all of the second word's surprise, and the first word's is log10(300).
    assert sum(r.score for r in held) / sum(r.n_tokens for r in held) > -1.45
    assert sum(r.base_score for r in held) / sum(r.n_tokens for r in held) < -2.6


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert score_texts(none).collect() == []
    unread = spark.createDataFrame([(1, "all held out", True)], none.schema)
    assert [(r.n_known, r.train_tokens) for r in score_texts(unread).collect()] == [(0, 0)]


def test_pair_keys_hold_both_names_and_fall_into_squares():
    rng = np.random.default_rng(4)
    context, word = rng.integers(0, 1 << 32, (2, 1000), dtype=np.uint32)
    for ranges in (64, 1024):
        keys = language_model.pair_keys(context, word, ranges)
        assert all((a == b).all() for a, b in zip(language_model.names_of(keys, ranges), (context, word)))
        side = int(ranges ** .5)
        square = context.astype(np.int64) * side // 2 ** 32 * side + word.astype(np.int64) * side // 2 ** 32
        assert ((keys >> np.uint64(32)).astype(np.int64) * ranges // 2 ** 32 == square).all()


def test_copies_and_shuffle_files_stay_small(spark, monkeypatch):
    # Made-up words; most pairs occur once, and they never become rows.
    written, cut = [], language_model.cut_lineage

    def count(frame, **how):
        assert how == {"clean": True}
        written.append(cut(frame, **how))
        rows.append(written[-1].count())
        return written[-1]

    rng, rows = random.Random(2), []
    monkeypatch.setattr(language_model, "cut_lineage", count)
    texts = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(400)), i % 10 == 0) for i in range(200)]
    assert score_texts(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).count() == 200
    assert max(rows) < 10_000 < len({p for _, t, _ in texts for p in zip(t.split(), t.split()[1:])})
