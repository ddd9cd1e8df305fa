"""Quality counts against plain Python, and limits on made-up sources."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from parcelflow.llm.quality import judge_quality, quantile_sketch, sketch_quantiles

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    inside = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijé") for _ in range(rng.randint(2, 9)))
    text = lambda n: " ".join(word() + rng.choice(["", "", "", ".\n"]) for _ in range(n))
    rows = [(i, text(rng.randint(60, 150)), rng.choice(["en", None]), rng.choice(["a", "b", None])) for i in range(900)]
    junk = [(1000 + i, " ".join(word() + "$$%%" for _ in range(80)), "en", "a") for i in range(20)]
    odd = [(2000, None, "en", "a"), (2001, "", None, None), (2002, "a b c " * 40, "en", "b"), (2003, "a b\na b\n a b\r\n", "x", "new"),
           (2004, text(70), "x", "new"), (2005, ("a b c d " + text(3)) * 30, "en", "a"), (0, *rows[0][1:]), (2006, "x y z x y z", "en", "a"),
           (2007, "q " * 3000, "en", "a"), (2008, "\n".join(["é|é b", "é|é b", "\t", "\t"]), "en", "a")]
    rows += junk + odd
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = judge_quality(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, t, *_ in rows:
        r = by_id[i]
        want = counts(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, (i, t and t[:60])
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert not any(by_id[1000 + i].kept for i in range(20))
    assert sum(by_id[i].kept for i in range(900)) >= 895 and by_id[2004].kept
    assert judge_quality(docs.limit(0)).collect() == []


def test_limits_follow_a_source_and_start_from_its_language(spark):
    """Texts are made up: repeats are common in the source "lists" and unknown in "clean" and "new"."""
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    repeating = lambda: words(60) + " " + " ".join([words(8)] * 5)  # 40 of 100 words
    lines = lambda: "\n".join([words(8)] * 5 + [words(8) for _ in range(5)])  # 4 of 10 lines
    rows = [(i, words(100), "en", "clean") for i in range(2000)]
    rows += [(3000 + i, repeating() if i % 2 else words(100), "en", "lists") for i in range(100)]
    rows += [(4000, repeating(), "en", "clean"), (4001, lines(), "en", "clean"), (4002, words(100), "en", "new")]
    kept = {r.doc_id: r.kept for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept[4000] and not kept[4001] and kept[4002]
    assert all(kept[i] for i in range(2000)) and all(kept[3000 + i] for i in range(100))


def test_quantiles_are_close_and_merge(spark):
    frame = spark.range(20000).select((F.col("id") % 3).alias("g"), (F.pow(F.col("id") / 20000, 4) * 1000).alias("value"))
    got = sketch_quantiles(quantile_sketch(frame, ["g"]), ["g"], {"q": 0.5, "top": 1.0}).collect()
    assert len(got) == 3 and all(abs(r.q - 62.5) < 2 and abs(r.top - 1000) < 12 for r in got)
