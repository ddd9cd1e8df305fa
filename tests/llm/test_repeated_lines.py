"""Dropped lines against a plain version on small made-up documents."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict

from parcelflow.llm.repeated_lines import drop_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, shortest, documents):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        first = lambda line: min(holders[key(line)], key=lambda i: (i is None, i or 0))
        kept = [x for x in lines if len(key(x)) < shortest or len(holders[key(x)]) < documents or first(x) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def made_up_documents() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    shared = ["All rights reserved", "ÉCOLE et école ici", "école ET école ici", "short", "", "  \t", "x" * 3000, "ten chars."]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(80):
        lines = [f"line {rng.randint(0, 200)} of its own" for _ in range(rng.randint(0, 8))]
        lines += [rng.choice(["", " ", "\t\x0b"]) + rng.choice([s, s.upper().replace("É", "é")]) + rng.choice(["", "\r"])
                  for s in rng.choices(shared, k=rng.randint(0, 6))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[3][1]), (5, rows[5][1]), (6, "All rights reserved\nof another text"),
             (None, "All rights reserved\nonly without an id"), (None, "only without an id")]
    return rows + [(200, "\n".join(["All rights reserved", "one more line here"] * 3000))]


def test_shared_lines_stay_only_in_the_first_document(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for shortest, documents in ((10, 2), (3, 4)):
        got = drop_repeated_lines(docs, shortest, documents).collect()
        assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in got), key=repr) == plain(rows, shortest, documents)


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "the same line", 5, "a"), (2, "the same line", 6, "b")],
                                 "doc_id long, text string, gone int, kept string")
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert (got[1].kept, got[2].kept, got[2].gone, got[2].text) == ("the same line", "", 6, "the same line")
    assert drop_repeated_lines(docs.limit(0)).collect() == []
