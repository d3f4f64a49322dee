"""Shared passages equal those found by trying every place of both texts."""

from __future__ import annotations

import random

from quarry.operators.overlap import shared_passages


def _expected(doc, item, least):
    found = set()
    for i in range(len(doc)):
        for j in range(len(item)):
            n = 0
            while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]:
                n += 1
            if n >= least:
                found.add((i, i + n))
    return {p for p in found if not any(q != p and q[0] <= p[0] and p[1] <= q[1] for q in found)}


def test_equals_trying_all_places(spark):
    rng = random.Random(6)
    words = ["alpha", "βήτα", "c1", "d́", "e"]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    items = {k: draw(rng.randint(3, 40)) for k in range(6)}
    docs = {}
    for k in range(60):
        item = rng.choice(list(items.values()))
        cut = rng.randint(0, 10)
        docs[k] = draw(rng.randint(0, 15)) + item[cut:cut + 15] + draw(rng.randint(0, 15)) + item[cut:cut + 9]
    text = lambda ws: "".join(rng.choice([w, w.upper()]) + rng.choice([" ", ", ", "\n- ", "…"]) for w in ws)
    doc_rows = [(k, text(ws), "x") for k, ws in docs.items()] + [(900, None, "x"), (901, "", "x")]
    found = shared_passages(spark.createDataFrame(doc_rows, "doc_id long, text string, run string"),
                            spark.createDataFrame([(k, text(ws)) for k, ws in items.items()] + [(99, None)], "item_id long, text string"),
                            doc_id="doc_id", item_id="item_id", min_words=5)
    expected = {(d, i, a + 1, b - a, " ".join(doc[a:b]), (b - a) / len(doc))
                for d, doc in docs.items() for i, item in items.items() for a, b in _expected(doc, item, 5)}
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
