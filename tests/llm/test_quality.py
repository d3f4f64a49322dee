"""Measures equal a plain count; votes separate made-up junk from running text."""

import random
import re

from quarry.llm import quality


def test_measures():
    text = "a b c d e\nx a b c d e\n\n \na b c d e\n#é| y z"
    n_words, chars, symbols, dup_lines, repeated, *_ = quality.measure(text)
    words = re.findall("[^\\x20\\x09-\\x0D]+", text)
    windows = list(zip(*(words[k:] for k in range(5))))
    marked = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    assert (n_words, chars) == (len(words), sum(map(len, words)))
    assert (symbols, dup_lines, repeated) == (2, 1, len(marked))


def test_verdicts(spark):
    rng = random.Random(7)
    plain = ["the", "of", "and", "in", "a"] + [f"{a}{b}" for a in ("sto", "bri", "clea") for b in ("ne", "dge", "rs")]
    text = lambda k: " ".join(rng.choice(plain) for _ in range(60))
    junk = lambda k: " ".join(f"qz{k}rt{j}### |" for j in range(60))
    rows = [(k, text(k)) for k in range(60)] + [(100 + k, junk(k)) for k in range(15)]
    rows += [(200, None), (201, ""), (202, "spam " * 400), (None, text(0)), (0, text(0))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(out[k].kept for k in range(60)) and out[None].kept
    assert not any(out[k].kept for k in range(100, 115))
    assert all(out[k].base_failed and not out[k].kept for k in (200, 201, 202))
    assert quality.judge(docs.limit(0)).count() == 0
