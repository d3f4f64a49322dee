"""Phrases, counts and scores equal those of a plain count of all runs of words."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from quarry.llm import phrases


def _expected(rows, min_count, top):
    out = []
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang in {r[1] or "und" for r in rows}:
        count = Counter()
        for _, own, text in rows:
            if (own or "und") == lang:
                for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
                    words = re.findall("[^ \t]+", piece)
                    count.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        total = sum(c for p, c in count.items() if len(p) == 1)
        kept = {p: c for p, c in count.items() if len(p) > 1 and c >= min_count}
        inside = {p[i:i + k] for p, c in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if c >= count[p[i:i + k]]}
        scored = []
        for p, a in kept.items():
            if p not in inside:
                s, k = min((1000 * a * total // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def _found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, block int")
    return sorted(map(tuple, phrases.collocations(docs, **options).collect()))


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 300)  # many blocks
    rng = random.Random(4)
    words = ["the", "The", "of", "a", "Éa", "éa", "new", "york", "city", "x y", "rare1", "z"]
    fixed = ["new york city hall today", "of the", "a a a a a a", "once upon a time there"]
    rows = []
    for k in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 30))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r\n"]) for p in parts)
        rows.append((k, rng.choice(["en", "en", "de", None]), text))
    rows += [(900, "en", None), (901, "en", ""), (902, None, " . "), rows[0], rows[0]]
    for top in (40, 1200):
        expected = _expected(rows, 12, top)
        assert len(expected) > 70
        assert _found(spark, rows, min_count=12, top=top) == expected


def test_large_numbers_stay_exact(spark):
    from pyspark.sql import functions as F
    big = 3_000_000_000_001
    row = spark.createDataFrame([(big, [big + 7, big], [big, big + 9], 10 ** 14 + 3)],
                                "n long, starts array<long>, rests array<long>, n_words long")
    cut = row.select(phrases._weakest_cut(F.col("n_words")).alias("cut")).first().cut
    assert cut.score == 1000 * big * (10 ** 14 + 3) // ((big + 7) * (big + 9))


def test_stripes_are_small_and_a_long_one_is_spread():
    """A common word before 20,000 others: few bytes for each entry, and every part merges its share."""
    ids = np.arange(1, 20_002) * 3
    places = np.ravel(np.column_stack([np.ones(20_000, int), np.arange(2, 20_002), np.zeros(20_000, int)]))
    block = {"block": pa.scalar(5), "ids": pa.scalar(ids.tolist()), "places": pa.scalar(phrases._packed(places))}
    sent = phrases._sent(block, 8)
    assert sent["part"].to_pylist() == list(range(8))
    sizes = [len(phrases._unpacked(e.as_py())) // 3 for e in sent["entries"]]
    assert sum(sizes) == 20_000 and max(sizes) < 3_000
    assert sum(len(e.as_py()) for e in sent["entries"]) < 5 * 20_000


def test_words_are_not_joined_one_by_one(spark, monkeypatch):
    """Blocks get their frequent words back packed, not as a row for each word and block."""
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 300)
    made = []
    given_back = phrases._given_back
    monkeypatch.setattr(phrases, "_given_back", lambda blocks, own, *more: made.append(
        (blocks.count(), own.filter("block IS NOT NULL").count())) or given_back(blocks, own, *more))
    rows = [("en", " ".join(f"w{i}" for i in range(250)))] * 12
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 6), "lang string, text string")
    _, levels = phrases.frequent(docs, max_words=2, min_count=12)
    blocks, answers = made[0]
    assert levels[0].count() == 250 and blocks == 6
    assert answers <= blocks * 21  # 3,000 words make 21 parts


def test_nothing_frequent_and_empty_table(spark):
    assert _found(spark, [(1, "en", "only once"), (2, None, None)]) == []
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
