"""Signatures are unbiased, and groups equal the components of a brute-force comparison."""

import random

import numpy as np

from quarry.llm import near_copies as near

WORDS = [f"w{i}" for i in range(4000)]


def _edited(rng, words, edits):
    words = list(words)
    for k in rng.sample(range(len(words)), edits):
        words[k] = "edited"
    return words


def test_signature_estimates_weighted_similarity():
    rng, error = random.Random(2), []
    for _ in range(150):
        base = [rng.choice(WORDS) for _ in range(200)]
        base += base[:80] * 3  # repeated windows have counts of several
        a, b = " ".join(base), " ".join(_edited(rng, base, 12))
        agree = (near.signature(*near.bag(a)) == near.signature(*near.bag(b))).mean()
        error.append(agree - near.similarity_of(a, b))
    assert abs(np.mean(error)) < 0.01 and np.std(error) < 0.06


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([40, 300]))]
        texts += [" ".join(_edited(rng, base, rng.randint(0, len(base) // 40))) for _ in range(6)]
    texts += [texts[0], texts[0], None, "", "two words", "two words"]
    ids = [*range(len(texts) - 1), 0]  # one id twice
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(texts):
        for j in range(i):
            if near.similarity_of(a or "", texts[j] or "") >= 0.8:
                root[find(i)] = find(j)
    expected = {}
    for k in range(len(texts)):
        expected.setdefault(find(k), []).append(ids[k])
    found = {}
    for r in near.groups(docs).collect():
        found.setdefault(r.root, []).append(r.doc_id)
        assert r.class_id <= r.doc_id
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
    kept = near.keep_one(docs.withColumn("key", docs.text)).collect()
    assert len(kept) == len(found) and kept[0].asDict().keys() == {"doc_id", "text", "key"}


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    assert near.groups(docs).count() == 3
    assert near.keep_one(docs).count() == 2
    assert near.groups(docs.limit(0)).count() == 0


def test_links_between_outer_texts_of_a_large_bucket_are_found(spark, monkeypatch):
    """A chain of texts, each like its neighbours only, around one hub per bucket."""
    monkeypatch.setattr(near, "HUBS", 1)
    monkeypatch.setattr(near, "TASK_PAIRS", 50)
    rng = random.Random(5)
    words = [rng.choice(WORDS) for _ in range(300)]
    texts = []
    for k in range(40):  # every step replaces one more word, far from those before it
        words[(k * 7) % 300] = f"step{k}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near.similarity_of(texts[0], texts[-1]) < 0.5
    assert {r.class_id for r in near.groups(docs).collect()} == {0}
