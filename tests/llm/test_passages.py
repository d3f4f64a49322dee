"""Marked words are exactly those in a stretch of 50 words that occurs earlier."""

import random
import weakref
from collections import defaultdict

import pytest

from quarry.llm import hashing, passages
from quarry.llm.tables import one_model

WORDS = [f"w{i}" for i in range(300)]


def _texts(rng):
    shared = [[rng.choice(WORDS) for _ in range(n)] for n in (40, 49, 50, 51, 60, 90, 200)]
    for _ in range(90):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [rng.choice(WORDS) for _ in range(rng.randint(0, 40))]
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edited"
            words += passage[rng.randint(0, 10):]
        yield " ".join(words)


@pytest.mark.parametrize("group_rows", [2_000, 5])
def test_equals_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(passages, "GROUP_ROWS", group_rows)
    texts = list(_texts(random.Random(group_rows)))
    rows = [*enumerate(texts), (500, None), (501, ""), (3, texts[3]), (None, texts[4]), (7, "ha " * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    keyed = {r.doc: (r.text or "").split() for r in docs.select(
        passages.document_key("doc_id", "text").alias("doc"), "text").collect()}
    seen, expected = set(), defaultdict(set)
    for doc in sorted(keyed):
        words = keyed[doc]
        for k in range(len(words) - passages.LENGTH + 1):
            stretch = tuple(words[k:k + passages.LENGTH])
            if stretch in seen:
                expected[doc].update(range(k, k + passages.LENGTH))
            seen.add(stretch)
    found = defaultdict(set)
    for r in passages.repeats(docs).collect():
        found[r.doc].update(range(r.start_word, r.end_word))
    assert found == expected


def test_removal_keeps_one_copy(spark):
    rng = random.Random(1)
    passage = " ".join(rng.choice(WORDS) for _ in range(60))
    rows = [(1, f"one\n{passage} end", "a"), (2, f"two {passage}\nlast", "b"), (3, passage, "c"),
            (4, None, "d"), (5, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    out = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert sum(passage in (r.text or "") for r in out.values()) == 1
    assert {4, 5} <= set(out) and out[4].text is None and out[4].doc == "d"
    assert out[1].text.replace(passage, "").split() == ["one", "end"]
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_each_text_is_cut_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    capsys.readouterr()
    passages.remove_repeats(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_word_hashes_are_freed_for_the_next_model():
    assert len(hashing.word_hashes("one two one")) == 3
    kept = one_model(hashing._word_hash, hashing.KEPT_WORDS)
    assert set(kept) >= {"one", "two"}
    gone = weakref.ref(kept)
    del kept
    one_model(dict, ())
    assert gone() is None
