"""Groups, links and counts equal a comparison of all byte ranges, token by token."""

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment
from quarry.llm.bpe import byte_letters, read_vocabulary

TEXTS = [
    "The quick brown fox jumps over the lazy dog, twice.", "the quick fox", "the quick fox",
    None, "", " ", "  two  spaces ", "tabs\tand\n\nlines \n end ", "naïve café, 東京都 と 😀😀 emoji",
    "<|endoftext|> and </s> are <0x0A> plain", "a mark ▁ that becomes a space", "x" * 3000, "ab" * 900 + " ab",
    " odd spaces　here", "null \x00 byte", "don't we'll 12345 67,890.12", "Überraschung über Überraschungen",
]


@pytest.fixture(scope="module")
def files():
    return read_vocabulary("byte_bpe_50k.json"), alignment.read_model("piece_bpe_32k.model")


def _tokens(files):
    """A slow way to the tokens of both, with the bytes of each."""
    whole = Tokenizer.from_str(files[0])
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    byte = {c: b for b, c in enumerate(byte_letters())}

    def split(text):
        encoded = whole.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(byte[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
        same = b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode()
        return (a, b) if text and same else ([], [])
    return split


def _groups(a, b):
    ends = [set(), set()]
    for side, tokens in enumerate((a, b)):
        at = 0
        for _, t in tokens:
            at += len(t)
            ends[side].add(at)
    cuts = sorted(ends[0] & ends[1])
    out = [([], []) for _ in cuts]
    for side, tokens in enumerate((a, b)):
        at = 0
        for i, t in tokens:
            at += len(t)
            out[next(k for k, c in enumerate(cuts) if at <= c)][side].append(i)
    return out


def test_measures_equal_brute_force(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 40)  # several blocks
    split = _tokens(files)
    rows = [_groups(*split(t or "")) for t in TEXTS]
    held = Counter()
    for found in rows:
        held.update({(a, b) for g in found for a in g[0] for b in g[1]})
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    got = {r.doc_id: r for r in alignment.measure(docs, *files).collect()}
    assert len(got) == len(TEXTS)
    for k, found in enumerate(rows):
        linked = [(a, b) for g in found for a in g[0] for b in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        assert got[k].asDict() == {
            "doc_id": k, "n_a": sum(len(g[0]) for g in found), "n_b": sum(len(g[1]) for g in found),
            "n_groups": len(found), "n_links": len(linked), "n_best": sum(held[p] == best[p[0]] for p in linked),
            "count_sum": sum(held[p] for p in linked),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if found else ""}, TEXTS[k]


def test_groups_list_tokens_and_bytes(spark, files):
    split = _tokens(files)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    got = defaultdict(list)
    for r in alignment.groups(docs, *files).orderBy("doc_id", "group_no").collect():
        assert r.group_no == len(got[r.doc_id])
        assert r.start_byte == (got[r.doc_id][-1].end_byte if got[r.doc_id] else 0)
        got[r.doc_id].append(r)
    for k, text in enumerate(TEXTS):
        expected = _groups(*split(text or ""))
        assert [(r.a_ids, r.b_ids) for r in got[k]] == expected
        assert not expected or got[k][-1].end_byte == len((" " + text).encode())


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.measure(docs, *files).count() == 0
    assert alignment.groups(docs, *files).count() == 0
