"""Byte-pair encoding and decoding with a published vocabulary.

A text is cut into words by the vocabulary's split pattern, and each word becomes the
token sequence that applying the merges in order would give.  Instead of simulating
the merges, the encoder walks the word once: an Aho-Corasick automaton lists the
tokens that match at each position, the walk takes the longest one that is compatible
with the token before it, and steps back where none is.  Two neighbouring tokens are
compatible when merging their joined bytes gives back exactly these two tokens; that
table of pairs is filled as pairs are met.  The encoding of every prefix is unique, so
a position that led nowhere is never tried again and the walk is linear in the word.

Decoding looks up each id's bytes in one byte string through a table of offsets.

Defined results: a null text counts as empty and has no tokens; bytes that are no
UTF-8 decode to U+FFFD; special tokens written out in a text become their own id, as
in the tokenizers library; equal rows give equal results.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from quarry.llm.tables import Recent, map_batches, one_model

# The split pattern of byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE_THEN_SPACE = re.compile(r" \s")
_DECODE_BLOCK = 1 << 18


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others follow from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, extra = [], 256
    for b in range(256):
        letters.append(chr(b if b in printable else extra))
        extra += b not in printable
    return letters


class BytePairCodec:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary_json: str, memo_entries: int = 150_000):
        spec = json.loads(vocabulary_json)
        self._letters = "".join(byte_letters())
        self._id: dict[str, int] = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        # Which two tokens each token is merged from, and at which rank (-1: one byte).
        size = max(self._id.values(), default=-1) + 1
        self._made_at, self._left, self._right = [-1] * size, [0] * size, [0] * size
        self._merge: dict[tuple[int, int], int] = {}
        whole = {i for t, i in self._id.items() if len(t) == 1}
        for rank, (a, b) in enumerate(merges):
            a, b, made = self._id[a], self._id[b], self._id[a + b]
            if made not in whole and a in whole and b in whole and self._pair_stands((a, b)):
                whole.add(made)
                self._made_at[made], self._left[made], self._right[made] = rank, a, b
            self._merge[a, b] = rank
        self._matches = ahocorasick.Automaton()
        for token, i in self._id.items():
            if i in whole:  # others never appear in an encoding
                self._matches.add_word(token, i)
        self._matches.make_automaton()
        self._reach = max(map(len, self._id), default=1)  # no match is longer
        # Each token's length, and the longest other token that it begins with (or -1).
        self._length, self._shorter = [0] * size, [-1] * size
        for token, i in self._id.items():
            self._length[i] = len(token)
            begins = (self._id.get(token[:k]) for k in range(len(token) - 1, 0, -1))
            self._shorter[i] = next((b for b in begins if b in whole), -1)
        self._compatible = Recent(self._pair_stands, memo_entries)
        self._word = Recent(self._encode_word, memo_entries // 4)
        self._after_space = Recent(self._encode_piece, memo_entries)

        byte = {c: b for b, c in enumerate(self._letters)}
        special = {t["id"]: t["content"] for t in spec.get("added_tokens", [])}
        self._special = {content: i for i, content in special.items()}
        self._special_split = re.compile(
            "(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        spelled = [b""] * (max([*self._id.values(), *special], default=-1) + 1)
        for token, i in self._id.items():
            spelled[i] = bytes(byte[c] for c in token)
        for i, content in special.items():
            spelled[i] = content.encode()
        self._bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._offset = np.cumsum([0, *map(len, spelled)])
        self.size = len(spelled)  # ids are below this

    # -- encoding ---------------------------------------------------------------

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``."""
        if not any(s in text for s in self._special):
            return np.fromiter(self._ids(text), np.int32)
        parts = self._special_split.split(text)
        return np.fromiter(chain.from_iterable(
            (self._special[p],) if k % 2 else self._ids(p) for k, p in enumerate(parts)),
            np.int32)

    def _ids(self, text: str):
        if not text:
            return ()
        if _SPACE_THEN_SPACE.search(text):
            words = (m.group() for m in WORDS.finditer(text))
            return chain.from_iterable(map(self._lookup, words))
        # A single space always starts a new word, so the text can be cut there and
        # each piece, punctuation included, looked up whole.
        first, *rest = text.split(" ")
        return chain(self._cut(first), chain.from_iterable(map(self._after_space.__getitem__, rest)))

    def _cut(self, piece: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._lookup, WORDS.findall(piece))))

    def _lookup(self, word: str) -> tuple[int, ...]:
        return self._after_space[word[1:]] if len(word) > 1 and word[0] == " " else self._word[word]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        """The tokens of a space and the ``piece`` after it."""
        spaced = " " + piece
        if piece.isalpha() or WORDS.fullmatch(spaced):
            return self._encode_word(spaced)
        return self._cut(spaced)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        letters = codecs.charmap_decode(word.encode("utf-8", "replace"), "strict", self._letters)[0]
        tokens: list[int] = []
        dead = set()  # positions from which no encoding goes on
        at, end, token = 0, len(letters), -1
        while at < end:
            if token < 0:
                # The automaton copies what it is given, so a long word goes in by pieces.
                ahead = letters[at:at + self._reach]
                token = next(self._matches.iter_long(ahead))[1]
            ahead = at + self._length[token]
            if ahead not in dead and (not tokens or self._compatible[tokens[-1], token]):
                tokens.append(token)
                at, token = ahead, -1
                continue
            token = self._shorter[token]
            while token < 0:  # nothing fits here: take the token before this place back
                dead.add(at)
                at -= self._length[tokens[-1]]
                token = self._shorter[tokens.pop()]
        return tuple(tokens)

    def _pair_stands(self, pair: tuple[int, int]) -> bool:
        """Whether no merge would cross the boundary between the two tokens.

        Walks back in time: the later of the merges that made the two tokens next to
        the boundary is undone, and a merge across it counts if it would have come
        before the one just undone (the left one first, where both are the same).
        """
        left, right = pair
        before = float("inf")
        while True:
            if self._merge.get((left, right), before) < before:
                return False
            made_left, made_right = self._made_at[left], self._made_at[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, self._right[left]
            else:
                before, right = made_right + 0.5, self._left[right]

    # -- decoding ---------------------------------------------------------------

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        blocks = (ids[k:k + _DECODE_BLOCK] for k in range(0, len(ids), _DECODE_BLOCK))
        return b"".join(map(self._spell, blocks)).decode("utf-8", "replace")

    def _spell(self, ids: np.ndarray) -> bytes:
        start = self._offset[ids]
        length = self._offset[ids + 1] - start
        end = np.cumsum(length)
        return self._bytes[np.arange(end[-1]) + np.repeat(start - end + length, length)].tobytes()


def codec(vocabulary_json: str) -> BytePairCodec:
    """The codec of a vocabulary, built once per Python worker."""
    return one_model(BytePairCodec, vocabulary_json)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``.

    Read once where the job is built, so workers need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary_json: str, *, text: str = "text", ids: str = "ids",
           keep: list[str] | None = None, lossless: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` as array column ``ids``.

    ``keep`` names the columns to carry along (default: all).  ``lossless`` names a column to
    add that says whether the ids decode to the same text.  Columns already called like the
    new ones are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (ids, lossless)]
    fields = [docs.schema[c] for c in kept]
    schema = StructType([*fields, StructField(ids, ArrayType(IntegerType()))])
    if lossless:
        schema = schema.add(lossless, BooleanType())
    n = len(kept)

    def run(batch: pa.RecordBatch) -> dict:
        encoder = codec(vocabulary_json)
        found = [encoder.encode(t.as_py() or "") for t in batch.column(n)]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
        out = dict(zip([*kept, ids], [*batch.columns[:n], lists]))
        if lossless:
            texts = batch.column(n)
            out[lossless] = pa.array([encoder.decode(i) == (t.as_py() or "") for i, t in zip(found, texts)], pa.bool_())
        return out

    cols = [F.col(f"`{c}`") for c in kept]
    return map_batches(docs.select(*cols, F.col(f"`{text}`").alias("\0text")), run, schema)


def decode(ids: Column, vocabulary_json: str) -> Column:
    """The text spelled by an array column of token ids; null stays null."""
    @F.arrow_udf("string")
    def spelled(column: pa.Array) -> pa.Array:
        decoder = codec(vocabulary_json)
        return pa.array([None if not x.is_valid else
                         decoder.decode(np.asarray(x.values)) if len(x.values) else ""
                         for x in column], pa.string())
    return spelled(ids)
