"""Which tokens of two tokenizers cover the same text, and which pairs belong together.

Both tokenizers cut the same bytes, so every token is an interval.  All intervals of both are
sorted by their start, and the running maximum of their ends shows where groups break: a token
that starts at or after that maximum overlaps nothing before it.  Within a group, every token
of one tokenizer is linked to every token of the other.

How firmly two token ids belong together shows in the number of documents that link them.
Documents are aligned once, in blocks of a few thousand, and each block keeps its own
different pairs.  Only these meet the counts of the whole corpus, and go back to their block.

The first tokenizer is a byte-level vocabulary, the second a sentencepiece model.  Neither
merges across a single space between two words, so words are tokenized once and remembered.

Defined results: a space is put before every text, and special tokens written out in it are
plain text; texts that are null or empty, or that a tokenizer doesn't give back byte by byte,
have no tokens; equal rows count as documents of their own; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import byte_letters
from quarry.llm.sequences import encoder
from quarry.llm.tables import SLICE_ROWS, materialize

BLOCK_LINKS = 2_000_000  # a block of documents ends after so many links
KEPT_WORDS = 300_000
WIDE = 1_024  # groups with more links are counted by token id before they are spelled out
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


def _ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0] ... start[0] + length[0] - 1, start[1] ..., as one array."""
    end = np.cumsum(length)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(start - end + length, length)


class _Numbers(dict):
    """Words by number.  ``new`` lists those that were met since it was last emptied, and
    ``edged`` the numbers of those that are empty or have white space at an end."""

    def __init__(self):
        super().__init__()
        self.new, self.edged = [], set()

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        if not word or word[0].isspace() or word[-1].isspace():
            self.edged.add(number)
        return number


class _Words:
    """The tokens of numbered words, end to end, each word with a space before it."""

    def __init__(self, encode: Callable[[str], Sequence[int]], spelled: list[bytes]):
        self._encode, self._spelled = encode, spelled
        self._length = np.array([len(t) for t in spelled], np.int64)
        self._ids = np.empty(0, np.int64)
        self._start, self.count, self.faithful = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def add(self, words: list[str]) -> None:
        """Tokenize the next words, all but odd ones in one go."""
        odd = np.array([not w or "▁" in w or w[0].isspace() or w[-1].isspace() for w in words], bool)
        plain = [words[k] for k in np.flatnonzero(~odd)]
        ids = np.asarray(self._encode(" ".join(plain)) if plain else [], np.int64)
        if not self._gives_back(ids, plain):
            odd, plain, ids = np.ones(len(words), bool), [], ids[:0]
        start, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        end = np.cumsum([1 + len(w.encode()) for w in plain], dtype=np.int64)
        upto = np.searchsorted(np.cumsum(self._length[ids]), end) + 1
        count[~odd] = np.diff(upto, prepend=0)
        start[~odd] = upto - count[~odd]
        faithful, parts, size = ~odd, [ids], len(ids)
        for k in np.flatnonzero(odd):
            parts.append(np.asarray(self._encode(words[k]), np.int64))
            faithful[k] = self._gives_back(parts[-1], [words[k]])
            start[k], count[k] = size, len(parts[-1])
            size += len(parts[-1])
        self._start = np.append(self._start, start + len(self._ids))
        self._ids = np.concatenate([self._ids, *parts])
        self.count, self.faithful = np.append(self.count, count), np.append(self.faithful, faithful)

    def _gives_back(self, ids: np.ndarray, words: list[str]) -> bool:
        return b"".join(map(self._spelled.__getitem__, ids.tolist())) == "".join(f" {w}" for w in words).encode()

    def tokens(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of ``words`` and their lengths in bytes."""
        ids = self._ids[_ragged(self._start[words], self.count[words])]
        return ids, self._length[ids]


class Aligned(NamedTuple):
    """Groups of some texts, with the tokens in the order group, tokenizer, place."""

    text: np.ndarray   # of every token: the text it belongs to
    group: np.ndarray  # numbered through all texts
    side: np.ndarray   # 0 for the first tokenizer, 1 for the second
    ids: np.ndarray
    start: np.ndarray  # byte offsets, through all texts
    end: np.ndarray


class TokenizerPair:
    """Two tokenizers, given as a vocabulary's JSON text and a model file's bytes."""

    def __init__(self, vocabulary_json: str, model: bytes):
        spec = json.loads(vocabulary_json)
        for token in spec.pop("added_tokens", []):  # plain text here
            spec["model"]["vocab"].pop(token["content"], None)
        encode = encoder(json.dumps(spec))
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        first = [b""] * (max(spec["model"]["vocab"].values()) + 1)
        for token, i in spec["model"]["vocab"].items():
            first[i] = bytes(byte[c] for c in token)

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        second = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
                  for i, n in enumerate(names)]
        self._by_word = not any("▁" in n.lstrip("▁") for n in names)
        space = [pieces.piece_to_id("▁")]
        self.sizes = len(first), len(second)
        self._new_words = lambda: (_Words(lambda w: encode(" " + w), first),
                                   _Words(lambda w: pieces.encode(w) if w else space, second))
        self._index, self._words = _Numbers(), self._new_words()
        # Every token id as text, followed by what separates it from the next token.
        self._shown = [np.array([f"{i}{sign}" for i in range(max(self.sizes))], object) for sign in ",|;"]

    def _word_numbers(self, text: str) -> np.ndarray:
        index = self._index
        numbers = list(map(index.__getitem__, text.split(" ") if self._by_word else [text]))
        if index.edged and not index.edged.isdisjoint(numbers):  # cut only between words
            numbers = list(map(index.__getitem__, _WORD_BREAK.split(text) if self._by_word else [text]))
        return np.array(numbers, np.int64)

    def align(self, texts: list[str | None]) -> Aligned:
        """The groups of ``texts``; those without tokens have none."""
        if len(self._index) > KEPT_WORDS:
            self._index, self._words = _Numbers(), self._new_words()
        numbers = [self._word_numbers(t) if t else np.empty(0, np.int64) for t in texts]
        new, self._index.new = self._index.new, []
        for words in self._words:
            words.add(new)
        faithful = self._words[0].faithful & self._words[1].faithful
        numbers = [n if faithful[n].all() else n[:0] for n in numbers]
        text = np.repeat(np.arange(len(texts)), list(map(len, numbers)))
        word = np.concatenate([np.empty(0, np.int64), *numbers])
        tokens = []
        for side, words in enumerate(self._words):
            ids, length = words.tokens(word)
            end = np.cumsum(length)
            tokens.append((np.repeat(text, words.count[word]), np.full(len(ids), side, np.int8), ids, end - length, end))
        return coalesced(*map(np.concatenate, zip(*tokens)))

    def digests(self, found: Aligned, n_texts: int) -> list[str]:
        """SHA-256 of every text's groups, written like ``1,2|3;4|5,6``: the ids of both
        tokenizers, group by group; empty for texts without tokens."""
        same_group = np.diff(found.group, append=-1) == 0
        sign = np.where(same_group, np.where(np.diff(found.side, append=0) != 0, 1, 0), 2)
        shown = np.choose(sign, [t[found.ids] for t in self._shown]) if len(sign) else np.empty(0, object)
        ends = np.searchsorted(found.text, np.arange(n_texts + 1))
        return [hashlib.sha256("".join(shown[a:b].tolist())[:-1].encode()).hexdigest() if a < b else ""
                for a, b in zip(ends[:-1], ends[1:])]


def coalesced(text, side, ids, start, end) -> Aligned:
    """Tokens of both tokenizers, in any order, in groups that share no bytes."""
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = start[order][1:] >= reach[:-1]
    group = np.cumsum(breaks) - 1
    by_side = np.argsort(group * 2 + side[order], kind="stable")
    order = order[by_side]
    return Aligned(text[order], group[by_side], side[order], ids[order], start[order], end[order])


def links(found: Aligned, second_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text``, ``pair`` and ``times`` of every pair of token ids that a text links.

    A pair is one number: the first id times the second tokenizer's size, plus the second id.
    """
    n_groups = found.group[-1] + 1 if len(found.group) else 0
    counts = np.bincount(found.group * 2 + found.side, minlength=2 * n_groups).reshape(-1, 2)
    begin = np.cumsum(counts.ravel()).reshape(-1, 2) - counts
    wide = counts[:, 0] * counts[:, 1] > WIDE
    a = np.flatnonzero((found.side == 0) & ~wide[found.group])
    partners = counts[found.group[a], 1]
    b = _ragged(begin[found.group[a], 1], partners)
    a = np.repeat(a, partners)
    text, times = [found.text[a]], [np.ones(len(a), np.int64)]
    pair = [found.ids[a].astype(np.int64) * second_size + found.ids[b]]
    for g in np.flatnonzero(wide):
        (x, n), (y, m) = (np.unique(found.ids[s:s + c], return_counts=True) for s, c in zip(begin[g], counts[g]))
        pair.append((x[:, None].astype(np.int64) * second_size + y).ravel())
        times.append((n[:, None] * m).ravel())
        text.append(np.full(len(pair[-1]), found.text[begin[g, 0]]))
    text, pair, times = map(np.concatenate, (text, pair, times))
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    new = np.ones(len(pair), bool)
    new[1:] = (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], pair[at], np.add.reduceat(times, at) if len(at) else times


def read_model(name: str, folder: str | None = None) -> bytes:
    """The bytes of a model file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def tokenizer_pair(vocabulary_json: str, model: bytes) -> TokenizerPair:
    """One pair per Python worker."""
    return TokenizerPair(vocabulary_json, model)


def groups(docs: DataFrame, vocabulary_json: str, model: bytes, *, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """One row per group of every document: ``doc_id``, ``group_no`` (from 0), ``start_byte``
    and ``end_byte`` in the text after its added space, and the tokens ``a_ids`` and ``b_ids``."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(vocabulary_json, model)
        for batch in batches:
            for k in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(k, SLICE_ROWS)
                found = pair.align(rows.column(1).to_pylist())
                if not len(found.ids):
                    continue
                cut = np.flatnonzero(np.diff(found.group * 2 + found.side, prepend=-1))
                owner = found.text[cut[::2]]
                origin = found.start[np.searchsorted(found.text, owner)]
                lists = pa.ListArray.from_arrays(pa.array(np.append(cut, len(found.ids)), pa.int32()),
                                                 pa.array(found.ids, pa.int32()))
                a, b = (lists.take(pa.array(np.arange(s, len(cut), 2))) for s in (0, 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0).take(pa.array(owner)),
                    "group_no": pa.array(np.arange(len(owner)) - np.searchsorted(owner, owner), pa.int32()),
                    "start_byte": found.start[cut[::2]] - origin,
                    "end_byte": found.end[np.append(cut[2::2], len(found.ids)) - 1] - origin, "a_ids": a, "b_ids": b})

    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).mapInArrow(
        run, f"doc_id {id_type}, group_no int, start_byte long, end_byte long, a_ids array<int>, b_ids array<int>")


_PER_TEXT = ("n_a", "n_b", "n_groups", "n_links", "n_pairs")


def _blocks(docs: DataFrame, vocabulary_json: str, model: bytes, id_type: str) -> DataFrame:
    """Blocks of aligned documents.

    The lists have one entry per document.  ``links`` packs the pairs of all documents, end to
    end, as their places in ``pairs``, and how often each is linked.
    """
    lists = ", ".join(f"{c} array<long>" for c in _PER_TEXT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, press = tokenizer_pair(vocabulary_json, model), zstandard.ZstdCompressor(1)
        parts: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids, digests, counts, pairs, times = zip(*parts)
            parts.clear()
            known, place = np.unique(np.concatenate(pairs), return_inverse=True)
            packed = np.stack([place, np.concatenate(times)]).astype(np.int32)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_pydict({
                "doc_id": one(pa.concat_arrays(ids)), "groups_sha256": one(pa.array([d for ds in digests for d in ds], pa.string())),
                **{c: one(pa.array(v)) for c, v in zip(_PER_TEXT, np.concatenate(counts, axis=1))},
                "pairs": one(pa.array(known)), "docs": one(pa.array(np.bincount(place, minlength=len(known)))),
                "links": pa.array([press.compress(packed.tobytes())], pa.binary())})

        for batch in batches:
            for k in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(k, SLICE_ROWS)
                n = rows.num_rows
                found = aligner.align(rows.column(1).to_pylist())
                owner, pair, times = links(found, aligner.sizes[1])
                count = lambda texts, weights=None: np.bincount(texts, weights, minlength=n).astype(np.int64)
                first = np.diff(found.group, prepend=-1) > 0
                parts.append((rows.column(0), aligner.digests(found, n), np.stack([
                    count(found.text[found.side == 0]), count(found.text[found.side == 1]), count(found.text[first]),
                    count(owner, times), count(owner)]), pair, times))
                if sum(len(p[3]) for p in parts) >= BLOCK_LINKS:
                    yield flush()
        if parts:
            yield flush()

    return docs.mapInArrow(run, f"doc_id array<{id_type}>, groups_sha256 array<string>, {lists}, "
                                "pairs array<long>, docs array<long>, links binary")


def pair_counts(blocks: DataFrame, second_size: int) -> DataFrame:
    """``pair``, the documents that link it (``n``), and whether no partner of its first id
    has more (``is_best``)."""
    found = blocks.select(F.inline(F.arrays_zip("pairs", "docs"))).groupBy(F.col("pairs").alias("pair")).agg(
        F.sum("docs").alias("n"))
    first = F.floor(F.col("pair") / second_size)  # it has at most second_size partners
    return found.withColumn("is_best", F.col("n") == F.max("n").over(Window.partitionBy(first)))


def measure(docs: DataFrame, vocabulary_json: str, model: bytes, *, doc_id: str = "doc_id",
            text: str = "text") -> DataFrame:
    """How the tokens of every document are linked.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links,
    ``n_best`` (links to a most frequent partner of their first id), ``count_sum`` (over all
    links, the documents that have the same one) and ``groups_sha256``.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    second_size = tokenizer_pair(vocabulary_json, model).sizes[1]
    texts = docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    blocks = materialize(_blocks(texts, vocabulary_json, model, id_type)).withColumn(
        "block", F.monotonically_increasing_id())
    counts = materialize(pair_counts(blocks, second_size))
    own = blocks.select("block", F.explode("pairs").alias("pair")).join(counts, "pair")
    known = own.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "n", "is_best"))).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                values = {c: row[c].values for c in ("doc_id", "groups_sha256", *_PER_TEXT)}
                packed = zstandard.decompress(row["links"].as_py())
                place, times = np.frombuffer(packed, np.int32).reshape(2, -1).astype(np.int64)
                sums = np.zeros((2, len(place)), np.int64)
                if len(place):  # the pairs of a block are sorted, like those that come back
                    n, best = (np.asarray(row["known"].values.field(c)) for c in (1, 2))
                    sums = np.stack([times * best[place], times * n[place]])
                upto = np.column_stack([np.zeros(2, np.int64), np.cumsum(sums, axis=1)])
                end = np.cumsum(np.asarray(values["n_pairs"]))
                n_best, count_sum = upto[:, end] - upto[:, end - np.asarray(values.pop("n_pairs"))]
                yield pa.RecordBatch.from_pydict({**values, "n_best": n_best, "count_sum": count_sum})

    columns = ", ".join(f"{c} long" for c in _PER_TEXT[:-1])
    return blocks.drop("pairs", "docs").join(known, "block", "left").drop("block").mapInArrow(
        run, f"doc_id {id_type}, groups_sha256 string, {columns}, n_best long, count_sum long")
