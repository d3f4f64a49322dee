"""Phrases whose words occur together far more often than chance, with stripes.

A stripe belongs to a phrase, its prefix, and counts the words that follow it.  Stripes of the
same prefix are merged by adding their counters, and the merged ones answer all questions: an
entry is the count of the phrase one word longer, the entries of a phrase's own stripe show
whether it mostly occurs inside a longer one, and the counts on the way from the first word on
are those of all its beginnings.

Phrases grow by one word at a time.  A phrase can only be frequent if the same phrase without
its last word and without its first word are, so each round extends only places where two
frequent phrases overlap.  Texts are read once, into blocks of about ``BLOCK_WORDS`` words
that number their words.  Each round, the first for single words, a block sends its counts and
gets back which of its own phrases are frequent in the whole corpus.  Stripes travel packed, a few bytes for each entry, and
are dealt by both prefix and following word, so that the long stripe of a common word is merged
by many tasks.  No task holds more entries than a block has words.

The word after a prefix is given as the phrase that ends in it and overlaps the rest of the
prefix; for single words that is the word itself.

Defined results: null texts have no words, a null language is ``und``; A-Z count as lower case,
all other letters as they are; equal rows count as often as they occur; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import materialize
from quarry.operators.ranking import top_k_per_group

BLOCK_WORDS = 2_000_000
BREAKS = b".,;:!?\n\v\f\r"  # no phrase goes across these
# Lower case for A-Z, a space for a tab and a full stop for every break.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + BREAKS, bytes(range(97, 123)) + b" " + b"." * len(BREAKS))


class _Numbers(dict):
    """Words by number, in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, all their lowest bytes first: the higher ones are mostly zero."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _joined(words: list[bytes]) -> bytes:
    return zstandard.compress(b" ".join(words), 1)


def _split(joined: bytes) -> list[bytes]:
    return zstandard.decompress(joined).split()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of one language each: their ``words`` with ``counts``, and ``places``, the
    number of the word at every place (from 1; 0 is a break); all packed."""
    open_: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, (numbers, parts) in open_.items():
            places = np.concatenate(parts)
            counts = np.bincount(places, minlength=len(numbers))[1:]
            yield pa.RecordBatch.from_pydict({
                "lang": [lang], "n_words": pa.array([counts.sum()], pa.int64()),
                "words": pa.array([_joined(list(numbers)[1:])], pa.binary()),
                "counts": pa.array([_packed(counts)], pa.binary()),
                "places": pa.array([_packed(places)], pa.binary())})
        open_.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            if not text.as_py():
                continue
            numbers, parts = open_.setdefault(lang.as_py(), (_Numbers({b".": 0}), []))
            words = (text.as_py().encode() + b".").translate(_PLAIN).replace(b".", b" . ").split()
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from flush()
                size = 0
    yield from flush()


def _overlaps(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two of a block's phrases follow one another, and both as one number."""
    at = np.flatnonzero((places[:-1] > 0) & (places[1:] > 0))
    return at, places[at] * (size + 1) + places[at + 1]


def _per_row(fn: Callable[[dict], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(fn({c: batch.column(c)[k] for c in batch.schema.names}))
    return run


def _dealt(part: np.ndarray, parts: int) -> list[np.ndarray]:
    """Which entries belong to each of ``parts``."""
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts, dtype=part.dtype)))


def _dealt_words(words: list[bytes], parts: int) -> list[np.ndarray]:
    return _dealt(np.fromiter(map(crc32, words), np.int64, len(words)) % parts, parts)


def _sent_words(block: dict, parts: int) -> dict:
    """A block's words and their counts, packed for each part."""
    words, counts = _split(block["words"].as_py()), _unpacked(block["counts"].as_py())
    dealt = _dealt_words(words, parts)
    own = [k for k in range(parts) if len(dealt[k])]
    return {"part": pa.array(own, pa.int32()), "block": pa.array([block["block"].as_py()] * len(own), pa.int64()),
            "lang": pa.array([block["lang"].as_py()] * len(own), pa.string()),
            "words": pa.array([_joined([words[i] for i in dealt[k]]) for k in own], pa.binary()),
            "counts": pa.array([_packed(counts[dealt[k]]) for k in own], pa.binary())}


def _stripes(block: dict, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The entries of a block's stripes, as prefix, suffix and count, with the places where two
    phrases overlap, the entry of each, and which entries belong to each of ``parts``."""
    ids = np.asarray(block["ids"].values)
    at, found = _overlaps(_unpacked(block["places"].as_py()), len(ids))
    pair, entry, n = np.unique(found, return_inverse=True, return_counts=True)
    prefix, suffix = (ids[k - 1] for k in np.divmod(pair, len(ids) + 1))
    mixed = (prefix.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    part = (mixed >> np.uint64(32)) % np.uint64(parts)
    return np.stack([prefix, suffix, n]), at, entry, _dealt(part, parts)


def _sent(block: dict, parts: int) -> dict:
    """A block's stripes, packed for each part; prefixes are in order, so only their steps are kept."""
    entries, _, _, dealt = _stripes(block, parts)
    own = [k for k in range(parts) if len(dealt[k])]
    packed = []
    for k in own:
        prefix, suffix, n = entries[:, dealt[k]]
        packed.append(_packed(np.concatenate([np.diff(prefix, prepend=0), suffix, n])))
    return {"part": pa.array(own, pa.int32()), "block": pa.array([block["block"].as_py()] * len(own), pa.int64()),
            "entries": pa.array(packed, pa.binary())}


def _counted(part: int, parts: int, min_count: int, entries: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different entries that are frequent, their ids and counts, and the id of every entry
    (0: not frequent)."""
    different, entry = np.unique(entries, return_inverse=True)
    total = np.zeros(len(different), np.int64)
    np.add.at(total, entry, n)
    frequent = total >= min_count
    ids = np.where(frequent, np.cumsum(frequent) * parts + part, 0)
    if ids.max() >= 1 << 32:
        raise OverflowError("more than four billion frequent phrases of one length")
    return different[frequent], ids[frequent], total[frequent], ids[entry]


def _answers(part: int, blocks: pa.ChunkedArray, sizes: list[int], ids: np.ndarray, found: dict[str, pa.Array]) -> pa.Table:
    """A row for each block with the ids of its entries, and one with the phrases found."""
    answers = [_packed(own) for own in np.split(ids, np.cumsum(sizes)[:-1])]
    rows = pa.StructArray.from_arrays(list(found.values()), list(found))
    phrases = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
    return pa.table({"part": pa.array([part] * (len(sizes) + 1), pa.int32()),
                     "block": pa.array([*blocks.to_pylist(), None], pa.int64()),
                     "answer": pa.array([*answers, None], pa.binary()),
                     "phrases": pa.concat_arrays([pa.nulls(len(sizes), phrases.type), phrases])})


def _merge_words(part: int, parts: int, min_count: int, sent: pa.Table) -> pa.Table:
    """The frequent words of one part in each language, and for each block the ids of its words."""
    own = [_split(w.as_py()) for w in sent["words"]]
    sizes = [len(w) for w in own]
    words = pa.array(chain.from_iterable(own), pa.binary()).dictionary_encode()
    langs = sent["lang"].combine_chunks().dictionary_encode()
    entries = np.asarray(words.indices).astype(np.int64) * len(langs.dictionary) + np.repeat(np.asarray(langs.indices), sizes)
    n = np.concatenate([_unpacked(c.as_py()) for c in sent["counts"]])
    different, ids, total, all_ids = _counted(part, parts, min_count, entries, n)
    word, lang = np.divmod(different, len(langs.dictionary))
    return _answers(part, sent["block"], sizes, all_ids, {
        "id": pa.array(ids), "lang": langs.dictionary.take(pa.array(lang)),
        "phrase": words.dictionary.take(pa.array(word)).cast(pa.string()), "n": pa.array(total)})


def _merge(part: int, parts: int, min_count: int, stripes: pa.Table) -> pa.Table:
    """The frequent phrases of one part, and for each block the ids of its entries."""
    sent = [_unpacked(e.as_py()).reshape(3, -1) for e in stripes["entries"]]
    prefix = np.concatenate([np.cumsum(s[0]) for s in sent]).astype(np.uint64)
    suffix, n = (np.concatenate([s[k] for s in sent]) for k in (1, 2))
    pair, ids, total, all_ids = _counted(part, parts, min_count, prefix << np.uint64(32) | suffix.astype(np.uint64), n)
    return _answers(part, stripes["block"], [s.shape[1] for s in sent], all_ids, {
        "id": pa.array(ids), "prefix": pa.array((pair >> np.uint64(32)).astype(np.int64)),
        "suffix": pa.array((pair & np.uint64(0xFFFFFFFF)).astype(np.int64)), "n": pa.array(total)})


def _numbered(block: dict, places: np.ndarray, ids: np.ndarray) -> dict:
    """A block whose ``places`` hold numbers of ``ids``; runs of breaks shrink to one."""
    order = np.argsort(ids)
    rank = np.zeros(len(ids) + 1, np.int32)
    rank[order + 1] = np.arange(1, len(ids) + 1)
    places = rank[places]
    kept = places[(places > 0) | (np.append(places[1:], 0) > 0)]
    return {"block": [block["block"].as_py()], "ids": pa.array([ids[order]], pa.list_(pa.int64())),
            "places": pa.array([_packed(kept)], pa.binary())}


def _known_ids(block: dict, dealt: list[np.ndarray]) -> np.ndarray:
    """The ids of a block's entries, from the answers of all parts."""
    ids = np.zeros(sum(map(len, dealt)), np.int64)
    for known in block["known"].as_py():
        ids[dealt[known["part"]]] = _unpacked(known["answer"])
    return ids


def _frequent_words(block: dict, parts: int) -> dict:
    """The block with its frequent words."""
    ids = _known_ids(block, _dealt_words(_split(block["words"].as_py()), parts))
    frequent = ids > 0
    new = np.append(0, np.where(frequent, np.cumsum(frequent), 0))
    return _numbered(block, new[_unpacked(block["places"].as_py())], ids[frequent])


def _extended(block: dict, parts: int) -> dict:
    """The block with its frequent phrases of one word more."""
    _, at, entry, dealt = _stripes(block, parts)
    ids = _known_ids(block, dealt)
    frequent = ids > 0
    places = np.zeros(len(_unpacked(block["places"].as_py())), np.int64)
    places[at] = np.where(frequent, np.cumsum(frequent), 0)[entry]
    return _numbered(block, places, ids[frequent])


_BLOCK = "block long, ids array<long>, places binary"


def _merged(sent: DataFrame, merge: Callable[[int, int, int, pa.Table], pa.Table], parts: int, min_count: int,
            phrase: str) -> DataFrame:
    """What every part answers, with the columns of a ``phrase``."""
    return materialize(sent.groupBy("part").applyInArrow(
        lambda key, rows: merge(key[0].as_py(), parts, min_count, rows),
        f"part int, block long, answer binary, phrases array<struct<{phrase}>>"))


def _given_back(blocks: DataFrame, answers: DataFrame, step: Callable[[dict], dict]) -> DataFrame:
    """The next blocks, from what all parts answer each block."""
    known = (answers.filter("block IS NOT NULL").groupBy("block")
             .agg(F.collect_list(F.struct("part", "answer")).alias("known")))
    return materialize(blocks.join(known, "block").mapInArrow(_per_row(step), _BLOCK))


def frequent(docs: DataFrame, *, lang: str = "lang", text: str = "text", max_words: int = 5,
             min_count: int = 100) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words per language, and for each length up to ``max_words`` the phrases
    that occur at least ``min_count`` times.

    Phrases have an ``id``, ``lang``, ``phrase``, its ``last`` word and ``n``.  ``starts``
    holds the counts of its first 1, 2 ... words and ``rests`` those of all its words, all but
    the first ...; longer ones name their ``prefix`` and ``suffix``, one word shorter.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    blocks = materialize(texts.mapInArrow(
        _read, "lang string, n_words long, words binary, counts binary, places binary")).withColumn(
        "block", F.monotonically_increasing_id())
    totals = materialize(blocks.groupBy("lang").agg(F.sum("n_words").alias("n_words")).filter("n_words > 0"))
    n_words = totals.agg(F.sum("n_words")).first()[0] or 0
    parts = 1 + 2 * n_words // BLOCK_WORDS
    words = blocks.select("block", "lang", "words", "counts").mapInArrow(
        _per_row(partial(_sent_words, parts=parts)), "part int, block long, lang string, words binary, counts binary")
    answers = _merged(words, _merge_words, parts, min_count, "id:long,lang:string,phrase:string,n:long")
    shorter = answers.select(F.inline("phrases")).select(
        "id", "lang", "phrase", F.col("phrase").alias("last"), "n", F.array("n").alias("starts"), F.array("n").alias("rests"))
    levels = [shorter]
    blocks = _given_back(blocks.select("block", "words", "places"), answers, partial(_frequent_words, parts=parts))
    for size in range(2, max_words + 1):
        stripes = blocks.mapInArrow(_per_row(partial(_sent, parts=parts)), "part int, block long, entries binary")
        answers = _merged(stripes, _merge, parts, min_count, "id:long,prefix:long,suffix:long,n:long")
        merged = answers.select(F.inline("phrases"))
        first = shorter.select(F.col("id").alias("prefix"), "lang", "phrase", "starts")
        rest = shorter.select(F.col("id").alias("suffix"), "last", "rests")
        longer = materialize(merged.join(first, "prefix").join(rest, "suffix").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
            F.concat("starts", F.array("n")).alias("starts"), F.concat(F.array("n"), "rests").alias("rests"),
            "prefix", "suffix"))
        levels.append(longer)
        if size < max_words:
            blocks = _given_back(blocks, answers, partial(_extended, parts=parts))
            shorter = longer
    return totals, levels


def _weakest_cut(n_words: Column) -> Column:
    """Of all ways to cut a phrase in two, the one with the lowest ``score``: how many thousand
    times as often as chance its parts ``l`` and ``r`` meet, rounded down."""
    wide = lambda c: c.cast("decimal(38,0)")
    met = wide(F.col("n").cast("decimal(19,0)") * n_words.cast("decimal(19,0)")) * F.lit(1000).cast("decimal(4,0)")

    def cut(left: Column, k: Column) -> Column:
        right = F.get("rests", k + 1)
        by_chance = left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
        return F.struct(F.call_function("div", wide(met), wide(by_chance)).cast("long").alias("score"), k.alias("k"),
                        left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.slice("starts", 1, F.size("starts") - 1), cut))


def collocations(docs: DataFrame, *, lang: str = "lang", text: str = "text", max_words: int = 5,
                 min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``n`` (how often),
    ``l`` and ``r`` (its parts), ``n_words`` of the language, and ``score``.

    A phrase that never occurs outside one longer phrase is left out.
    """
    totals, levels = frequent(docs, lang=lang, text=text, max_words=max_words, min_count=min_count)
    scored = None
    for size in range(2, max_words + 1):
        own = levels[size - 1]
        if size < max_words:
            longer = levels[size]
            most = (longer.select(F.col("prefix").alias("id"), "n").union(longer.select("suffix", "n"))
                    .groupBy("id").agg(F.max("n").alias("most")))
            own = own.join(most, "id", "left").filter(F.col("most").isNull() | (F.col("most") < F.col("n")))
        rows = own.select("lang", "phrase", "n", "starts", "rests")
        scored = rows if scored is None else scored.union(rows)
    cut = scored.join(totals, "lang").withColumn("cut", _weakest_cut(F.col("n_words")))
    found = cut.select("lang", "phrase", "n", "cut.l", "cut.r", "n_words", "cut.score")
    order = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    return top_k_per_group(found, "lang", top, order, order, row_col="rank").select(
        "lang", "rank", "phrase", "n", "l", "r", "n_words", "score")
