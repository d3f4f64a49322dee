"""Passages of ``LENGTH`` words or more that occur in several places, with a sparse suffix
array.

Of all suffixes of all texts only those at content-selected positions are kept: a window
of ``SPREAD`` neighbouring positions keeps the one whose first ``CORE`` words have the
smallest hash (its minimiser).  As ``CORE + SPREAD - 1 = LENGTH``, copies of a passage of
that length always share a kept suffix.  Suffixes whose core occurs once are dropped.

The others are sorted by core and place, and each is compared with the ``NEIGHBOURS``
before it: the match is extended to the left and to the right of the core, and counts if it
reaches ``LENGTH`` words.  A core that occurs more often than that may have its match
further away; if it is very common, its suffixes are also dealt to several tasks, of
``GROUP_ROWS`` each.  For such cores, every stretch of ``LENGTH`` words that has this core as
its minimiser and found no match yet is looked up by its hash, so no repeat is missed.

A word is marked as repeated if it lies in a stretch of ``LENGTH`` words that also occurs
earlier, in the order of the documents' keys.  The first occurrence stays unmarked, so
removing what is marked keeps one copy of everything.

Defined results: null counts as an empty text; texts under ``LENGTH`` words hold no
passage; rows equal in id and text count as one document and get the same marks; a passage
repeated within one text is marked from its second occurrence on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.hashing import _FACTOR, mix, powers, window_hashes, word_hashes
from quarry.llm.tables import map_batches, map_stream, materialize, release_memory, strings

LENGTH = 50
CORE = 20
SPREAD = LENGTH - CORE + 1
SIDE = LENGTH - CORE  # words on either side of a core that can matter
NEIGHBOURS = 8
GROUP_ROWS = 2_000
_STEPS = np.arange(SIDE + 1)


def minimisers(cores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions kept of a text, given the hashes of its windows of ``CORE`` words.

    With each comes how far before it the first and the last stretch of ``LENGTH`` words
    begin whose minimiser it is; every stretch has exactly one.
    """
    if len(cores) < SPREAD:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(cores, SPREAD)
    chosen = windows.argmin(1) + np.arange(len(windows))  # never goes back
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    at = chosen[first]
    return at, at - first, at - np.append(first[1:], len(chosen)) + 1


def _suffixes(batch: pa.RecordBatch) -> dict:
    core, doc, place, own = [], [], [], []
    for d, text in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
        cores = window_hashes(word_hashes(text), CORE)
        at, farthest, nearest = minimisers(cores)
        core.append(cores[at].view(np.int64))
        place.append(at)
        own.append(farthest * LENGTH + nearest)
        doc.append(np.full(len(at), d))
    return {"core": np.concatenate(core), "doc": np.concatenate(doc),
            "place": pa.array(np.concatenate(place), pa.int32()), "own": pa.array(np.concatenate(own), pa.int32())}


def _in_context(batch: pa.RecordBatch) -> dict | None:
    """Each kept suffix with the 32-bit hashes of the words around its core."""
    cols: dict[str, list] = {c: [] for c in ("core", "doc", "id", "place", "parts", "own",
                                             "before", "after", "words")}
    docs, ids, texts, found = (batch.column(k) for k in range(4))
    for doc, own, text, suffixes in zip(docs.to_pylist(), ids, strings(texts), found.to_pylist()):
        words = word_hashes(text).astype(np.uint32)
        padded = np.concatenate([np.zeros(SIDE, np.uint32), words, np.zeros(SIDE, np.uint32)])
        for s in suffixes:
            at = s["place"]
            left = padded[at:at + SIDE][::-1]  # the nearest word first
            right = padded[at + SIDE + CORE:at + 2 * SIDE + CORE]
            row = (s["core"], doc, own, at, s["parts"], s["own"], min(at, SIDE),
                   min(len(words) - at - CORE, SIDE), left.tobytes() + right.tobytes())
            for c, v in zip(cols.values(), row):
                c.append(v)
    cols["id"] = pa.array([v.as_py() for v in cols["id"]], ids.type)
    for c in ("place", "parts", "own", "before", "after"):
        cols[c] = pa.array(cols[c], pa.int32())
    return cols


def _same_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns of two matrices agree, by row."""
    differs = np.column_stack([a != b, np.ones(len(a), bool)])
    return differs.argmax(1)


def compare(table: pa.Table, new: int) -> list[pa.RecordBatch]:
    """Matches of the last ``new`` rows of a sorted table with the rows before them.

    Returns rows (doc, id, start, end, source, stretch): passages with a null ``stretch``,
    and stretches still to be looked up by their hash.
    """
    core, doc, place, before, after = (
        np.asarray(table[c]) for c in ("core", "doc", "place", "before", "after"))
    words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint32).reshape(-1, 2 * SIDE)
    n = len(core)
    first = n - new
    start, end = np.full(n, np.iinfo(np.int32).max), np.zeros(n, np.int64)
    source, longest = np.full(n, -1), np.zeros(n, np.int64)
    covered = np.zeros((n, SIDE + 1), bool)
    for back in range(1, NEIGHBOURS + 1):
        i = np.arange(max(first, back), n)
        j = i - back
        near = (core[i] == core[j]) & ((doc[i] != doc[j]) | (place[i] != place[j]))
        i, j = i[near], j[near]
        left = np.minimum(_same_words(words[i, :SIDE], words[j, :SIDE]),
                          np.minimum(before[i], before[j]))
        right = np.minimum(_same_words(words[i, SIDE:], words[j, SIDE:]),
                           np.minimum(after[i], after[j]))
        long = left + right >= SIDE
        i, j, left, right = i[long], j[long], left[long], right[long]
        covered[i] |= (_STEPS >= SIDE - right[:, None]) & (_STEPS <= left[:, None])
        start[i] = np.minimum(start[i], place[i] - left)
        end[i] = np.maximum(end[i], place[i] + CORE + right)
        better = left + right > longest[i]
        source[i[better]], longest[i[better]] = j[better], (left + right)[better]

    hit = np.flatnonzero(source >= 0)
    out = [_rows(table, hit, start[hit], end[hit], table["id"].take(pa.array(source[hit])), None)]
    farthest, nearest = np.divmod(np.asarray(table["own"]), LENGTH)
    unseen = (np.arange(n) >= first) & (np.asarray(table["parts"]) > 0)
    open_ = unseen[:, None] & ~covered & (_STEPS <= farthest[:, None]) & (_STEPS >= nearest[:, None])
    row, left = np.nonzero(open_)
    if len(row):
        factor = powers(_FACTOR, SIDE)
        sums = [np.column_stack([np.zeros(n, np.uint64), np.cumsum(part * factor, axis=1)])
                for part in (words[:, :SIDE], words[:, SIDE:])]
        stretch = mix(core.view(np.uint64)[row] ^ mix(
            mix(sums[0][row, left]) + sums[1][row, SIDE - left] + left.astype(np.uint64)))
        begin = place[row] - left
        out.append(_rows(table, row, begin, begin + LENGTH, pa.nulls(len(row), table["id"].type),
                         stretch.view(np.int64)))
    return out


def _rows(table: pa.Table, row, start, end, source, stretch) -> pa.RecordBatch:
    flat = lambda c: c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
    picked = pa.array(row)
    return pa.RecordBatch.from_pydict({
        "doc": flat(table["doc"].take(picked)), "id": flat(table["id"].take(picked)),
        "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()), "source": flat(source),
        "stretch": pa.nulls(len(row), pa.int64()) if stretch is None else pa.array(stretch)})


def document_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(f"`{doc_id}`"), F.coalesce(F.col(f"`{text}`"), F.lit("")))


def repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The repeated passages of every document.

    Returns ``doc`` (the document's key), ``doc_id``, ``start_word`` and ``end_word``
    (exclusive), and ``source_id``, the id of a document that holds the passage (or the
    longest part of it) earlier.  Marks that touch are joined.
    """
    texts = docs.select(document_key(doc_id, text).alias("doc"), F.col(f"`{doc_id}`").alias("id"),
                        F.col(f"`{text}`").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    suffixes = map_batches(texts.select("doc", "text"), _suffixes, "core long, doc long, place int, own int")
    # 0 for cores whose suffixes are all compared with each other.
    parts = F.when(F.col("n") > NEIGHBOURS + 1, F.ceil(F.col("n") / GROUP_ROWS)).otherwise(0).cast("int")
    recurring = (suffixes.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1")
                 .select("core", parts.alias("parts")))
    per_doc = (suffixes.join(recurring, "core").groupBy("doc")
               .agg(F.collect_set(F.struct("core", "place", "parts", "own")).alias("suffixes")))
    context = (f"core long, doc long, id {id_type}, place int, parts int, own int, "
               "before int, after int, words binary")
    part = F.pmod("doc", F.greatest("parts", F.lit(1)))
    ordered = (map_batches(texts.join(per_doc, "doc"), _in_context, context)
               .repartition("core", part).sortWithinPartitions("core", "doc", "place"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None  # the rows that end the batch before
        for batch in batches:
            if batch.num_rows:
                new = pa.Table.from_batches([batch])
                table = new if carry is None else pa.concat_tables([carry, new])
                yield from compare(table, batch.num_rows)
                carry = table.slice(max(0, table.num_rows - NEIGHBOURS))

    schema = f"doc long, id {id_type}, start int, end int, source {id_type}, stretch long"
    found = materialize(map_stream(ordered, match, schema))
    open_ = found.filter("stretch is not null")
    first = (open_.groupBy("stretch").agg(F.min(F.struct("doc", "start", "id")).alias("first"),
                                          F.count("*").alias("n")).filter("n > 1"))
    looked_up = (open_.join(first, "stretch")
                 .filter("doc <> first.doc or start <> first.start")
                 .select("doc", "id", "start", "end", F.col("first.id").alias("source")))
    marks = found.filter("stretch is null").select("doc", "id", "start", "end", "source").union(looked_up)
    in_doc = Window.partitionBy("doc").orderBy("start", "end")
    upto = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    joined = (marks.withColumn("new", F.when(F.col("start") <= upto, 0).otherwise(1))
              .withColumn("passage", F.sum("new").over(in_doc)))
    size = F.struct((F.col("end") - F.col("start")).alias("n"), "source")
    return (joined.groupBy("doc", "passage")
            .agg(F.first("id").alias("doc_id"), F.min("start").alias("start_word"),
                 F.max("end").alias("end_word"), F.max(size)["source"].alias("source_id"))
            .drop("passage"))


_WORD = re.compile(r"\S+")


def without(text: str, passages: list[tuple[int, int]]) -> str:
    """``text`` without the words from ``start`` to before ``end`` of each passage."""
    begin = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(passages):
        kept.append(text[at:begin[start]])
        at = begin[end]
    return "".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; the first occurrence stays.

    Documents of which no word is left are removed.  Other columns are as before.
    """
    span = F.struct("start_word", "end_word")
    cuts = (repeats(docs, doc_id=doc_id, text=text).groupBy("doc")
            .agg(F.collect_list(span).alias("spans")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       document_key(doc_id, text).alias("doc"))

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left = pa.array((t.as_py() if not s.is_valid else
                         without(t.as_py(), [(x["start_word"], x["end_word"]) for x in s.as_py()])
                         for t, s in zip(texts, spans)), pa.string())
        release_memory()
        return left

    # If Spark could repeat the call, the filter below would cut every text again, in a second worker.
    once = cut.asNondeterministic()
    left = rows.join(cuts, "doc", "left").withColumn("left", once(F.col(f"row.`{text}`"), "spans"))
    return (left.filter(F.col("spans").isNull() | (F.trim("left") != ""))
            .select(*[F.col("left").alias(c) if c == text else F.col(f"row.`{c}`")
                      for c in docs.columns]))
