"""Token sequences written in training order, as binary shards of fixed stride.

Documents are encoded and packed into sequences of ``length`` tokens.  A keyed Feistel
network permutes the numbers 0 to n - 1 without a table: it mixes numbers of an even
count of bits, and a result of n or more is mixed again until it falls below n (cycle
walking).  Sequence i goes to slot ``permutation(i)``; shard s holds the slots from
``s * shard_rows`` on.  A trainer reads the shards from front to back and can go on at any
slot, as slot k is at byte ``k % shard_rows * stride`` of its shard.

Each record is its token ids, little-endian in 2 or 4 bytes, and one final newline.

Encoding takes most of the time here, so it is left to the tiktoken library, which is about
three times as fast as ``bpe`` and gives the same ids.

Defined results: null and empty texts add nothing; every other text ends with ``end_id``;
the last sequence of an input partition is filled up with ``end_id``; an empty table writes
no shard.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from quarry.llm.bpe import WORDS, byte_letters, codec
from quarry.llm.hashing import mix
from quarry.session import new_output_dir

ROUNDS = 6
ROWS_OUT = 1024  # sequences handed over at once
# Packed sequences are written once and read once: large pages, pressed hard, save a tenth of them.
PACKED_FORMAT = {"compression": "zstd", "parquet.compression.codec.zstd.level": 9,
                 "parquet.page.size": 4 << 20}


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where the keyed permutation of 0 to ``n - 1`` sends each of ``numbers``."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key % 2 ** 64], np.uint64)))
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def id_type(vocabulary_json: str) -> np.dtype:
    """The smallest type that holds every id of the vocabulary."""
    return np.dtype("<u2" if codec(vocabulary_json).size <= 1 << 16 else "<u4")


@lru_cache(maxsize=2)
def encoder(vocabulary_json: str) -> Callable[[str], np.ndarray]:
    """A fast function from a text to its token ids.

    It merges by token id, so the ids must follow the order of the merges.
    """
    spec = json.loads(vocabulary_json)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    made = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
    if made != sorted(made):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=WORDS.pattern, mergeable_ranks=ranks,
                             special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its splitter gives up on very long runs of white space
            return codec(vocabulary_json).encode(text)

    return encode


def pack(docs: DataFrame, vocabulary_json: str, length: int, end_id: int, *,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of ``length`` tokens: ``part`` and ``number`` (their place in the input),
    ``doc_ids`` and ``tokens``."""
    kind = id_type(vocabulary_json)
    own_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(vocabulary_json)
        waiting, filled, owners, number = [], 0, [], 0
        rows: list[tuple] = []
        arrow_type = None

        def flush() -> pa.RecordBatch:
            numbers, ids, tokens = zip(*rows)
            rows.clear()
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(numbers), pa.int32()), "number": pa.array(numbers, pa.int64()),
                "doc_ids": pa.array(ids, pa.list_(arrow_type)), "tokens": pa.array(tokens, pa.binary())})

        for batch in batches:
            arrow_type = batch.column(0).type
            for own, words in zip(batch.column(0), batch.column(1)):
                if not words.as_py():
                    continue
                ids = np.append(encode(words.as_py()), end_id).astype(kind)
                while len(ids):
                    taken, ids = ids[:length - filled], ids[length - filled:]
                    waiting.append(taken)
                    owners.append(own.as_py())
                    filled += len(taken)
                    if filled == length:
                        rows.append((number, owners, np.concatenate(waiting).tobytes()))
                        waiting, filled, owners, number = [], 0, [], number + 1
                        if len(rows) == ROWS_OUT:
                            yield flush()
        if filled:
            waiting.append(np.full(length - filled, end_id, kind))
            rows.append((number, owners, np.concatenate(waiting).tobytes()))
        if rows:
            yield flush()

    return docs.select(doc_id, text).mapInArrow(
        run, f"part int, number long, doc_ids array<{own_type}>, tokens binary")


@F.arrow_udf(BinaryType())
def shrink(tokens: pa.Array) -> pa.Array:
    press = zstandard.ZstdCompressor(3)
    return pa.array([press.compress(t) for t in tokens.to_pylist()], pa.binary())


@F.arrow_udf(BinaryType())
def unpack(tokens: pa.Array) -> pa.Array:
    press = zstandard.ZstdDecompressor()
    return pa.array([press.decompress(t) for t in tokens.to_pylist()], pa.binary())


def write_in_training_order(docs: DataFrame, vocabulary_json: str, out_dir: str, *, key: int,
                            length: int = 1024, end_id: int | None = None, doc_id: str = "doc_id",
                            text: str = "text", min_shards: int = 256,
                            most_rows: int = 65_536) -> DataFrame:
    """Write the shards to ``out_dir/shard=<s>/`` and return their index: ``slot``, ``shard``,
    ``byte_offset`` and ``doc_ids`` of every sequence.

    A shard holds ``n / min_shards`` sequences, but at least 1,024 and at most ``most_rows``.
    """
    spark = docs.sparkSession
    end_id = codec(vocabulary_json).size - 1 if end_id is None else end_id
    packed_dir = new_output_dir(spark, "packed-sequences")
    pack(docs, vocabulary_json, length, end_id, doc_id=doc_id, text=text).write.options(
        **PACKED_FORMAT).parquet(packed_dir)
    packed = spark.read.parquet(packed_dir)
    counts = dict(packed.groupBy("part").count().collect())  # one row per input partition
    parts = sorted(counts)
    before = dict(zip(parts, np.cumsum([0, *(counts[p] for p in parts)]).tolist()))
    n = sum(counts.values())
    shard_rows = min(most_rows, max(1024, -(-n // min_shards)))
    stride = length * id_type(vocabulary_json).itemsize + 1

    @F.arrow_udf(LongType())
    def slot(part: pa.Array, number: pa.Array) -> pa.Array:
        start = np.array([before[p] for p in part.to_pylist()], np.int64)
        return pa.array(permute(start + np.asarray(number), n, key))

    placed = (packed.withColumn("slot", slot("part", "number"))
              .withColumn("shard", F.floor(F.col("slot") / shard_rows)))
    (placed.select("slot", "shard", shrink("tokens").alias("tokens")).repartition("shard").sortWithinPartitions("shard", "slot")
     .select("shard", unpack("tokens").cast("string").alias("record"))
     .write.partitionBy("shard").option("lineSep", "\n").text(out_dir))
    return placed.select("slot", "shard", (F.col("slot") % shard_rows * stride).alias("byte_offset"),
                         "doc_ids")


def read_records(shard: bytes, length: int, kind: str = "<u2") -> np.ndarray:
    """The token ids of a shard (or of whole records from its middle), a row per sequence."""
    return np.frombuffer(shard, np.dtype([("ids", kind, (length,)), ("end", "u1")]))["ids"]
