"""The permutation is one, and the shards give back every text in slot order."""

import glob

import numpy as np
import pytest

from quarry.llm import bpe, sequences


@pytest.mark.parametrize("n", [1, 2, 3, 1000, 4097])
def test_permutation(n):
    one, other = (sequences.permute(np.arange(n), n, key) for key in (1, 2))
    assert sorted(one) == list(range(n))
    assert n < 1000 or (one != other).mean() > 0.9


def test_round_trip(spark, tmp_path):
    texts = [f"text {k} " + "word\n" * (k % 50) for k in range(300)] + ["", None, "long " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(3)
    vocabulary, length = bpe.read_vocabulary("byte_bpe_50k.json"), 16
    index = sequences.write_in_training_order(docs, vocabulary, str(tmp_path / "out"), key=3, length=length,
                                              most_rows=100).collect()
    records = {}
    for shard in {r.shard for r in index}:
        name, = glob.glob(f"{tmp_path}/out/shard={shard}/part-*")
        with open(name, "rb") as f:
            rows = sequences.read_records(f.read(), length)
        for slot in (r.slot for r in index if r.shard == shard):
            records[slot] = rows[slot % 100]
    assert sorted(records) == list(range(len(index)))
    # in input order, the documents of a sequence go on in the next one
    codec = bpe.codec(vocabulary)
    end = codec.size - 1
    place = {int(s): k for k, s in enumerate(sequences.permute(np.arange(len(index)), len(index), 3))}
    stream = np.concatenate([records[s] for s in sorted(records, key=place.get)])
    found = [codec.decode(t[t != end].astype(int)) for t in np.split(stream, np.flatnonzero(stream == end) + 1)
             if len(t) > 1]
    assert found == [t for t in texts if t]


@pytest.mark.parametrize("text", [
    "", "word " * 50, "héé ab\u0301 <|endoftext|> x", " \n\t  a", "?!" * 5000, "a" * 200_000, " " * 2_000_000 + "x"])
def test_fast_encoder_gives_the_same_ids(text):
    vocabulary = bpe.read_vocabulary("byte_bpe_50k.json")
    assert np.array_equal(sequences.encoder(vocabulary)(text), bpe.codec(vocabulary).encode(text))


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    out = sequences.write_in_training_order(docs, bpe.read_vocabulary("byte_bpe_50k.json"), str(tmp_path / "out"), key=3)
    assert out.count() == 0
