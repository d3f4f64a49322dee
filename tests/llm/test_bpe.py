"""Encoding and decoding agree with the tokenizers library on any text."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe

NAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))


def test_random_texts(library):
    codec = bpe.BytePairCodec(bpe.read_vocabulary(NAME), memo_entries=50)  # memo turns over often
    pool = [*"  \n\t\r\x1c\x85\xa0　²Ⅷ٣abcThe'sre'll,.!?#$-_éß字😀́\x00", "<|endoftext|>", "hello",
            " world", "    ", "aaaa", "internationalisation"]
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice(pool) for _ in range(rng.randint(0, 14)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids, repr(text)
        assert codec.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)


def test_columns(spark, library):
    long = "word " * 30_000
    rows = [(1, "a text", "x"), (2, None, None), (3, "", "x"), (None, long, "x"), (1, "a text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = bpe.read_vocabulary(NAME)
    out = bpe.encode(docs, vocabulary).withColumn("back", bpe.decode(F.col("ids"), vocabulary)).collect()
    assert [r.text for r in out] == [r[1] for r in rows]
    for r in out:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")
    checked = bpe.encode(docs, vocabulary, keep=["text"], lossless="same").collect()
    assert [r.ids for r in checked] == [r.ids for r in out] and all(r.same for r in checked)
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0
