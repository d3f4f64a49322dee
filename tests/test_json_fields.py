"""Typed JSON field extraction on hand-written bodies (all made up for the test)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions import json as jf

BODIES = [
    (1, '{"event": "paid", "order_id": 42, "amount": 12.345, "tags": ["a", "b"], '
        '"note": "say \\"hi\\"\\nnow \\u00e9"}'),
    (2, '{"event": 5, "order_id": "42", "amount": "7.005", "tags": {}, "note": 3}'),
    (3, '{"event": "x", "order_id'),          # truncated
    (4, ''),
    (5, None),
    (6, '[1, 2]'),                             # valid JSON, not an object
    (7, '{"amount": "abc", "order_id": 1.5}'),
    (8, '{"a": 1} trailing'),
    (9, '{"amount": -0.125, "tags": [], "order_id": 99999999999999999999}'),
    (10, '  {"event": "padded"}  '),
    (11, '\n\t{"event": "wrapped"}\r\n'),
]


def _fields(spark):
    df = spark.createDataFrame(BODIES, "id int, body string")
    v = jf.parse_object("body")
    doc = F.col("_v")
    out = df.select("id", v.alias("_v")).select(
        "id", doc.isNotNull().alias("ok"),
        jf.string_field(doc, "$.event").alias("event"),
        jf.integer_field(doc, "$.order_id").alias("ref"),
        jf.decimal_field(doc, "$.amount").alias("amount"),
        jf.array_length(doc, "$.tags").alias("n_tags"),
        jf.string_field(doc, "$.note").alias("note"))
    return {r["id"]: r for r in out.collect()}


def test_valid_bodies_and_types(spark):
    got = _fields(spark)
    r = got[1]
    assert (r.ok, r.event, r.ref, r.amount, r.n_tags) == (True, "paid", 42, Decimal("12.35"), 2)
    assert r.note == 'say "hi"\nnow é'
    r = got[2]
    assert (r.ok, r.event, r.ref, r.amount, r.n_tags, r.note) == (
        True, None, None, Decimal("7.01"), None, None)
    r = got[9]
    assert (r.amount, r.n_tags, r.ref) == (Decimal("-0.13"), 0, None)
    assert got[7].amount is None and got[7].ref is None
    assert got[10].ok and got[10].event == "padded"
    assert got[11].ok and got[11].event == "wrapped"


def test_invalid_bodies_give_nulls(spark):
    got = _fields(spark)
    for i in (3, 4, 5, 6, 8):
        r = got[i]
        assert r.ok is False
        assert (r.event, r.ref, r.amount, r.n_tags, r.note) == (None,) * 5


def test_text_after_the_object_and_rounding(spark):
    from pyspark.sql import functions as F

    from quarry.functions import json as jf

    # bodies corrupted on purpose
    bad = ['{"event":"a"}}', '{"event":"a"}{"event":"b"}', '{"event":"a"} x }', '{"event":"a"},{"event":"b"}',
           '{"event":"a","event":"b"}', '[{"event":"a"}]', '{"event":"a"', '{"a":1},7', "", "null"]
    good = {'{"amount":0.00499999999999999999999}': "0.00", ' {"amount":"0.125"}\n': "0.13", '{"amount":-0.125}': "-0.13"}
    df = spark.createDataFrame([(b,) for b in [*bad, *good]], "body string")
    v = jf.parse_object("body")
    rows = df.select("body", v.isNotNull().alias("ok"), jf.decimal_field(v, "$.amount").alias("amount")).collect()
    assert {r.body: r.ok for r in rows} == {**dict.fromkeys(bad, False), **dict.fromkeys(good, True)}
    assert {r.body: str(r.amount) for r in rows if r.ok} == good
