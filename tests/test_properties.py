"""Property tests: operators equal a brute-force Python computation on random small
inputs (null keys and repeats included)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import reshape, sets
from quarry.operators.joins import presence_counts

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(a=st.lists(keys, max_size=25), b=st.lists(keys, max_size=25))
def test_bag_compare(spark, a, b):
    da = spark.createDataFrame([(k,) for k in a], "k bigint")
    db = spark.createDataFrame([(k,) for k in b], "k bigint")
    got = {r["k"]: tuple(r)[1:] for r in sets.bag_compare(da, db, "k").collect()}
    ca, cb = Counter(k for k in a if k is not None), Counter(k for k in b if k is not None)
    want = {}
    for k in set(ca) | set(cb):
        na, nb = ca[k], cb[k]
        member = "both" if na and nb else ("a_only" if na else "b_only")
        want[k] = (member, na, nb, min(na, nb), max(na - nb, 0))
    assert got == want


labels = st.one_of(st.none(), st.sampled_from(["x", "y", "z", " X ", ""]))


@SETTINGS
@given(rows=st.lists(st.tuples(keys, labels), max_size=30))
def test_pivot_counts(spark, rows):
    df = spark.createDataFrame(rows, "g bigint, lab string")
    from quarry.functions.text import normalized_label
    got = {r["g"]: tuple(r)[1:] for r in
           reshape.pivot_counts(df, "g", normalized_label("lab"), ["x", "y"]).collect()}
    want = {}
    for g, lab in rows:
        norm = (lab.strip().lower() or None) if lab is not None else None
        x, y, other = want.get(g, (0, 0, 0))
        want[g] = (x + (norm == "x"), y + (norm == "y"), other + (norm not in ("x", "y")))
    assert got == want


@SETTINGS
@given(parents=st.lists(st.integers(0, 8), unique=True, max_size=8),
       children=st.lists(st.tuples(st.integers(0, 10), st.integers(0, 5)), max_size=25))
def test_presence_counts(spark, parents, children):
    p = spark.createDataFrame([(k, k * 10) for k in parents], "k bigint, v bigint")
    c = spark.createDataFrame(children, "k bigint, c bigint")
    got = {r["k"]: tuple(r)[1:] for r in presence_counts(p, c, "k", "c", ["v"]).collect()}
    distinct = {}
    for k, cid in children:
        distinct.setdefault(k, set()).add(cid)
    want = {k: (k in parents, k * 10 if k in parents else None, len(distinct.get(k, ())))
            for k in set(parents) | set(distinct)}
    assert got == want
