"""Ranking, set comparison, reshaping and nesting on small inline tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators import nesting, ranking, reshape, sets
from quarry.operators.joins import keep_matching, keep_unmatched, presence_counts


def test_top_k_per_group_ties(spark):
    rows = [(1, 10, Decimal("5")), (1, 11, Decimal("5")), (1, 12, Decimal("5")),
            (1, 13, Decimal("9")), (2, 20, Decimal("1"))]
    df = spark.createDataFrame(rows, "g bigint, id bigint, v decimal(12,2)")
    got = ranking.top_k_per_group(df, "g", 3, [F.col("v").desc(), F.col("id")],
                                  [F.col("v").desc()]).collect()
    got = sorted((r["id"], r["row_num"], r["rnk"], r["dense_rnk"]) for r in got)
    assert got == [(10, 2, 2, 2), (11, 3, 2, 2), (13, 1, 1, 1), (20, 1, 1, 1)]


def test_top_k_per_group_above_the_limit_threshold(spark):
    rows = [(g, i, i % 37) for g in (1, 2, None) for i in range(300)]
    df = spark.createDataFrame(rows, "g bigint, id bigint, v bigint")
    order, rank_by = [F.col("v").desc(), F.col("id")], [F.col("v").desc()]
    plain = ranking.top_k_per_group(df, "g", 50, order, rank_by).collect()
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        salted = ranking.top_k_per_group(df, "g", 50, order, rank_by, buckets=4).collect()
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert sorted(salted, key=repr) == sorted(plain, key=repr)
    assert len(plain) == 150


def test_top_k_orders_and_limits(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(20)], "id int, v int")
    got = ranking.top_k(df, 5, [F.col("v").desc(), F.col("id")]).collect()
    assert [(r["rank_pos"], r["id"]) for r in got] == [(1, 3), (2, 7), (3, 11), (4, 15), (5, 19)]


def test_bag_compare(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    b = spark.createDataFrame([(1,), (3,), (3,)], "k bigint")
    got = {r["k"]: tuple(r)[1:] for r in sets.bag_compare(a, b, "k").collect()}
    assert got == {1: ("both", 2, 1, 1, 1), 2: ("a_only", 1, 0, 0, 1), 3: ("b_only", 0, 2, 0, 0)}


def test_pivot_and_unpivot_laws(spark):
    rows = [(1, "urgent"), (1, " High"), (1, None), (1, "weird"), (2, "low"), (2, "low")]
    df = spark.createDataFrame(rows, "g bigint, p string")
    from quarry.functions.text import normalized_label
    wide = reshape.pivot_counts(df, "g", normalized_label("p"), ["urgent", "high", "normal", "low"])
    got = {r["g"]: tuple(r)[1:] for r in wide.collect()}
    assert got == {1: (1, 1, 0, 0, 2), 2: (0, 0, 0, 2, 0)}
    long = reshape.unpivot_counts(wide, "g", [c for c in wide.columns if c != "g"])
    assert sorted(tuple(r) for r in long.collect()) == [
        (1, "high", 1), (1, "other", 2), (1, "urgent", 1), (2, "low", 2)]


def test_subtotals_levels(spark):
    rows = [("a", "x", Decimal("1")), ("a", None, Decimal("2")), (None, "x", None)]
    df = spark.createDataFrame(rows, "s string, p string, t decimal(12,2)")
    out = reshape.subtotals(df, ["s", "p"], {"n": F.count(F.lit(1)), "tot": F.sum("t")})
    got = {(r["level"], r["s"], r["p"]): (r["n"], r["tot"]) for r in out.collect()}
    assert got[(0, None, "x")] == (1, None)
    assert got[(1, "a", None)] == (2, Decimal("3"))
    assert got[(1, None, None)] == (1, None)          # the null status group, rolled up
    assert got[(2, None, "x")] == (2, Decimal("1"))
    assert got[(3, None, None)] == (3, Decimal("3"))
    assert len(got) == 3 + 2 + 2 + 1


def test_joins_partition_the_left_side(spark):
    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k bigint")
    right = spark.createDataFrame([(1, "y"), (1, "y"), (None, "y"), (3, "n")], "k bigint, f string")
    hit = keep_matching(left, right, "k", F.col("f") == "y")
    miss = keep_unmatched(left, right.filter("f = 'y'"), "k")
    assert sorted(r["k"] for r in hit.collect()) == [1]
    assert sorted(r["k"] for r in miss.collect() if r["k"] is not None) == [2, 3]
    assert hit.count() + miss.count() == left.count()


def test_presence_counts(spark):
    parent = spark.createDataFrame([(1, 7), (2, None)], "k bigint, owner bigint")
    child = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (5, 12)], "k bigint, c bigint")
    got = {r["k"]: tuple(r)[1:] for r in
           presence_counts(parent, child, "k", "c", ["owner"]).collect()}
    assert got == {1: (True, 7, 2), 2: (True, None, 0), 5: (False, None, 1)}


def test_nest_and_flatten_round_trip(spark):
    parents = spark.createDataFrame([(1,), (2,)], "k bigint")
    children = spark.createDataFrame(
        [(1, 2, 20, "b"), (1, 1, 10, None), (1, 1, 10, None), (1, 1, 9, "a"), (3, 1, 30, "z")],
        "k bigint, no int, id bigint, s string")
    nested = nesting.nest_children(parents, children, "k", ["no", "id", "s"],
                                   array_col="kids", count_col="n")
    got = {r["k"]: (r["n"], [tuple(e) for e in r["kids"]]) for r in nested.collect()}
    assert got == {1: (3, [(1, 9, "a"), (1, 10, None), (2, 20, "b")]), 2: (0, [])}
    flat = nesting.flatten_children(nested, ["k"], "kids", ["id", "no"]).collect()
    assert sorted((r["k"], r["pos"], r["id"]) for r in flat if r["pos"] is not None) == [
        (1, 0, 9), (1, 1, 10), (1, 2, 20)]
    assert [(r["k"], r["pos"], r["id"]) for r in flat if r["pos"] is None] == [(2, None, None)]
