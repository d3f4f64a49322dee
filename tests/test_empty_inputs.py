"""Operators on empty inputs return empty (or zero-count) results instead of failing."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.time import MICROS_PER_DAY
from quarry.operators import constraints, nesting, quantiles, ranking, sets, windows
from quarry.operators.changes import plan_upsert
from quarry.operators.hierarchy import resolve_paths
from quarry.operators.joins import keep_matching, keep_unmatched, presence_counts


def test_empty_inputs(spark):
    keyed = spark.createDataFrame([(1, 10, "a"), (None, 11, "b")], "k bigint, id bigint, v string")
    empty = keyed.limit(0)
    assert keep_matching(keyed, empty, "k").count() == 0
    assert keep_unmatched(keyed, empty, "k").count() == 2
    assert {(r["k"], r["n_children"]) for r in
            presence_counts(keyed, empty, "k", "id", ["v"]).collect()} == {(1, 0), (None, 0)}
    assert sets.bag_compare(empty, empty, "k").count() == 0
    assert ranking.top_k_per_group(empty, "k", 3, [F.col("id")], [F.col("id")]).count() == 0

    timed = spark.createDataFrame([], "g bigint, k bigint, ts timestamp_ntz, v decimal(12,2)")
    assert windows.running_totals(timed, "g", "ts", "k", "v", MICROS_PER_DAY).count() == 0
    assert windows.neighbors(timed, "g", "ts", "k").count() == 0

    nums = spark.createDataFrame([], "g string, v int")
    assert quantiles.exact_percentiles(nums, "g", "v", [0.5], names=["p50"]).count() == 0
    assert quantiles.approx_percentiles(nums, "g", "v", [0.5], names=["p50"]).count() == 0

    nested = nesting.nest_children(keyed, empty, "k", ["id", "v"], array_col="kids",
                                   count_col="n")
    assert sorted((r["n"], r["kids"]) for r in nested.collect()) == [(0, []), (0, [])]

    tree = spark.createDataFrame([], "id bigint, parent bigint")
    assert resolve_paths(tree, "id", "parent").count() == 0

    report = constraints.rule_counts(empty, {"a": F.count(F.lit(1)), "b": F.count_if(F.lit(True))})
    assert sorted(tuple(r) for r in report.collect()) == [("a", 0), ("b", 0)]

    snapshot = spark.createDataFrame([], "id bigint, name string, created_at timestamp_ntz, "
                                         "updated_at timestamp_ntz")
    changes = spark.createDataFrame([], "change_id bigint, id bigint, name string, "
                                        "changed_at timestamp_ntz")
    plan = plan_upsert(snapshot, changes, "id", ["name"], "changed_at")
    assert plan.snapshot.count() == 0 and plan.rejected.count() == 0
