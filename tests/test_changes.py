"""Upserts and cascading deletes: outcomes, quarantine, reports and their laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quarry.operators.changes import plan_cascading_delete, plan_upsert

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)
SNAP = "id bigint, name string, bal decimal(12,2), created_at timestamp_ntz, updated_at timestamp_ntz"
CHG = "change_id bigint, id bigint, name string, bal decimal(12,2), changed_at timestamp_ntz"


def _frames(spark):
    # accounts and changes made up for the test
    snapshot = spark.createDataFrame([
        (1, "a", Decimal("1.00"), T0, T0),
        (2, "b", Decimal("2.00"), T0, T0),
        (3, "c", None, T0, T0),
    ], SNAP)
    changes = spark.createDataFrame([
        (100, 1, None, Decimal("9.00"), T1),   # update; name becomes null
        (101, 4, "d", Decimal("4.00"), T1),    # insert
        (102, 2, "x", Decimal("0.00"), T1),    # repeated key: both rows rejected
        (103, 2, "y", Decimal("0.00"), T1),
        (104, None, "z", Decimal("0.00"), T1),  # null key: rejected
    ], CHG)
    return snapshot, changes


def _apply(snapshot, changes):
    return plan_upsert(snapshot, changes, "id", ["name", "bal"], "changed_at")


def test_upsert_outcome(spark):
    snapshot, changes = _frames(spark)
    plan = _apply(snapshot, changes)
    got = {r["id"]: tuple(r) for r in plan.snapshot.collect()}
    assert got[1] == (1, None, Decimal("9.00"), T0, T1)
    assert got[2] == (2, "b", Decimal("2.00"), T0, T0)
    assert got[3] == (3, "c", None, T0, T0)
    assert got[4] == (4, "d", Decimal("4.00"), T1, T1)
    assert plan.snapshot.columns == snapshot.columns
    reasons = sorted((r["change_id"], r["reason"]) for r in plan.rejected.collect())
    assert reasons == [(102, "repeated_key"), (103, "repeated_key"), (104, "null_key")]
    report = plan.report.collect()[0].asDict()
    assert report == {"updated": 1, "inserted": 1, "rejected": 3}


def test_upsert_is_idempotent(spark):
    snapshot, changes = _frames(spark)
    once = _apply(snapshot, changes).snapshot
    twice = _apply(once, changes).snapshot
    assert sorted(once.collect()) == sorted(twice.collect())
    assert twice.select("id").distinct().count() == twice.count()


def test_upsert_with_empty_batch_keeps_snapshot(spark):
    snapshot, changes = _frames(spark)
    plan = _apply(snapshot, changes.limit(0))
    assert sorted(plan.snapshot.collect()) == sorted(snapshot.collect())
    assert plan.report.collect()[0].asDict() == {"updated": 0, "inserted": 0, "rejected": 0}


def test_cascading_delete(spark):
    parents = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3")], "k bigint, v string")
    children = spark.createDataFrame(
        [(10, 1), (10, 1), (11, 2), (12, 7), (13, 3)], "cid bigint, k bigint")
    requests = spark.createDataFrame([(90, 1), (91, 1), (92, 7), (93, 8), (94, None)],
                                     "request_id bigint, k bigint")
    plan = plan_cascading_delete(parents, {"children": children}, requests, "k")
    assert sorted(r["k"] for r in plan.kept["parent"].collect()) == [2, 3]
    # lines of unknown parents are deleted by key too; repeated rows of kept keys stay
    assert sorted(tuple(r) for r in plan.kept["children"].collect()) == [(11, 2), (13, 3)]
    assert plan.deleted_counts.collect()[0].asDict() == {"deleted_parent": 1,
                                                         "deleted_children": 3}
    assert sorted(r["request_id"] for r in plan.unmatched.collect()) == [92, 93, 94]
    assert plan.unmatched.columns == ["request_id", "k"]
    again = plan_cascading_delete(plan.kept["parent"], {"children": plan.kept["children"]},
                                  requests, "k")
    assert sorted(again.kept["parent"].collect()) == sorted(plan.kept["parent"].collect())
