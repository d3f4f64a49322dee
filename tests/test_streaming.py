"""The change stream gives the same snapshot as applying its files one by one."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
from decimal import Decimal

from quarry.operators.changes import plan_upsert
from quarry.sources import schemas
from quarry.streaming import snapshot_version_path, start_account_change_stream

T0 = dt.datetime(2024, 1, 1)


def _change(cid, key, name, minutes):
    return (cid, key, name, 1, Decimal("5.00"), "retail", T0 + dt.timedelta(minutes=minutes))


def test_stream_equals_sequential_upserts(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    snapshot = spark.createDataFrame(
        [(1, "a", 1, Decimal("1.00"), "retail", T0, T0),
         (2, "b", 2, Decimal("2.00"), None, T0, T0)], schemas.ACCOUNTS)
    snapshot.write.parquet(f"{root}/start")
    batches = [
        [_change(10, 1, "a2", 1), _change(11, 3, "c", 2), _change(12, None, "x", 3)],
        [_change(20, 3, "c2", 4), _change(21, 2, "b2", 5), _change(22, 2, "b3", 6)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.ACCOUNT_UPDATES).coalesce(1) \
             .write.parquet(f"{root}/changes/part{i}")
    # the change files arrive in one folder, one after the other (the file source
    # orders files by modification time)
    os.makedirs(f"{root}/incoming")
    for i, f in enumerate(sorted(glob.glob(f"{root}/changes/part*/*.parquet"))):
        target = f"{root}/incoming/{i:03d}.parquet"
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))

    query = start_account_change_stream(spark, f"{root}/start", f"{root}/incoming",
                                        f"{root}/out")
    query.awaitTermination(120)

    expected = snapshot
    for rows in batches:
        expected = plan_upsert(expected, spark.createDataFrame(rows, schemas.ACCOUNT_UPDATES),
                               "account_id", ["name", "nation_key", "balance", "segment"],
                               "changed_at").snapshot
    got = spark.read.parquet(snapshot_version_path(f"{root}/out", 2))
    assert sorted(got.collect()) == sorted(expected.collect())
    rejected = spark.read.parquet(f"{root}/out/rejected").select("change_id", "reason").collect()
    assert sorted(tuple(r) for r in rejected) == [
        (12, "null_key"), (21, "repeated_key"), (22, "repeated_key")]


def test_webhook_stream_writes_each_delivery_once(spark):
    from quarry.plans.analytics import typed_webhook_fields
    from quarry.streaming import start_webhook_stream
    from quarry.streaming.webhooks import PAYLOADS

    root = tempfile.mkdtemp(prefix="quarry-webhooks-")
    # deliveries made up for the test: a re-delivery, a truncated body and a null body
    base = dt.datetime(2024, 3, 1, 12)
    rows = [
        (1, 100, "web", base, '{"event": "created", "order_id": 100, "amount": 5.125}'),
        (1, 100, "web", base, '{"event": "created", "order_id": 100, "amount": 5.125}'),
        (2, 101, "app", base + dt.timedelta(minutes=5), '{"event": "paid", "amount": "7"'),
        (3, None, "batch-import", base + dt.timedelta(hours=1), None),
        (4, 102, "partner-api", base + dt.timedelta(hours=2),
         '{"event": "note", "tags": ["a"], "note": "line\\nbreak"}'),
    ]
    os.makedirs(f"{root}/incoming")
    spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.mode("append") \
         .parquet(f"{root}/incoming")
    query = start_webhook_stream(spark, f"{root}/incoming", f"{root}/out")
    query.awaitTermination(120)

    got = spark.read.parquet(f"{root}/out").drop("source", "received_at", "batch")
    expected = typed_webhook_fields(spark.createDataFrame(rows, PAYLOADS)).distinct()
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.count() == 4


def _deliver(spark, root, name, rows):
    """Adds made-up deliveries of (id, day) as one file."""
    from quarry.streaming.webhooks import PAYLOADS
    full = [(k, k, "web", dt.datetime(2024, 1, 1) + dt.timedelta(days=day), '{"event": "paid"}') for k, day in rows]
    spark.createDataFrame(full, PAYLOADS).coalesce(1).write.mode("append").parquet(f"{root}/{name}")


def test_webhooks_late_and_after_a_restart(spark):
    from quarry.streaming import start_webhook_stream

    root = tempfile.mkdtemp(prefix="quarry-webhooks-")
    for rows in ([(1, 150), (2, 151)],   # deliveries of June
                 [(3, 1), (1, 150)],     # a first delivery of January and a re-delivery, both late
                 [(4, 160), (3, 1), (4, 160)]):
        _deliver(spark, root, "incoming", rows)
        start_webhook_stream(spark, f"{root}/incoming", f"{root}/out").awaitTermination(120)
    ids = [r.payload_id for r in spark.read.parquet(f"{root}/out").collect()]
    assert sorted(ids) == [1, 2, 3, 4]


def test_changes_go_on_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    spark.createDataFrame([(1, "a", 1, Decimal("1.00"), "retail", T0, T0)], schemas.ACCOUNTS) \
         .write.parquet(f"{root}/start")
    for k, name in enumerate(["x", "y", "z"]):
        # the same account changes in every file; the last two files wait together
        spark.createDataFrame([_change(k, 1, name, k), _change(10 + k, 5 + k, name, k)],
                              schemas.ACCOUNT_UPDATES).coalesce(1).write.mode("append").parquet(f"{root}/incoming")
        if k != 1:
            start_account_change_stream(spark, f"{root}/start", f"{root}/incoming", f"{root}/out").awaitTermination(120)
    last = {r.account_id: r.name for r in spark.read.parquet(snapshot_version_path(f"{root}/out", 3)).collect()}
    assert last == {1: "z", 5: "x", 6: "y", 7: "z"}


def test_late_changes_undo_nothing(spark):
    root = tempfile.mkdtemp(prefix="quarry-late-")
    t = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, "old", None, None, None, t, t)], schemas.ACCOUNTS).write.parquet(f"{root}/snapshot")
    os.makedirs(f"{root}/changes")
    files = [[_change(1, 1, "newest", 50), _change(2, 2, "first", 10)],
             [_change(3, 1, "late", 20), _change(4, 2, "second", 30), _change(5, 3, "new", 5)]]
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.ACCOUNT_UPDATES).coalesce(1).write.mode("append").parquet(f"{root}/changes")
        start_account_change_stream(spark, f"{root}/snapshot", f"{root}/changes", f"{root}/out").awaitTermination()
    names = {r.account_id: r.name for r in spark.read.parquet(snapshot_version_path(f"{root}/out", 2)).collect()}
    assert names == {1: "newest", 2: "second", 3: "new"}
    rejected = spark.read.parquet(f"{root}/out/rejected/batch=1").collect()
    assert [(r.change_id, r.reason) for r in rejected] == [(3, "outdated")]
