"""Sketched user counts stay near the exact ones, for every day and any span."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from quarry.plans import activity


def test_active_users(spark):
    rng, day0 = random.Random(4), dt.datetime(2024, 2, 20)
    events = [(rng.randint(1, 6000), day0 + dt.timedelta(days=d, hours=rng.randint(0, 23)))
              for d in (0, 1, 2, 8, 9, 45) for _ in range(4000)]
    events += events[:500] + [(None, day0), (7, None)]
    root = tempfile.mkdtemp(prefix="quarry-users-")
    spark.createDataFrame(events, "user_id long, ts timestamp_ntz").write.parquet(f"{root}/events.parquet")
    users = {}
    for user, ts in events:
        if user and ts:
            users.setdefault(ts.date(), set()).add(user)
    exact = lambda last, n: len(set().union(*(users.get(last - dt.timedelta(days=k), set()) for k in range(n))))
    rows = activity.active_users(spark, root, f"{root}/out").collect()
    assert sorted(r.day for r in rows) == [day0.date() + dt.timedelta(days=k) for k in range(46)]
    for r in rows:
        for got, n in ((r.users_1d, 1), (r.users_7d, 7), (r.users_30d, 30)):
            assert abs(got - exact(r.day, n)) <= max(1, 0.05 * exact(r.day, n))
    daily = spark.read.parquet(f"{root}/out/days")
    assert daily.count() == 6
    last = day0.date() + dt.timedelta(days=9)
    assert abs(activity.users_between(daily, day0.date(), last) / exact(last, 10) - 1) < 0.05
    assert activity.users_between(daily, dt.date(2020, 1, 1), dt.date(2020, 2, 1)) == 0


def test_sample_tables(spark, data_root):
    assert activity.active_users(spark, os.path.join(data_root, "odd")).count() >= 28
