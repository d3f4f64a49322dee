"""Busy timelines cut into parts give what a plain loop over the points gives."""

from __future__ import annotations

import random

from quarry.operators.timelines import latest, running_sums


def _points():
    rng = random.Random(1)
    times = {1: range(0, 900, 3), 2: range(7), 3: [5]}  # key 1 is busy
    return [(k, t, rng.choice([None, None, rng.randint(1, 99)]), rng.randint(-5, 9)) for k, ts in times.items() for t in ts]


def test_latest_and_running_sums(spark):
    rows = _points()
    points = spark.createDataFrame(rows, "key int, t int, v int, n int").repartition(5)
    for part_rows in (20, 1000):
        last, total, expected = {}, {}, []
        for k, t, v, n in rows:
            last[k] = v if v is not None else last.get(k)
            total[k] = total.get(k, 0) + n
            expected.append((k, t, last[k], total[k]))
        seen = latest(points, "key", "t", "v", out="seen", part_rows=part_rows)
        found = running_sums(seen, "key", "t", {"n": "so_far"}, part_rows=part_rows)
        assert sorted(tuple(r) for r in found.select("key", "t", "seen", "so_far").collect()) == sorted(expected)


def test_a_busy_timeline_is_spread(spark):
    from quarry.operators import timelines
    points = spark.createDataFrame([(k, t, v, n) for k, t, v, n in _points()], "key int, t int, v int, n int")
    parts, cut = timelines._in_parts(points, "key", "t", 20)
    sizes = [r["count"] for r in parts.groupBy("key", "_q_part").count().collect()]
    assert cut and max(sizes) <= 40 and sum(sizes) == len(_points())
