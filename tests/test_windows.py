"""Chunked running totals and neighbours equal a brute-force walk over each group,
including rows on chunk boundaries, equal timestamps, null values, one-row groups
and empty chunks between busy ones."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from pyspark.sql.types import (DecimalType, LongType, StructField, StructType,
                               TimestampNTZType)

from quarry.functions.time import MICROS_PER_DAY
from quarry.operators.windows import neighbors, running_totals

SCHEMA = StructType([StructField("g", LongType()), StructField("k", LongType()),
                     StructField("ts", TimestampNTZType()),
                     StructField("v", DecimalType(12, 2))])
EPOCH = dt.datetime(1970, 1, 1)


def _rows(seed=7, n=400, spread=False):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for k in range(n):
        g = rnd.choice([1, 1, 1, 1, 2, 3, None]) if k else 9  # group 9 has one row
        if spread:
            # hourly timestamps over a month, some shared
            ts = start + dt.timedelta(hours=rnd.randint(0, 24 * 30))
        else:
            # timestamps on whole hours around day boundaries, with many ties
            ts = start + dt.timedelta(hours=rnd.choice([0, 1, 23, 24, 25, 47, 48, 72, 240, 241]))
        if not spread and rnd.random() < 0.1:
            ts = dt.datetime(1969, 12, 31, 23)      # before the epoch
        v = None if rnd.random() < 0.2 else Decimal(rnd.randint(-500, 5000)) / 100
        rows.append((g, 1000 + k, ts, v))
    rows.append((4, 5000, start, None))             # a group of null values only
    rows.append((4, 5001, start + dt.timedelta(days=30), None))
    return rows


def _expected_running(rows, horizon):
    out = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for g, rs in by_group.items():
        rs.sort(key=lambda r: (r[2], r[1]))
        for i, (_, k, ts, _) in enumerate(rs):
            upto = [r[3] for r in rs[:i + 1] if r[3] is not None]
            window = [r[3] for r in rs if ts - horizon < r[2] <= ts and r[3] is not None]
            out[k] = (i + 1, sum(upto) if upto else None, sum(window) if window else None)
    return out


@pytest.mark.parametrize("seed,spread,rows_per_task", [
    (7, False, 1_000_000), (7, False, 20), (11, True, 10), (11, True, 3), (5, True, 60)])
def test_running_totals_match_brute_force(spark, seed, spread, rows_per_task):
    rows = _rows(seed=seed, spread=spread)
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_totals(df, "g", "ts", "k", "v", MICROS_PER_DAY,
                         rows_per_task=rows_per_task).collect()
    want = _expected_running(rows, dt.timedelta(days=1))
    assert len(got) == len(rows)
    for r in got:
        assert (r["cum_count"], r["cum_sum"], r["trailing_sum"]) == want[r["k"]], r


@pytest.mark.parametrize("seed,spread,rows_per_task", [
    (3, False, 1_000_000), (3, True, 5), (8, True, 2)])
def test_neighbors_match_brute_force(spark, seed, spread, rows_per_task):
    rows = _rows(seed=seed, spread=spread)
    df = spark.createDataFrame(rows, SCHEMA)
    got = neighbors(df, "g", "ts", "k", rows_per_task=rows_per_task).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    want = {}
    for rs in by_group.values():
        rs.sort(key=lambda r: (r[2], r[1]))
        for i, r in enumerate(rs):
            prev = rs[i - 1] if i else None
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            want[r[1]] = (prev[1] if prev else None, nxt[1] if nxt else None,
                          prev[2] if prev else None)
    assert len(got) == len(rows)
    for r in got:
        assert (r["prev_id"], r["next_id"], r["prev_ts"]) == want[r["k"]], r


def test_burst_of_a_huge_group_is_spread(spark):
    """Half of the huge group's rows share one instant; no part gets many more rows than asked for."""
    from quarry.operators.timelines import _in_parts
    from quarry.operators.windows import _set_apart

    start = dt.datetime(2024, 1, 1)
    hot = [(0, k, start + dt.timedelta(minutes=105 * max(k - 2500, 0)), Decimal("1.00")) for k in range(5000)]
    small = [(g, 10_000 + g * 10 + i, start + dt.timedelta(days=i * 30), Decimal("2.00"))
             for g in range(1, 1001) for i in range(10)]
    ordinary, apart = _set_apart(spark.createDataFrame(hot + small, SCHEMA), "g", "ts", "k", 200)
    assert ordinary.count() == len(small) and ordinary.filter("g = 0").isEmpty()
    parts, cut = _in_parts(apart, "_q_key", "_q_at", 200)
    sizes = [r["count"] for r in parts.groupBy("_q_part").count().collect()]
    assert cut and sum(sizes) == 5000 and max(sizes) <= 2 * 200


def test_totals_in_a_burst(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, k, start + dt.timedelta(hours=12 * (k % 10 if k % 3 == 0 else 4)), Decimal(k)) for k in range(150)]
    got = running_totals(spark.createDataFrame(rows, SCHEMA), "g", "ts", "k", "v", MICROS_PER_DAY, rows_per_task=20)
    want = _expected_running(rows, dt.timedelta(days=1))
    assert {r["k"]: (r["cum_count"], r["cum_sum"], r["trailing_sum"]) for r in got.collect()} == want


def test_rows_of_the_horizon_are_not_summed_again_for_every_row(spark):
    """A frame that moves at its start is summed afresh at each row, which is quadratic in a busy week."""
    df = spark.createDataFrame(_rows(), SCHEMA)
    plan = running_totals(df, "g", "ts", "k", "v", MICROS_PER_DAY)._jdf.queryExecution().optimizedPlan().toString()
    starts = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan)
    assert starts and set(starts) == {"unboundedpreceding$()"}


def test_rows_without_a_time_share_their_total(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, 1, None, Decimal(5)), (1, 2, None, Decimal(7)), (1, 3, start, Decimal(1)), (1, 4, start, None),
            (1, 5, start + dt.timedelta(days=1), None)]
    got = running_totals(spark.createDataFrame(rows, SCHEMA), "g", "ts", "k", "v", MICROS_PER_DAY).collect()
    assert {r["k"]: r["trailing_sum"] for r in got} == {1: 12, 2: 12, 3: 1, 4: 1, 5: None}
