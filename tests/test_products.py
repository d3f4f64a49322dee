"""Forecasts use earlier weeks only and beat short means; product ranks equal a dense solution."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from quarry.operators.joins import pair_up
from quarry.plans import customers, products

LINES = "line_id long, order_id long, line_no int, sku string, qty int"
HEADERS = "order_id long, account_id long, order_ts timestamp_ntz"


def _folder(spark, lines, headers):
    root = tempfile.mkdtemp(prefix="quarry-products-")
    spark.createDataFrame(lines, LINES).write.parquet(f"{root}/order_lines.parquet")
    spark.createDataFrame(headers, HEADERS).write.parquet(f"{root}/order_headers.parquet")
    return root


def test_pairs_of_a_large_key(spark):
    a = [(k, f"a{i}") for k, n in ((1, 50), (2, 3), (None, 4)) for i in range(n)] + [(3, "x")]
    b = [(k, i) for k, n in ((1, 20), (2, 2), (None, 2)) for i in range(n)]
    pairs = pair_up(spark.createDataFrame(a, "k int, x string"), spark.createDataFrame(b, "k int, y int"), "k", slice_rows=7)
    assert sorted(map(tuple, pairs.select("k", "x", "y").collect())) == sorted(
        (k, x, y) for k, x in a for j, y in b if k == j and k)


def _affinity(lines, min_orders):
    orders = defaultdict(set)
    for _, order, _, sku, _ in lines:
        if sku is not None:
            orders[order].add(sku)
    n = Counter(sku for skus in orders.values() for sku in skus)
    both = Counter(p for order, skus in orders.items() if order is not None for p in combinations(sorted(skus), 2))
    return {(a, b, k, n[a], n[b], k * len(orders) / (n[a] * n[b])) for (a, b), k in both.items() if k >= min_orders}


@pytest.mark.parametrize("large", [False, True])
def test_product_affinity_joins_small_orders_directly(spark, large):
    rng = random.Random(3)
    lines = [(k, rng.choice([None, *range(40)]), 1, rng.choice([None, "", *"abcdeé"]), 1) for k in range(300)]
    lines += lines[:50] + [(400, 50, 1, "a", 1)]
    if large:
        lines += [(1000 + k, 60, k, f"{k % 600}", 1) for k in range(1100)] + [(3000 + k, 60, k, c, 1) for k, c in enumerate("abc")]
    found = customers.product_affinity(spark, _folder(spark, lines, []), min_orders=3)
    # only orders too large for one task are counted and dealt to several
    assert ("_q_slice" in found._jdf.queryExecution().executedPlan().toString()) == large
    assert set(map(tuple, found.collect())) == _affinity(lines, 3)


def test_product_affinity_shuffles_purchases_once(spark):
    lines = [(k, k // 4, 1, "abcdefg"[k % 7], 1) for k in range(200)]
    found = customers.product_affinity(spark, _folder(spark, lines, []), min_orders=3)
    assert set(map(tuple, found.collect())) == _affinity(lines, 3)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # the counts of products use the shuffle again that removes repeated purchases for the pairs
    assert len(re.findall(r"[+:]- Exchange hashpartitioning\(order_id#\d+L, sku#\d+,", plan)) == 1


def test_product_rank_equals_dense_solution(spark):
    rng, day = random.Random(5), dt.datetime(2024, 1, 1)
    headers = [(o, rng.choice([1, 1, 1, 2, 3, None]), day + dt.timedelta(days=rng.randint(0, 20))) for o in range(80)]
    lines = [(k, rng.randint(0, 85), 1, rng.choice([None, *"abcdefghij"]), 1) for k in range(200)]
    lines += [(900, 90, 1, "end", 1), (901, 91, 1, "alone", 1)] + lines[:20]
    headers += [(90, 1, day + dt.timedelta(days=99)), (91, 7, day)]
    bought, account = defaultdict(set), defaultdict(list)
    for _, order, _, sku, _ in lines:
        if sku:
            bought[order].add(sku)
    for order, owner, at in headers:
        if owner and bought[order]:
            account[owner].append((at, order))
    skus = sorted(set().union(*(bought[o] for own in account.values() for _, o in own)))
    w = np.zeros((len(skus), len(skus)))
    for own in account.values():
        own.sort()
        for (_, o), (_, after) in zip(own, own[1:]):
            for p in bought[o]:
                for q in bought[after] - {p}:
                    w[skus.index(p), skus.index(q)] += 1
    out, n = w.sum(1), len(skus)
    step = np.where(out[:, None] > 0, w / np.maximum(out, 1)[:, None], 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    got = {r.sku: r for r in products.product_rank(spark, _folder(spark, lines, headers)).collect()}
    assert sorted(got) == skus and (out == 0).any()
    for k, sku in enumerate(skus):
        assert got[sku].n_before == (w[:, k] > 0).sum()
        assert got[sku].score == pytest.approx(expected[k], rel=1e-8)


def test_no_products(spark):
    root = _folder(spark, [], [])
    assert products.product_rank(spark, root).count() == products.demand_forecast(spark, root).count() == 0


def test_forecast_ignores_later_orders(spark):
    monday = dt.datetime(2024, 1, 1)
    headers = [(k, 1, monday + dt.timedelta(days=3 * k)) for k in range(60)]
    lines = [(k, k, 1, "ab"[k % 3 == 0], k) for k in range(60)] + [(100, 5, 1, "a", None), (101, 999, 1, "lost", 4)]
    full = {(r.sku, r.week): r for r in products.demand_forecast(spark, _folder(spark, lines, headers)).collect()}
    until = headers[45][2]
    part = products.demand_forecast(spark, _folder(spark, lines, headers[:46])).collect()
    assert len(full) == 28 and len(part) == 28
    assert [r.units for r in part if r.week > (until - dt.timedelta(days=7)).date()] == [None, None]
    shared = [r for r in part if (r.sku, r.week) in full]
    assert shared and all(r.forecast == pytest.approx(full[r.sku, r.week].forecast) for r in shared)
    week = (monday + dt.timedelta(weeks=15)).date()
    assert full["b", week].units == sum(k for k in range(60) if k % 3 == 0 and 0 <= 3 * k - 105 < 7)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_of_four_weeks(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    units, forecast = defaultdict(dict), {}
    for r in products.demand_forecast(spark, folder, weeks=17).collect():
        units[r.sku][r.week], forecast[r.sku, r.week] = r.units, r.forecast
    weeks = sorted({w for _, w in forecast})[4:-1]
    before = lambda sku, w: sum(units[sku][w - dt.timedelta(weeks=k)] for k in range(1, 5)) / 4
    error = lambda f: sum((f(sku, w) - units[sku][w]) ** 2 for sku in units for w in weeks)
    assert len(weeks) == 13 and error(lambda *key: forecast[key]) < error(before)
    sold = sum(units[sku][w] for sku in units for w in weeks)
    assert abs(sum(forecast[sku, w] for sku in units for w in weeks) / sold - 1) < 0.25
