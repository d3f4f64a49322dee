"""Quantiles: exact interpolation on small groups, and the rank tolerance of the
approximate ones checked against a brute-force sort of each group."""

from __future__ import annotations

import math
import os
import random
from decimal import Decimal

from quarry.operators.quantiles import approx_percentiles, exact_percentiles
from quarry.plans.analytics import price_percentiles


def _exact(values, p):
    s = sorted(values)
    h = p * (len(s) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return s[lo] + (s[hi] - s[lo]) * (h - lo)


def test_exact_percentiles_interpolate(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(-3, 40)) for g in ("a", "b", None) for _ in range(rnd.randint(1, 60))]
    rows += [("c", None), ("d", 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r for r in exact_percentiles(df, "g", "v", [0.5, 0.9],
                                                names=["p50", "p90"]).collect()}
    assert "c" not in got                       # no non-null value, no group
    for g in ("a", "b", None, "d"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(vals)
        assert math.isclose(got[g]["p50"], _exact(vals, 0.5))
        assert math.isclose(got[g]["p90"], _exact(vals, 0.9))


def _check_rank(values, returned, p):
    s = sorted(values)
    n = len(s)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == returned]
    assert ranks, "returned value must occur in the group"
    assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_percentiles_within_rank_tolerance(spark):
    rnd = random.Random(9)
    rows = [("hot", Decimal(rnd.randint(1, 100000)) / 100) for _ in range(20000)]
    rows += [("one", Decimal("3.10")), ("ties", Decimal("1.00")), ("ties", Decimal("1.00"))]
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    got = approx_percentiles(df, "g", "v", [0.5, 0.9], names=["p50", "p90"]).collect()
    for r in got:
        vals = [v for g, v in rows if g == r["g"]]
        assert r["n"] == len(vals)
        _check_rank(vals, r["p50"], 0.5)
        _check_rank(vals, r["p90"], 0.9)


def test_price_percentiles_on_sample(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = price_percentiles(spark, folder).collect()
    lines = (spark.read.parquet(f"{folder}/order_lines.parquet")
             .dropDuplicates(["line_id"]).filter("sku IS NOT NULL AND unit_price IS NOT NULL")
             .select("sku", "unit_price").collect())
    groups = {}
    for sku, price in lines:
        groups.setdefault(sku, []).append(price)
    assert {r["sku"] for r in got} == set(groups)
    for r in got:
        assert r["n"] == len(groups[r["sku"]])
        _check_rank(groups[r["sku"]], r["p50"], 0.5)
        _check_rank(groups[r["sku"]], r["p90"], 0.9)


def test_ranged_exact_percentiles_match_brute_force(spark):
    rnd = random.Random(21)
    rows = [("wide", rnd.randint(-10_000, 10_000)) for _ in range(5000)]
    rows += [("ties", rnd.choice([1, 1, 1, 2, 5])) for _ in range(300)]
    rows += [(None, rnd.randint(0, 50)) for _ in range(200)]
    rows += [("single", 42), ("pair", 1), ("pair", 4), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    probs, names = [0.5, 0.9, 0.0, 1.0], ["p50", "p90", "p0", "p100"]
    ranged = exact_percentiles(df, "g", "v", probs, names=names, max_values_per_task=0,
                               ranges=16).collect()
    simple = exact_percentiles(df, "g", "v", probs, names=names).collect()
    assert sorted(ranged, key=repr) == sorted(simple, key=repr)
    got = {r["g"]: r for r in ranged}
    assert set(got) == {"wide", "ties", None, "single", "pair"}
    for g, r in got.items():
        vals = [v for k, v in rows if k == g and v is not None]
        assert r["n"] == len(vals)
        for p, name in zip(probs, names):
            assert math.isclose(r[name], _exact(vals, p)), (g, name)


def test_ranged_path_on_sample_matches_histogram_path(spark, data_root):
    lines = (spark.read.parquet(os.path.join(data_root, "odd", "order_lines.parquet"))
             .select("line_id", "line_status", "qty").distinct())
    a = exact_percentiles(lines, "line_status", "qty", [0.5, 0.9], names=["p50", "p90"])
    b = exact_percentiles(lines, "line_status", "qty", [0.5, 0.9], names=["p50", "p90"],
                          max_values_per_task=0)
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
