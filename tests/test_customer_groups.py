"""Customer groups are close, complete and numbered by spend."""

from __future__ import annotations

import os
import tempfile

import numpy as np

from quarry.plans.customers import customer_groups


def test_groups_of_sample(spark, data_root):
    rows = customer_groups(spark, os.path.join(data_root, "sf0.01")).collect()
    x = np.log1p(np.maximum([[r.days_since, r.n_orders, float(r.spend)] for r in rows], 0))
    x = (x - x.mean(0)) / x.std(0)
    group = np.array([r.group_no for r in rows])
    assert set(group) == {1, 2, 3, 4, 5} and len({r.account_id for r in rows}) == len(rows)
    centres = np.array([x[group == g].mean(0) for g in range(1, 6)])
    far = np.linalg.norm(x[:, None] - centres, axis=2)
    own = far[np.arange(len(x)), group - 1]
    assert (far.min(1) < own - 1e-9).mean() <= 0.01
    spend = [np.mean([float(r.spend) for r in rows if r.group_no == g]) for g in range(1, 6)]
    assert spend == sorted(spend, reverse=True)
    # No start of a plain k-means of its own finds much closer groups.
    best, rng = np.inf, np.random.default_rng(0)
    for _ in range(30):
        c = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(50):
            near = np.linalg.norm(x[:, None] - c, axis=2).argmin(1)
            c = np.array([x[near == g].mean(0) if (near == g).any() else c[g] for g in range(5)])
        best = min(best, (np.linalg.norm(x[:, None] - c, axis=2).min(1) ** 2).sum())
    assert (own ** 2).sum() <= 1.1 * best


def test_few_accounts_and_none(spark):
    schema = "order_id long, account_id long, total decimal(12,2), order_ts timestamp_ntz"
    for rows, groups in (([], []), ([(1, 7, None, None)], None)):
        root = tempfile.mkdtemp(prefix="quarry-groups-")
        frame = spark.createDataFrame(rows, schema)
        if rows:
            frame = frame.selectExpr("order_id", "account_id", "total", "timestamp_ntz'2024-01-01' as order_ts")
        frame.write.parquet(f"{root}/order_headers.parquet")
        found = [(r.account_id, r.days_since, r.n_orders, r.spend, r.group_no) for r in customer_groups(spark, root).collect()]
        assert found == (groups if groups is not None else [(7, 0, 1, 0, 1)])
