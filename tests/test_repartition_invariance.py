"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.time import MICROS_PER_DAY
from quarry.operators import ranking, windows


def _orders(spark, data_root):
    return (spark.read.parquet(os.path.join(data_root, "odd", "order_headers.parquet"))
            .filter(F.col("account_id").isNotNull())
            .select("account_id", "order_id", "order_ts", "total"))


def _same(a, b):
    assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("rows_per_task", [1_000_000, 100])
def test_windows_ignore_partitioning(spark, data_root, rows_per_task):
    h = _orders(spark, data_root)
    shuffled = h.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    one = h.coalesce(1)
    budget = {"rows_per_task": rows_per_task}
    plain = windows.running_totals(h, "account_id", "order_ts", "order_id", "total",
                                   7 * MICROS_PER_DAY)
    plain_neighbors = windows.neighbors(h, "account_id", "order_ts", "order_id")
    for df in (shuffled, one):
        _same(plain, windows.running_totals(df, "account_id", "order_ts", "order_id",
                                            "total", 7 * MICROS_PER_DAY, **budget))
        _same(plain_neighbors, windows.neighbors(df, "account_id", "order_ts", "order_id",
                                                 **budget))


def test_top_k_per_group_ignores_partitioning(spark, data_root):
    h = _orders(spark, data_root).filter(F.col("total").isNotNull())
    order = [F.col("total").desc(), F.col("order_id")]
    a = ranking.top_k_per_group(h, "account_id", 3, order, [F.col("total").desc()])
    b = ranking.top_k_per_group(h.repartition(5, F.rand(seed=1)), "account_id", 3, order,
                                [F.col("total").desc()])
    _same(a, b)
