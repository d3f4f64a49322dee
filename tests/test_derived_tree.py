"""A complete binary tree derived from the part table with Spark: key 0 is the root
and any other key's parent is floor((key - 1) / 2).  Depth and path follow from the
key alone, so every node can be checked exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators.hierarchy import resolve_paths


def _path(k: int) -> str:
    chain = [k]
    while k:
        k = (k - 1) // 2
        chain.append(k)
    return "/".join(str(x) for x in reversed(chain))


def test_binary_tree_from_part(spark, data_root):
    part = spark.read.parquet(os.path.join(data_root, "sf0.01", "part.parquet"))
    tree = part.select(F.col("p_partkey").alias("id"),
                       F.when(F.col("p_partkey") > 0,
                              F.floor((F.col("p_partkey") - 1) / 2)).cast("bigint").alias("parent"))
    got = resolve_paths(tree, "id", "parent").collect()
    assert len(got) == part.count()
    for r in got:
        k = r["id"]
        assert r["status"] == "rooted" and r["root_id"] == 0
        assert r["depth"] == (k + 1).bit_length() - 1
        assert r["path"] == _path(k)
