"""Pointer-jumping hierarchy resolution on small hand-built trees."""

from __future__ import annotations

from quarry.operators.hierarchy import resolve_paths


def _resolve(spark, links):
    df = spark.createDataFrame(links, "id bigint, parent bigint")
    return {r["id"]: (r["status"], r["root_id"], r["depth"], r["path"])
            for r in resolve_paths(df, "id", "parent").collect()}


def test_rooted_dangling_and_cycles(spark):
    links = [
        (1, None), (2, 1), (3, 2), (4, 3), (5, 1),       # a rooted chain and a sibling
        (10, None),                                      # a lone root
        (20, 99), (21, 20),                              # 99 names no node
        (30, 30), (31, 30),                              # self-loop and a node below it
        (40, 41), (41, 42), (42, 40), (43, 42), (44, 43),  # a 3-cycle with a tail below
    ]
    got = _resolve(spark, links)
    assert got[1] == ("rooted", 1, 0, "1")
    assert got[4] == ("rooted", 1, 3, "1/2/3/4")
    assert got[5] == ("rooted", 1, 1, "1/5")
    assert got[10] == ("rooted", 10, 0, "10")
    assert got[20] == ("dangling", None, None, None)
    assert got[21] == ("dangling", None, None, None)
    for node in (30, 31, 40, 41, 42, 43, 44):
        assert got[node] == ("cycle", None, None, None)


def test_long_chain_needs_no_depth_limit(spark):
    n = 300
    links = [(0, None)] + [(i, i - 1) for i in range(1, n)]
    got = _resolve(spark, links)
    assert got[n - 1][:3] == ("rooted", 0, n - 1)
    assert got[n - 1][3] == "/".join(str(i) for i in range(n))


def test_long_cycle(spark):
    n = 100
    links = [(i, (i + 1) % n) for i in range(n)] + [(1000, 5)]
    got = _resolve(spark, links)
    assert all(v[0] == "cycle" for v in got.values())
