"""Sums over subtrees equal a walk over all parents, for deep, wide and circular links."""

from __future__ import annotations

import random
from collections import Counter

from quarry.operators.rollup import subtree_sums


def _check(spark, links):
    value = {k: 10 ** (k % 6) + k for k in links}
    expected = Counter()
    for k in links:
        at, met = k, set()
        while at in links and at not in met:
            met.add(at)
            expected[at] += value[k]
            at = links[at]
    nodes = spark.createDataFrame([(k, p, value[k]) for k, p in links.items()], "id long, up long, v long")
    found = {r.id: r.total for r in subtree_sums(nodes, "id", "up", "v", out="total").collect()}
    assert found == dict(expected)


def test_deep_chain_and_wide_node(spark):
    chain = {k: k - 1 if k else None for k in range(130)}
    _check(spark, chain | {k: 1000 if k > 1000 else None for k in range(1000, 1500)})


def test_cycles_with_trees_below_them(spark):
    rng = random.Random(2)
    links = {0: 0, 1: 2, 2: 3, 3: 1}                               # a loop and a cycle of three
    links |= {10 + k: 10 + (k + 1) % 37 for k in range(37)}        # a long cycle
    links |= {100 + k: 99 + k if k else 12 for k in range(90)}     # a chain that hangs from it
    links |= {300 + k: rng.choice([*links, None, 99999]) for k in range(150)}
    _check(spark, links)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, up long, v long")
    assert subtree_sums(empty, "id", "up", "v", out="total").count() == 0
