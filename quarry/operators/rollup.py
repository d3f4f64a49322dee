"""Sums over everything below each node of a parent-link tree of any depth.

Every node points to an ancestor and holds the sum of its nearest levels below.  In each round
it hands its sum to the node it points to, and then points twice as far up.  So after k rounds
a sum covers 2 ** k levels, each node below once, and a tree of depth d takes log2(d) rounds of
one join and one aggregate.  A node with very many children is no problem, as their sums are
added where they are before they move.

Nodes on or below a cycle never run out of ancestors.  From some round on, all of them point
into cycles, and the set of nodes pointed to stays the same: it is the nodes of the cycles.
Everything else is summed by then.  The nodes of a cycle all reach each other, so each gets the
cycle's own values and the sums of all that hangs from it, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def subtree_sums(nodes: DataFrame, node: str, parent: str, value: str, *, out: str) -> DataFrame:
    """``node`` and ``out``: the sum of ``value`` over the node and all nodes from which
    parent links lead to it.

    ``node`` is unique and never null; ``value`` is never null.  A parent that names no node
    counts as none.
    """
    checkpoint_root(nodes.sparkSession)
    links = nodes.select(F.col(node).alias("id"), F.col(parent).alias("up"), F.col(value).alias("own"))
    known = links.select(F.col("id").alias("up"), F.lit(True).alias("known"))
    value_type = links.agg(F.sum("own")).schema[0].dataType
    start = (links.join(known, "up", "left").withColumn("up", F.when(F.col("known"), F.col("up")))
             .select("id", F.col("own").cast(value_type).alias("own"), "up").checkpoint(eager=True))
    state, before = start.withColumnRenamed("own", "total"), None
    while True:
        given = (state.filter("up is not null").groupBy("up").agg(F.sum("total").alias("given"))
                 .withColumnRenamed("up", "id").checkpoint(eager=True))
        now = given.count()
        if now in (0, before):
            break
        before = now
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"))
        state = (state.join(given, "id", "left").join(above, "up", "left")
                 .select("id", (F.col("total") + F.coalesce("given", F.lit(0))).cast(value_type).alias("total"),
                         F.col("next").alias("up")).checkpoint(eager=True))
    if not now:
        return state.select(F.col("id").alias(node), F.col("total").alias(out))

    rings = _rings(start.join(given.select("id"), "id"))
    # What hangs from a cycle: the sums of its members' children outside it.
    hanging = (start.join(rings.select("id"), "id", "left_anti").join(state.select("id", "total"), "id")
               .join(rings.select(F.col("id").alias("up"), "ring"), "up").select("ring", F.col("total").alias("part")))
    whole = (hanging.union(rings.select("ring", F.col("own").alias("part"))).groupBy("ring")
             .agg(F.sum("part").cast(value_type).alias("whole")))
    in_ring = rings.select("id", "ring").join(whole, "ring")
    return state.join(in_ring, "id", "left").select(
        F.col("id").alias(node), F.coalesce("whole", "total").alias(out))


def _rings(members: DataFrame) -> DataFrame:
    """The nodes of cycles with the smallest id of their cycle as ``ring``.

    Each node knows the smallest id among the next 2 ** k of its cycle; once a round changes
    none, that is the smallest of all.
    """
    state = members.select("id", "own", "up", F.least("id", "up").alias("ring")).checkpoint(eager=True)
    while True:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("ring").alias("other"))
        state = state.join(ahead, "up").select(
            "id", "own", F.col("next").alias("up"), F.least("ring", "other").alias("ring"),
            (F.col("other") < F.col("ring")).alias("changed")).checkpoint(eager=True)
        if not state.filter("changed").take(1):
            return state.select("id", "own", "ring")
        state = state.drop("changed")
