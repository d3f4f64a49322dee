"""Rank the nodes of a weighted directed graph by where long random walks along it end up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def rank_nodes(nodes: DataFrame, edges: DataFrame, node: str, *, follow: float = 0.85,
               tolerance: float = 1e-10) -> DataFrame:
    """``node`` and its ``score``; the scores sum to 1.

    ``nodes`` has each ``node`` once, ``edges`` each pair ``source``, ``target`` once with its
    positive ``weight``.  A walk follows an edge with probability ``follow``, in proportion to
    the weights, and otherwise starts again at any node; so it does at nodes without edges.
    Steps are repeated until no score changes by more than the share ``tolerance``.  Each step
    writes its scores as a checkpoint.
    """
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select(node).checkpoint(eager=True)
    n = nodes.count()
    if not n:
        return nodes.withColumn("score", F.lit(0.0))
    out = edges.groupBy("source").agg(F.sum("weight").alias("sum"))
    edges = (edges.join(out, "source").select("source", "target", (F.col("weight") / F.col("sum")).alias("share"))
             .checkpoint(eager=True))
    # ``got`` leaves out what walks bring that start again at nodes without edges.  Everybody gets
    # the same of it, so it follows from what is missing from the sum of 1.
    scores, missing, change = nodes.withColumn("got", F.lit(1.0 / n)), 0.0, 1.0
    while change > tolerance:
        score = F.col("got") + missing / n
        came = (scores.select(F.col(node).alias("source"), score.alias("score")).join(edges, "source")
                .groupBy(F.col("target").alias(node)).agg(F.sum(F.col("score") * F.col("share")).alias("came")))
        got = (1 - follow) / n + follow * F.coalesce("came", F.lit(0.0))
        scores = (scores.withColumnRenamed("got", "before").join(came, node, "left")
                  .select(node, "before", got.alias("got")).checkpoint(eager=True))
        total, change = scores.agg(F.sum("got"), F.max(F.abs(F.col("got") - F.col("before")) / F.col("got"))).first()
        scores, missing = scores.drop("before"), 1 - total
    return scores.select(node, (F.col("got") + missing / n).alias("score"))
