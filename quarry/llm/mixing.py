"""Choosing documents so that sources reach target shares of a token budget.

The columns in ``levels`` (say domain, language, source) form a tree.  The budget flows
from the root down: a node's budget is shared among its children by weight, and a child
that has too few tokens, repeats included, gives the rest back to its siblings.  As a
node can take what all its leaves hold together, a shortage only reaches the node's own
siblings once everything below the node is used up.

Sharing has a closed form.  Children sorted by capacity per weight fill up in that order;
with ``used`` and ``left`` the capacity and weight of those before and after a child, it
is full exactly if ``capacity * left <= weight * (budget - used)``.  That is one window
over the nodes of a level, which are few beside the documents.

Each leaf then reads its documents in a seeded random order, a new order for every epoch,
as often as its budget lasts: whole epochs first, then the beginning of the next one.
Where that beginning ends is found in two steps, so that no leaf is sorted as a whole:
token sums of ``SLICES`` slices of the order show the slice in which the budget runs out,
and only that slice is summed document by document.

Only built-in DataFrame functions are used.

Defined results: null counts as a value of its own in every level; documents without
tokens come with their leaf's order like others; equal rows share one place in the order
and are taken or left together; without a weight a node gets ``default_weight``; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import materialize

SLICES = 4096
BROADCAST_LEAVES = 100_000  # up to this many leaves are sent to every task


def word_count(text: Column) -> Column:
    """Words of a text, a stand-in for its tokens; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _share(level: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``parent_budget`` among the children of each parent: adds ``budget``."""
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
    filled = (Window.partitionBy(*parent)
              .orderBy(F.col("ratio").asc_nulls_last(), "name"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    zero = F.lit(0.0)
    level = (level.withColumn("ratio", ratio)
             .withColumn("rest", F.col("parent_budget")
                         - F.coalesce(F.sum("capacity").over(before), zero))
             .withColumn("left", F.sum("weight").over(after)))
    part = F.when(F.col("weight") > 0, F.col("weight") / F.col("left") * F.col("rest"))
    is_full = F.col("capacity") <= part
    # The first child that does not fill up fixes the level for all after it.
    level = level.withColumn("per_weight", F.min(
        F.when(~is_full, F.struct("ratio", "name", (F.col("rest") / F.col("left")).alias("level"))))
        .over(Window.partitionBy(*parent))["level"])
    budget = F.least(F.col("capacity"),
                     F.coalesce(F.col("weight") * F.col("per_weight"), F.col("capacity")))
    return level.withColumn("budget", F.when(F.col("weight") > 0, budget).otherwise(zero))


def _weight(name: str, weights: dict[str, dict[str | None, float]], default_weight: float) -> Column:
    weight = F.lit(float(default_weight))
    for value, w in weights.get(name, {}).items():
        weight = F.when(F.col(name).eqNullSafe(F.lit(value)), float(w)).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, levels: list[str], total: float,
                 weights: dict[str, dict[str | None, float]], *, max_epochs: int,
                 default_weight: float = 1.0) -> DataFrame:
    """``leaves`` (the ``levels`` and ``tokens``) with a ``budget`` each.

    ``weights`` gives, for each level, the weight of a value among its siblings.
    """
    out = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    root = out.agg(F.least(F.sum("capacity"), F.lit(float(total))).alias("budget"))
    out = out.crossJoin(F.broadcast(root))
    for depth, name in enumerate(levels):
        path, parent = levels[:depth + 1], levels[:depth] or [F.lit(0)]
        nodes = (out.groupBy(*path).agg(F.sum("capacity").alias("capacity"),
                                        F.first("budget").alias("parent_budget"))
                 .withColumn("weight", _weight(name, weights, default_weight))
                 .withColumn("name", F.coalesce(F.col(name).cast("string"), F.lit(""))))
        shared = _share(nodes, parent).select(
            *[F.col(p).alias(f"_{p}") for p in path], F.col("budget").alias("_budget"))
        same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in path]
        out = (out.join(shared, on=_all(same)).withColumn("budget", F.col("_budget"))
               .drop("_budget", *[f"_{p}" for p in path]))
    return out.drop("capacity")


def whole_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str | None, float]], *,
                 max_epochs: int, default_weight: float = 1.0) -> float:
    """The smallest total with which every leaf that has a weight is read at least once.

    From the leaves up, the child that is most over its weight fixes what its siblings
    get beside it, as far as their repeats last; together that is what the parent needs.
    """
    tokens = F.col("tokens").cast("double")
    nodes = leaves.select(*levels, tokens.alias("need"), (tokens * max_epochs).alias("capacity"))
    for depth in reversed(range(len(levels))):
        parent = levels[:depth]
        nodes = nodes.withColumn("weight", _weight(levels[depth], weights, default_weight))
        most = (nodes.filter("weight > 0").groupBy(*parent)
                .agg(F.max(F.col("need") / F.col("weight")).alias("per_weight"))
                .select(*[F.col(p).alias(f"_{p}") for p in parent], "per_weight"))
        same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parent]
        beside = F.when(F.col("weight") > 0, F.least("capacity", F.col("weight") * F.col("per_weight")))
        nodes = (nodes.join(most, on=_all(same or [F.lit(True)]), how="left").groupBy(*parent)
                 .agg(F.coalesce(F.sum(beside), F.lit(0.0)).alias("need"), F.sum("capacity").alias("capacity")))
    # A little more, so that rounding takes no document from the leaf that fixes the total.
    return (nodes.first()["need"] or 0.0) * (1 + 1e-9)


def _all(conditions: list[Column]) -> Column:
    joined = conditions[0]
    for c in conditions[1:]:
        joined = joined & c
    return joined


def mix(docs: DataFrame, levels: dict[str, Column], tokens: Column, share: float | None,
        weights: dict[str, dict[str | None, float]], *, key: list[str], max_epochs: int = 4,
        seed: int = 0, default_weight: float = 1.0) -> DataFrame:
    """The rows of ``docs`` chosen for a budget of ``share`` times all their tokens.

    Without a ``share`` the budget is the smallest that leaves no document out.
    ``levels`` names the tree's levels from the top and says how a row gets its value;
    ``key`` lists the columns that identify a row.  Returns ``row`` (the document's
    columns as a struct), the levels, ``tokens`` and ``epoch`` (from 0): a document that
    is read in several epochs comes once for each.
    """
    names = list(levels)
    place = F.xxhash64(*[F.col(f"row.`{k}`").cast("string") for k in key])
    all_rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                            *[c.alias(n) for n, c in levels.items()], tokens.alias("tokens"))
                .withColumn("place", place))
    # Narrow rows are counted once; texts are read again only for the result.
    narrow = materialize(all_rows.drop("row"))
    leaves = materialize(narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    if share is None:
        total = whole_budget(leaves, names, weights, max_epochs=max_epochs, default_weight=default_weight)
    else:
        total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    plan = materialize(
        leaf_budgets(leaves, names, total, weights, max_epochs=max_epochs,
                     default_weight=default_weight)
        .withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens")))
                    .otherwise(F.lit(0)).cast("int"))
        .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
        .select(*names, "whole", "rest"))

    few = plan.count() <= BROADCAST_LEAVES

    def planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
        right = plan.select(*[F.col(n).alias(f"_{n}") for n in names],
                            *[c for c in plan.columns if c not in names])
        same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]
        return rows.join(F.broadcast(right) if few else right, on=_all(same)).drop(*[f"_{n}" for n in names])

    # The place of a document in the epoch that is read in part.
    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("place"))
    slice_of = F.shiftrightunsigned("order", 64 - (SLICES.bit_length() - 1))
    ordered = planned(narrow, plan).withColumn("order", order).withColumn("slice", slice_of)
    leaf = Window.partitionBy(*names).orderBy("slice")
    slices = (ordered.groupBy(*names, "slice").agg(F.sum("tokens").alias("size"),
                                                   F.first("rest").alias("rest"))
              .withColumn("before", F.sum("size").over(leaf) - F.col("size")))
    last = (slices.filter("before <= rest").groupBy(*names)
            .agg(F.max(F.struct("slice", "before")).alias("last"))
            .select(*names, "last.slice", "last.before"))
    cut = (planned(ordered.withColumnRenamed("slice", "own"), last).filter("own = slice")
           .groupBy(*names, "order", "rest", "before", "slice")
           .agg(F.sum("tokens").alias("size"))
           .withColumn("upto", F.col("before") + F.sum("size").over(
               Window.partitionBy(*names).orderBy("order")))
           .groupBy(*names).agg(F.max("slice").alias("cut_slice"),
                                F.max(F.when(F.col("upto") <= F.col("rest"), F.col("order")))
                                .alias("cut_order")))
    right = cut.select(*[F.col(n).alias(f"_{n}") for n in names], "cut_slice", "cut_order")
    same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]
    limits = materialize(plan.join(right, on=_all(same), how="left")
                         .drop(*[f"_{n}" for n in names]))
    in_part = (F.col("slice") < F.col("cut_slice")) | (
        (F.col("slice") == F.col("cut_slice")) & (F.col("order") <= F.col("cut_order")))
    times = F.col("whole") + F.when(in_part, 1).otherwise(0)
    return (planned(all_rows, limits).withColumn("order", order).withColumn("slice", slice_of)
            .withColumn("times", times).filter("times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
            .select("row", *names, "tokens", "epoch"))
