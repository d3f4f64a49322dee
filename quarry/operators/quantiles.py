"""Per-group quantiles that never gather a group's rows in one place.

Exact quantiles start from a histogram: rows are counted per (group, value), which
combines map-side, so later steps see each distinct value once with its count.  The
histogram is checkpointed once and every later step reads it.

* When every group has at most ``max_values_per_task`` distinct values (checked with
  one small job), Spark's ``percentile`` aggregates the (value, count) pairs; a task
  then holds at most that many values of one group.
* Otherwise each group's values are cut into ranges at approximate quantiles of the
  group.  Per-range counts give every range's first rank, which tells the ranges
  holding the wanted ranks; only those ranges are sorted, each on its own.  A
  task holds one range of one group, about 1 / ``ranges`` of the group's distinct
  values, however large the group is.

Approximate quantiles use Spark's mergeable quantile summaries: each task summarises
its share of a group and only the summaries are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

DEFAULT_MAX_VALUES_PER_TASK = 1_000_000


def exact_percentiles(df: DataFrame, group: str, value: str, probs: Sequence[float], *,
                      names: Sequence[str], count_col: str = "n",
                      max_values_per_task: int = DEFAULT_MAX_VALUES_PER_TASK,
                      ranges: int = 64) -> DataFrame:
    """One row per group (null group included) with the exact percentiles of the
    non-null ``value``s, as doubles.

    For probability p the result interpolates linearly between the values at 0-based
    positions floor(h) and ceil(h) of the sorted group, h = p * (n - 1).
    """
    checkpoint_root(df.sparkSession)
    # The histogram feeds the size check and every later step: materialise it once
    # in the shared checkpoint folder instead of re-reading the input each time.
    hist = (df.filter(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_q_freq"))
              .checkpoint(eager=True))
    widest = hist.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    if widest <= max_values_per_task:
        return _percentiles_from_histogram(hist, group, value, probs, names, count_col)
    return _percentiles_by_ranges(hist, group, value, probs, names, count_col, ranges)


def _percentiles_from_histogram(hist: DataFrame, group: str, value: str,
                                probs: Sequence[float], names: Sequence[str],
                                count_col: str) -> DataFrame:
    pct = F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]),
                       F.col("_q_freq"))
    out = hist.groupBy(group).agg(F.sum("_q_freq").cast("long").alias(count_col),
                                  pct.alias("_q_p"))
    return out.select(group, count_col,
                      *[F.col("_q_p")[i].cast("double").alias(name)
                        for i, name in enumerate(names)])


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (a null group is a group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_q_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_q_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_q_r_{k}" for k in keys])


def _percentiles_by_ranges(hist: DataFrame, group: str, value: str,
                           probs: Sequence[float], names: Sequence[str],
                           count_col: str, ranges: int) -> DataFrame:
    v = F.col(value)
    cut_probs = [i / ranges for i in range(1, ranges)]
    cuts = hist.groupBy(group).agg(
        F.percentile_approx(v, cut_probs, 10 * ranges).alias("_q_cuts"))
    # A value's range is the number of cut points at or below it: monotone in value.
    ranged = (_join_null_safe(hist, cuts, [group])
              .withColumn("_q_range", F.size(F.filter("_q_cuts", lambda c: c <= v)))
              .drop("_q_cuts"))

    per_range = ranged.groupBy(group, "_q_range").agg(F.sum("_q_freq").alias("_q_cnt"))
    before = Window.partitionBy(group).orderBy("_q_range").rowsBetween(
        Window.unboundedPreceding, -1)
    per_range = per_range.select(
        group, "_q_range", "_q_cnt",
        F.coalesce(F.sum("_q_cnt").over(before), F.lit(0)).alias("_q_start"),
        F.sum("_q_cnt").over(Window.partitionBy(group)).alias("_q_n"))

    # The wanted 0-based ranks: floor(h) and ceil(h) of h = p * (n - 1).
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_q_n") - 1)
        for side, fn in (("lo", F.floor), ("hi", F.ceil)):
            targets.append(F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"),
                                    fn(pos).cast("long").alias("rank")))
    wanted = (per_range.select(group, "_q_range", "_q_start", "_q_cnt", "_q_n",
                               F.explode(F.array(*targets)).alias("_q_w"))
              .filter((F.col("_q_w.rank") >= F.col("_q_start"))
                      & (F.col("_q_w.rank") < F.col("_q_start") + F.col("_q_cnt")))
              .select(group, "_q_range", "_q_n", F.col("_q_w.i").alias("_q_i"),
                      F.col("_q_w.side").alias("_q_side"),
                      (F.col("_q_w.rank") - F.col("_q_start")).alias("_q_local")))

    # Only the ranges holding a wanted rank are sorted, each in its own partition.
    needed = wanted.select(group, "_q_range").distinct()
    inside = _join_null_safe(ranged, needed, [group, "_q_range"], "left_semi")
    upto = Window.partitionBy(group, "_q_range").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_q_upto", F.sum("_q_freq").over(upto))
    hits = (_join_null_safe(inside, wanted, [group, "_q_range"])
            .filter((F.col("_q_local") < F.col("_q_upto"))
                    & (F.col("_q_local") >= F.col("_q_upto") - F.col("_q_freq")))
            .select(group, "_q_n", "_q_i", "_q_side", v.cast("double").alias("_q_v")))

    aggs = [F.max("_q_n").cast("long").alias(count_col)]
    for i in range(len(probs)):
        for side in ("lo", "hi"):
            pick = (F.col("_q_i") == i) & (F.col("_q_side") == side)
            aggs.append(F.max(F.when(pick, F.col("_q_v"))).alias(f"_q_{side}{i}"))
    out = hits.groupBy(group).agg(*aggs)
    cols = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col(count_col) - 1)
        lower, upper = F.floor(pos), F.ceil(pos)
        lo, hi = F.col(f"_q_lo{i}"), F.col(f"_q_hi{i}")
        # The same arithmetic as Spark's percentile aggregate.
        cols.append(F.when(lower == upper, lo)
                    .otherwise((upper - pos) * lo + (pos - lower) * hi).alias(names[i]))
    return out.select(group, count_col, *cols)


def approx_percentiles(df: DataFrame, group: str, value: str, probs: Sequence[float], *,
                       names: Sequence[str], count_col: str = "n",
                       accuracy: int = 1000) -> DataFrame:
    """One row per group with approximate percentiles of the non-null ``value``s.

    Each result is a value of the group whose rank is within n / ``accuracy`` of the
    requested rank; the type is the input's.  ``count_col`` is the exact count.
    """
    pct = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    out = (df.filter(F.col(value).isNotNull())
             .groupBy(group).agg(F.count(F.lit(1)).alias(count_col), pct.alias("_q_p")))
    return out.select(group, count_col,
                      *[F.col("_q_p")[i].alias(name) for i, name in enumerate(names)])
