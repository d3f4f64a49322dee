"""What holds at each point in time, for any number of points per key.

A timeline is the points of one key in the order of time.  Most keys have few points and are
handled in one window each.  Those of busy keys are range-partitioned together by key and time,
which cuts every busy timeline at quantiles into parts of about ``part_rows`` points.  Windows
then run over the parts, and one small row per part carries on what the next parts need.

All functions take a table with one row per ``key`` and time ``at`` (never null), so a burst of
rows at one instant is a single point.  A null key is a key like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

PART_ROWS = 1_000_000
_PART, _CHUNK = "_q_part", "_q_chunk"


def _in_parts(points: DataFrame, key: str, at: str, part_rows: int) -> tuple[DataFrame, bool]:
    """``points`` with the number of their part, and whether any key has several."""
    checkpoint_root(points.sparkSession)
    busy = (points.groupBy(F.col(key).alias("_q_busy")).agg(F.count(F.lit(1)).alias("_q_n"))
            .filter(F.col("_q_n") > part_rows).checkpoint(eager=True))  # at most one key per part_rows points
    n = busy.agg(F.sum("_q_n")).first()[0]
    if not n:
        return points.withColumn(_PART, F.lit(0).cast("long")), False
    marked = points.join(busy, F.col(key).eqNullSafe(F.col("_q_busy")), "left").drop("_q_busy")
    cut = (marked.filter(F.col("_q_n").isNotNull()).repartitionByRange(-(-n // part_rows), key, at)
           .withColumn(_PART, F.spark_partition_id().cast("long")).checkpoint(eager=True))
    rest = marked.filter(F.col("_q_n").isNull()).withColumn(_PART, F.lit(0).cast("long"))
    return rest.unionByName(cut).drop("_q_n"), True


def _with_parts(points: DataFrame, key: str, parts: DataFrame) -> DataFrame:
    """``points`` with the columns of their part's row in ``parts``."""
    parts = parts.withColumnsRenamed({key: "_q_owner", _PART: "_q_number"})
    same = F.col(key).eqNullSafe(F.col("_q_owner")) & (F.col(_PART) == F.col("_q_number"))
    return points.join(parts, same).drop("_q_owner", "_q_number")


def _carried(points: DataFrame, key: str, last: list[Column], over: list[Column]) -> DataFrame:
    """``points`` with what the parts before theirs leave: aggregates ``last`` of each part,
    brought together by ``over``."""
    parts = points.groupBy(key, _PART).agg(*last)
    return _with_parts(points, key, parts.select(key, _PART, *over))


def _earlier_parts(key: str) -> Window:
    return Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)


def latest(points: DataFrame, key: str, at: str, value: str, *, out: str,
           part_rows: int = PART_ROWS) -> DataFrame:
    """``points`` with ``out``: the last ``value`` that isn't null, up to and including now."""
    points, cut = _in_parts(points, key, at, part_rows)
    here = F.last(value, ignorenulls=True).over(Window.partitionBy(key, _PART).orderBy(at))
    if not cut:
        return points.withColumn(out, here).drop(_PART)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_q_last")
    before = F.last("_q_last", ignorenulls=True).over(_earlier_parts(key)).alias("_q_before")
    return (_carried(points, key, [last], [before]).withColumn(out, F.coalesce(here, "_q_before"))
            .drop(_PART, "_q_before"))


def neighbours(points: DataFrame, key: str, at: str, value: str, *, before: str, after: str,
               part_rows: int = PART_ROWS) -> DataFrame:
    """``points`` with the ``value`` (never null) of the points before and after, null at the ends."""
    points, cut = _in_parts(points, key, at, part_rows)
    here = Window.partitionBy(key, _PART).orderBy(at)
    found = points.select("*", F.lag(value).over(here).alias(before), F.lead(value).over(here).alias(after))
    if not cut:
        return found.drop(_PART)
    across = Window.partitionBy(key).orderBy(_PART)
    ends = (points.groupBy(key, _PART).agg(F.min_by(value, at).alias("_q_first"), F.max_by(value, at).alias("_q_last"))
            .select(key, _PART, F.lag("_q_last").over(across).alias("_q_before"),
                    F.lead("_q_first").over(across).alias("_q_after")))
    return (_with_parts(found, key, ends).withColumn(before, F.coalesce(before, "_q_before"))
            .withColumn(after, F.coalesce(after, "_q_after")).drop(_PART, "_q_before", "_q_after"))


def running_sums(points: DataFrame, key: str, at: str, sums: dict[str, str], *,
                 part_rows: int = PART_ROWS) -> DataFrame:
    """``points`` with the sum of each column of ``sums`` so far, under the name it maps to."""
    points, cut = _in_parts(points, key, at, part_rows)
    so_far = lambda *by: Window.partitionBy(*by).orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if not cut:
        here = so_far(key)
        return points.select("*", *[F.sum(c).over(here).alias(out) for c, out in sums.items()]).drop(_PART)
    totals = [F.sum(c).alias(f"_q_s_{c}") for c in sums]
    before = [F.sum(f"_q_s_{c}").over(_earlier_parts(key)).alias(f"_q_b_{c}") for c in sums]
    carried = _carried(points, key, totals, before).withColumnRenamed(_PART, _CHUNK)
    here = so_far(key, _CHUNK)
    return carried.select("*", *[(F.sum(c).over(here) + F.coalesce(f"_q_b_{c}", F.lit(0))).alias(out)
                                 for c, out in sums.items()]).drop(_CHUNK, *[f"_q_b_{c}" for c in sums])
