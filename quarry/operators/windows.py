"""Ordered per-group computations that stay balanced when one group is huge.

A plain ``Window.partitionBy(group)`` sends every row of a group to one task.  That suits nearly all
groups.  Groups with more than ``rows_per_task`` rows are set apart and treated as timelines
(``operators.timelines``), whose parts are cut at quantiles of time and then of ``tiebreak``, so that
many rows at one instant are spread as well.  ``tiebreak`` must be non-null and unique in its group.
A null group is a group like any other.

Sums over the time before a row are differences of two running sums, so each row is added once
however many rows that time holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import epoch_micros
from quarry.operators.joins import pair_up
from quarry.operators.timelines import neighbours, running_sums
from quarry.session import checkpoint_root

DEFAULT_ROWS_PER_TASK = 1_000_000

_T, _KEY, _AT = "_q_t", "_q_key", "_q_at"


def _set_apart(df: DataFrame, group: str, ts: str, tiebreak: str,
               rows_per_task: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary groups, and those of huge ones with a key and their place in time."""
    checkpoint_root(df.sparkSession)
    df = df.withColumn(_T, epoch_micros(ts))
    huge = (df.groupBy(F.col(group).alias("_q_group")).agg(F.count(F.lit(1)).alias("_q_n"))
            .filter(F.col("_q_n") > rows_per_task).select("_q_group").checkpoint(eager=True))
    if huge.isEmpty():
        return df, None
    same = F.col(group).eqNullSafe(F.col("_q_group"))
    # A struct is never null, even if the group in it is.
    apart = df.join(huge, same, "left_semi").select("*", F.struct(group).alias(_KEY), F.struct(_T, tiebreak).alias(_AT))
    return df.join(huge, same, "left_anti"), apart


def running_totals(df: DataFrame, group: str, ts: str, tiebreak: str, value: str,
                   horizon_micros: int, *, count_col: str = "cum_count",
                   sum_col: str = "cum_sum", trailing_col: str | None = "trailing_sum",
                   rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Per group, in (ts, tiebreak) order, add three columns to every row.

    ``count_col``: rows up to and including this one.
    ``sum_col``: sum of non-null ``value`` (an exact number) over the same rows, null while all are null.
    ``trailing_col``: sum of non-null ``value`` over the group's rows with ts in
    (ts - horizon, ts], ties in ts included whatever their tiebreak; null if all
    such values are null.  With ``trailing_col=None`` it is skipped.
    """
    sum_type = df.select(F.sum(value)).schema[0].dataType
    rows, apart = _set_apart(df, group, ts, tiebreak, rows_per_task)
    upto = Window.partitionBy(group).orderBy(_T, tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = [F.count(F.lit(1)).over(upto).alias(count_col), F.sum(value).over(upto).alias(sum_col)]
    if trailing_col is not None:
        in_time = Window.partitionBy(group).orderBy(_T)
        so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        expired = in_time.rangeBetween(Window.unboundedPreceding, -horizon_micros)
        timed = F.col(_T).isNotNull()  # rows without a time never expire
        gone = F.coalesce(F.when(timed, F.sum(value).over(expired)), F.lit(0).cast(sum_type))
        held = F.count(value).over(so_far) - F.when(timed, F.count(value).over(expired)).otherwise(0)
        added.append(F.when(held > 0, F.sum(value).over(so_far) - gone).cast(sum_type).alias(trailing_col))
    result = rows.select("*", *added).drop(_T)
    if apart is None:
        return result

    apart = apart.select("*", F.lit(1).alias("_q_one"), F.coalesce(value, F.lit(0)).cast(sum_type).alias("_q_v"),
                         F.col(value).isNotNull().cast("int").alias("_q_has"))
    sums = running_sums(apart, group, _AT, {"_q_one": count_col, "_q_v": "_q_sum", "_q_has": "_q_seen"},
                        part_rows=rows_per_task)
    sums = sums.withColumn(sum_col, F.when(F.col("_q_seen") > 0, F.col("_q_sum")).cast(sum_type))
    if trailing_col is not None:
        # Each value counts from its own time until one horizon later, when it is taken off again.
        expiry = apart.select(group, (F.col(_T) + horizon_micros).alias(_T), (-F.col("_q_v")).alias("_q_v"),
                              (-F.col("_q_has")).alias("_q_has"))
        points = (apart.select(group, _T, "_q_v", "_q_has").unionByName(expiry).groupBy(group, _T)
                  .agg(F.sum("_q_v").cast(sum_type).alias("_q_v"), F.sum("_q_has").alias("_q_has")))
        level = running_sums(points, group, _T, {"_q_v": "_q_level", "_q_has": "_q_held"}, part_rows=rows_per_task)
        at_once = F.struct(group, _T).alias("_q_instant")
        sums = pair_up(sums.select("*", at_once), level.select(at_once, "_q_level", "_q_held"), "_q_instant",
                       slice_rows=rows_per_task)
        sums = sums.withColumn(trailing_col, F.when(F.col("_q_held") > 0, F.col("_q_level")).cast(sum_type))
    return result.unionByName(sums.select(*result.columns))


def neighbors(df: DataFrame, group: str, ts: str, tiebreak: str, *,
              prev_col: str = "prev_id", next_col: str = "next_id",
              prev_ts_col: str = "prev_ts", rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Per group, in (ts, tiebreak) order, add the previous and next row's ``tiebreak``
    and the previous row's ``ts``; null at the ends."""
    rows, apart = _set_apart(df, group, ts, tiebreak, rows_per_task)
    order = Window.partitionBy(group).orderBy(_T, tiebreak)
    result = rows.select("*", F.lag(tiebreak).over(order).alias(prev_col), F.lag(ts).over(order).alias(prev_ts_col),
                         F.lead(tiebreak).over(order).alias(next_col)).drop(_T)
    if apart is None:
        return result
    apart = apart.withColumn("_q_row", F.struct(F.col(tiebreak).alias("id"), F.col(ts).alias("ts")))
    found = neighbours(apart, _KEY, _AT, "_q_row", before="_q_prev", after="_q_next", part_rows=rows_per_task)
    return result.unionByName(found.select(
        *df.columns, F.col("_q_prev.id").alias(prev_col), F.col("_q_prev.ts").alias(prev_ts_col),
        F.col("_q_next.id").alias(next_col)))
