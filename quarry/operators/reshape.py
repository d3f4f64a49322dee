"""Long-to-wide and wide-to-long reshaping, and multi-level subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, group: str, label: Column, labels: Sequence[str], *,
                 prefix: str = "n_", other: str | None = "other") -> DataFrame:
    """One row per group with a count column for each label in ``labels``.

    Rows whose label is none of ``labels`` (null included) go to ``prefix + other``.
    Counts are 0, never null.  The pivot is written as one conditional aggregation,
    so the rows are shuffled once, after a map-side partial count.
    """
    lab = label
    aggs = [F.count_if(lab == F.lit(v)).alias(f"{prefix}{v}") for v in labels]
    if other is not None:
        known = lab.isin(*labels)
        aggs.append(F.count_if(known.isNull() | ~known).alias(f"{prefix}{other}"))
    return df.groupBy(group).agg(*aggs)


def unpivot_counts(wide: DataFrame, group: str, count_cols: Sequence[str], *,
                   prefix: str = "n_", label_col: str = "label",
                   value_col: str = "n") -> DataFrame:
    """Back to (group, label, n) rows, keeping n > 0; labels lose ``prefix``."""
    long = wide.unpivot([group], list(count_cols), label_col, value_col)
    return (long.filter(F.col(value_col) > 0)
                .withColumn(label_col, F.regexp_replace(label_col, f"^{prefix}", "")))


def subtotals(df: DataFrame, dims: Sequence[str], aggs: dict[str, Column], *,
              level_col: str = "level") -> DataFrame:
    """Aggregate at every combination of ``dims`` (a cube).

    ``aggs`` maps output names to aggregate expressions.  ``level_col`` is Spark's
    grouping id: bit i (from the right, last dimension first) is set when that
    dimension is rolled up, which tells a rolled-up null from a null in the data.
    The cube is planned as an Expand followed by one partial and one final
    aggregation, so the input is shuffled once after map-side combining.
    """
    named = [expr.alias(name) for name, expr in aggs.items()]
    return (df.cube(*dims)
              .agg(F.grouping_id(*dims).cast("int").alias(level_col), *named)
              .select(level_col, *dims, *aggs.keys()))
