"""Data-quality rules counted as violations, one row per rule."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``(rule, violations)`` rows for rules that read the same input.

    All rules are evaluated in one global aggregate, which returns a row even on
    empty input, so every rule always reports (0 when nothing violates it).  The
    wide row is then unpivoted into one row per rule.
    """
    wide = df.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(name)
                    for name, expr in rules.items()])
    return wide.unpivot([], list(rules), "rule", "violations")


def violation_report(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack rule counts from several inputs into one report."""
    return reduce(DataFrame.unionByName, parts)


def with_reference_flag(df: DataFrame, key: str, parent: DataFrame, parent_key: str,
                        flag: str = "_q_known") -> DataFrame:
    """``df`` with ``flag`` true when its ``key`` occurs in ``parent``, null otherwise.

    The parent side is reduced to distinct keys, so no row of ``df`` multiplies.
    """
    ref = (parent.select(F.col(parent_key).alias("_q_ref")).filter(F.col("_q_ref").isNotNull())
                 .distinct().withColumn(flag, F.lit(True)))
    return (df.join(ref, F.col(key) == F.col("_q_ref"), "left").drop("_q_ref"))
