"""Join patterns: existence tests, lookups and presence counts across two tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_matching(df: DataFrame, other: DataFrame, key: str,
                  condition: Column | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``other`` (where ``condition`` holds).

    The other side is reduced to its distinct keys first, which combines map-side,
    so each key crosses the shuffle at most once per task.  Each row of ``df``
    appears once however many matches it has.
    """
    src = other if condition is None else other.filter(condition)
    return df.join(src.select(key).distinct(), key, "left_semi").select(*df.columns)


def keep_unmatched(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs nowhere in ``other`` (NOT EXISTS)."""
    return df.join(other.select(key).distinct(), key, "left_anti").select(*df.columns)


def presence_counts(parent: DataFrame, child: DataFrame, key: str, child_id: str,
                    parent_cols: list[str], *, flag_col: str = "has_parent",
                    count_col: str = "n_children") -> DataFrame:
    """One row per key found in ``parent`` or ``child`` (a full outer match).

    ``flag_col`` says whether ``parent`` has the key, ``count_col`` counts distinct
    non-null ``child_id`` values for it (0 when none), and ``parent_cols`` come from
    the parent, null without one.  The child side is aggregated per key before the
    join, so the join sees one row per key on each side.
    """
    counts = child.groupBy(key).agg(F.count_distinct(child_id).alias("_q_cnt"))
    side = parent.select(key, *parent_cols).withColumn("_q_has", F.lit(True))
    joined = side.join(counts, key, "full_outer")
    return joined.select(key,
                         F.coalesce(F.col("_q_has"), F.lit(False)).alias(flag_col),
                         *parent_cols,
                         F.coalesce(F.col("_q_cnt"), F.lit(0)).cast("long").alias(count_col))


def pair_up(a: DataFrame, b: DataFrame, key: str, *, slice_rows: int = 1000, most_rows: int | None = None) -> DataFrame:
    """Inner join of ``a`` and ``b`` by ``key`` for keys with many rows on both sides.

    The rows of ``a`` of a key with more than ``slice_rows`` are dealt to several slices, and
    each slice meets the key's rows of ``b``, so the pairs of one key are made by many tasks.
    Where it is known that no key of ``a`` has more than ``most_rows``, and this fits one slice,
    they are joined without counting and dealing.
    """
    if most_rows is not None and most_rows <= slice_rows:
        return a.join(b, key)
    n = F.count(F.lit(1))
    large = a.groupBy(key).agg(F.ceil(n / slice_rows).alias("_q_slices")).filter("_q_slices > 1")
    slices = F.coalesce("_q_slices", F.lit(1))
    dealt = a.join(large, key, "left").select(*a.columns, F.pmod(F.xxhash64(*a.columns), slices).alias("_q_slice"))
    copied = b.join(large, key, "left").select(*b.columns, F.explode(F.sequence(F.lit(0), slices - 1)).alias("_q_slice"))
    return dealt.join(copied, [key, "_q_slice"]).drop("_q_slice")
