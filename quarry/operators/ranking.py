"""Top-k reports, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], *,
          position_col: str = "rank_pos") -> DataFrame:
    """The first ``k`` rows of a total order, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge of
    at most k rows per partition, so nothing but k rows per task travels.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position_col,
                           F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str | Sequence[str], k: int,
                    order: Sequence[Column], rank_by: Sequence[Column], *,
                    row_col: str = "row_num", rank_col: str = "rnk",
                    dense_col: str = "dense_rnk", buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (a total order), with row
    number, and rank and dense rank by ``rank_by`` (a prefix of ``order``).

    The row-number filter is planned with a partial per-group limit before the
    shuffle, so each map task sends at most k rows per group even when one group is
    very large.  Spark applies it for k up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default); above that,
    each group is first cut into ``buckets`` hash buckets and only the top k of each
    bucket go on, so no task ever holds more than a bucket of a group.  Rank and
    dense rank are then computed on the kept rows only, which is exact: every row
    ranking strictly above a kept row precedes it in ``order`` and is kept too.
    """
    keys = [group] if isinstance(group, str) else list(group)
    threshold = int(df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k > threshold:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
        df = (df.withColumn("_q_bucket", salt)
                .withColumn("_q_in_bucket", F.row_number().over(
                    Window.partitionBy(*keys, "_q_bucket").orderBy(*order)))
                .filter(F.col("_q_in_bucket") <= k)
                .drop("_q_bucket", "_q_in_bucket"))
    kept = (df.withColumn(row_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
              .filter(F.col(row_col) <= k))
    ranked = Window.partitionBy(*keys).orderBy(*rank_by)
    return (kept.withColumn(rank_col, F.rank().over(ranked))
                .withColumn(dense_col, F.dense_rank().over(ranked)))
