"""Set and bag comparison of two keyed inputs in a single aggregation.

``intersectAll`` and ``exceptAll`` each rewrite into a union, an aggregation and a row
replication.  When the question is "how many times does each key occur on each side",
one tagged union and one aggregation answer all set and bag questions at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_compare(a: DataFrame, b: DataFrame, key: str, *, count_a: str = "n_a",
                count_b: str = "n_b") -> DataFrame:
    """One row per key present in ``a`` or ``b`` (null keys dropped) with

    * ``count_a`` / ``count_b``: occurrences on each side (0 if absent);
    * ``membership``: 'both', 'a_only' or 'b_only';
    * ``bag_common``: min of the counts (bag intersection multiplicity);
    * ``bag_a_minus_b``: max(count_a - count_b, 0) (bag difference).
    """
    tagged = (a.select(F.col(key), F.lit(1).alias("_q_a"), F.lit(0).alias("_q_b"))
              .unionByName(b.select(F.col(key), F.lit(0).alias("_q_a"), F.lit(1).alias("_q_b")))
              .filter(F.col(key).isNotNull()))
    counts = tagged.groupBy(key).agg(F.sum("_q_a").cast("long").alias(count_a),
                                     F.sum("_q_b").cast("long").alias(count_b))
    na, nb = F.col(count_a), F.col(count_b)
    return counts.select(
        key,
        F.when((na > 0) & (nb > 0), "both").when(na > 0, "a_only")
         .otherwise("b_only").alias("membership"),
        na, nb,
        F.least(na, nb).alias("bag_common"),
        F.greatest(na - nb, F.lit(0)).cast("long").alias("bag_a_minus_b"))
