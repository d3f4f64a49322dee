"""Parent rows with their children as a sorted array, and the way back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def nest_children(parents: DataFrame, children: DataFrame, key: str,
                  fields: Sequence[str], *, array_col: str = "children",
                  count_col: str | None = "n_children") -> DataFrame:
    """One row per parent with its distinct children as an array.

    Elements are ``struct(fields...)`` sorted by the fields in the given order, so put
    the sort keys first.  Identical child rows appear once; children whose key has
    no parent are dropped; a parent without children gets an empty array, never null.

    Repeated rows are removed by a hash aggregate that combines map-side, so even a
    row repeated very many times crosses the shuffle once per task; the rows of each
    parent are then collected and sorted.  One parent's children form one array, so
    this suits parents with a bounded number of children.
    """
    element = F.struct(*[F.col(f) for f in fields])
    unique = children.filter(F.col(key).isNotNull()).select(key, *fields).distinct()
    grouped = unique.groupBy(key).agg(F.sort_array(F.collect_list(element)).alias(array_col))
    array_type = grouped.schema[array_col].dataType
    assert isinstance(array_type, ArrayType)
    nested = parents.join(grouped, key, "left").withColumn(
        array_col, F.coalesce(F.col(array_col), F.array().cast(array_type)))
    if count_col:
        nested = nested.withColumn(count_col, F.size(array_col))
    return nested


def flatten_children(nested: DataFrame, keep: Sequence[str], array_col: str,
                     fields: Sequence[str], *, pos_col: str = "pos") -> DataFrame:
    """One row per array element with its 0-based position, plus one row with null
    position and fields for every parent whose array is empty or null."""
    exploded = nested.select(*keep, F.posexplode_outer(array_col).alias(pos_col, "_q_e"))
    return exploded.select(*keep, pos_col, *[F.col(f"_q_e.{f}").alias(f) for f in fields])
