"""Bulk changes to keyed tables: upserts from a change batch and cascading deletes.

Parquet folders are immutable, so a change never edits a table in place: it plans the
new content as a DataFrame and writes it to a new folder, leaving the old one intact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
OUTDATED = "outdated"


@dataclass
class UpsertPlan:
    snapshot: DataFrame      # the new snapshot, one row per key
    rejected: DataFrame      # rejected change rows with a ``reason`` column
    report: DataFrame        # one row: updated, inserted, rejected


def plan_upsert(snapshot: DataFrame, changes: DataFrame, key: str,
                values: Sequence[str], changed_at: str, *,
                created_col: str = "created_at", updated_col: str = "updated_at",
                keep_newer: bool = False) -> UpsertPlan:
    """Apply a change batch to a snapshot.

    A change row is valid when its key is non-null and no other change row has the
    same key; every row of a repeated key is rejected.  A valid change replaces the
    ``values`` of an existing key exactly as given (nulls included) and sets
    ``updated_col`` to its ``changed_at``; ``created_col`` is kept.  A valid change for
    a new key inserts it with both timestamps set to ``changed_at``.  Keys without a
    valid change are unchanged.  Applying the same batch twice gives the same result
    as applying it once.  With ``keep_newer`` a change from before the stored row's
    ``updated_col`` is rejected too, so a batch that arrives late undoes nothing.

    The per-key count and the value of a single change come from one aggregation,
    which combines map-side, so a heavily repeated key costs one small partial row
    per task rather than a skewed window.
    """
    row = F.struct(*[F.col(c) for c in values], F.col(changed_at))
    per_key = (changes.filter(F.col(key).isNotNull())
                      .groupBy(key)
                      .agg(F.count(F.lit(1)).alias("_q_n"), F.first(row).alias("_q_row")))
    valid = (per_key.filter(F.col("_q_n") == 1)
                    .select(key, *[F.col(f"_q_row.{c}").alias(f"_q_new_{c}") for c in values],
                            F.col(f"_q_row.{changed_at}").alias("_q_changed_at"),
                            F.lit(True).alias("_q_change")))
    repeated = per_key.filter(F.col("_q_n") > 1).select(key)
    rejected = (changes.filter(F.col(key).isNull()).withColumn("reason", F.lit(NULL_KEY))
                .unionByName(changes.join(repeated, key, "left_semi")
                                    .select(*changes.columns)
                                    .withColumn("reason", F.lit(REPEATED_KEY))))
    if keep_newer:
        stored = snapshot.select(key, F.col(updated_col).alias("_q_stored"))
        outdated = valid.join(stored, key).filter("_q_changed_at < _q_stored").select(key)
        valid = valid.join(outdated, key, "left_anti")
        rejected = rejected.unionByName(changes.join(outdated, key, "left_semi").select(*changes.columns)
                                        .withColumn("reason", F.lit(OUTDATED)))

    present = snapshot.withColumn("_q_old", F.lit(True))
    merged = present.join(valid, key, "full_outer")
    has_change = F.col("_q_change").isNotNull()
    columns = [F.col(key)]
    for c in values:
        columns.append(F.when(has_change, F.col(f"_q_new_{c}")).otherwise(F.col(c)).alias(c))
    columns.append(F.when(F.col("_q_old"), F.col(created_col))
                    .otherwise(F.col("_q_changed_at")).alias(created_col))
    columns.append(F.when(has_change, F.col("_q_changed_at"))
                    .otherwise(F.col(updated_col)).alias(updated_col))
    new_snapshot = merged.select(*columns).select(*snapshot.columns)

    keys = snapshot.select(key).withColumn("_q_old", F.lit(True))
    kinds = (valid.select(key).join(keys, key, "left")
                  .select(F.when(F.col("_q_old"), F.lit("updated"))
                           .otherwise(F.lit("inserted")).alias("_q_kind"))
                  .unionByName(rejected.select(F.lit("rejected").alias("_q_kind"))))
    report = kinds.agg(*[F.count_if(F.col("_q_kind") == k).alias(k)
                         for k in ("updated", "inserted", "rejected")])
    return UpsertPlan(new_snapshot, rejected, report)


@dataclass
class DeletePlan:
    kept: dict[str, DataFrame] = field(default_factory=dict)     # table -> rows kept
    deleted_counts: DataFrame | None = None   # one row: one count per table
    unmatched: DataFrame | None = None        # request rows that match no parent


def plan_cascading_delete(parent: DataFrame, children: dict[str, DataFrame],
                          requests: DataFrame, key: str, *,
                          parent_name: str = "parent") -> DeletePlan:
    """Delete the parents named by ``requests`` and every child row pointing at them.

    The delete set is the distinct non-null keys of ``requests``; repeated requests
    act once and keys that match no parent delete nothing.  Child rows are kept or
    deleted only by their key, so orphans and repeated child rows survive unless
    their key is requested.  Running the delete again on its output changes nothing.
    """
    delete_keys = requests.filter(F.col(key).isNotNull()).select(key).distinct()
    kept = {parent_name: parent.join(delete_keys, key, "left_anti").select(*parent.columns)}
    for name, child in children.items():
        kept[name] = child.join(delete_keys, key, "left_anti").select(*child.columns)

    tagged = parent.join(delete_keys, key, "left_semi").select(
        F.lit(parent_name).alias("_q_table"))
    for name, child in children.items():
        tagged = tagged.unionByName(child.join(delete_keys, key, "left_semi")
                                         .select(F.lit(name).alias("_q_table")))
    counts = tagged.agg(*[F.count_if(F.col("_q_table") == name).alias(f"deleted_{name}")
                          for name in [parent_name, *children]])
    # Requests whose key is null or names no parent delete nothing; report them whole.
    unmatched = (requests.join(parent.select(key).distinct(), key, "left_anti")
                 .select(*requests.columns))
    return DeletePlan(kept, counts, unmatched)
