"""Relationship jobs: constraint checks across the order tables, and orders nested
with their lines and flattened back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import constraints as rules
from quarry.operators import nesting
from quarry.sources.tables import read_table

LINE_FIELDS = ["line_no", "line_id", "sku", "qty", "unit_price", "discount", "line_status",
               "shipped_at"]


def order_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of eight key, reference and value rules, one row each.

    Rules over the same input share one aggregate.  The line rules share one pass:
    distinct lines are left-joined once to their order's time and reduced to one row
    of flags per line id.
    """
    lines = read_table(spark, base_dir, "order_lines")
    headers = read_table(spark, base_dir, "order_headers")
    accounts = read_table(spark, base_dir, "accounts")
    nation = read_table(spark, base_dir, "nation")

    # Copies are counted map-side first, so a line repeated very many times crosses
    # the shuffle once per task.
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_lines = copies.drop("_copies")
    order_times = headers.select("order_id", "order_ts", F.lit(True).alias("_known"))
    # One row per line id with its three flags, then plain counts: the flags are
    # decided in a single shuffle by line id instead of three distinct counts.
    flags = (distinct_lines.join(order_times, "order_id", "left")
             .groupBy("line_id")
             .agg(F.max(F.col("_known").isNull()).alias("orphan"),
                  F.max(F.col("qty") <= 0).alias("bad_qty"),
                  F.max(F.col("shipped_at") < F.col("order_ts")).alias("early")))
    key_groups = (distinct_lines.groupBy("order_id", "line_no")
                  .agg(F.count_distinct("line_id").alias("_ids")))
    owned = rules.with_reference_flag(headers.select("account_id"), "account_id",
                                      accounts, "account_id")
    coded = rules.with_reference_flag(accounts.select("nation_key"), "nation_key",
                                      nation, "n_nationkey")
    known = F.col("_q_known").isNotNull()

    return rules.violation_report([
        rules.rule_counts(key_groups, {"line_key_repeated": F.count_if(F.col("_ids") > 1)}),
        rules.rule_counts(copies, {"line_row_repeated": F.sum(F.col("_copies") - 1)}),
        rules.rule_counts(flags, {"line_orphan_order": F.count_if(F.col("orphan")),
                                  "line_bad_qty": F.count_if(F.col("bad_qty")),
                                  "line_shipped_before_order": F.count_if(F.col("early"))}),
        rules.rule_counts(owned, {
            "order_null_account": F.count_if(F.col("account_id").isNull()),
            "order_orphan_account": F.count_if(F.col("account_id").isNotNull() & ~known)}),
        rules.rule_counts(coded, {
            "account_unknown_nation": F.count_if(F.col("nation_key").isNotNull() & ~known)}),
    ])


def orders_with_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order with its distinct lines as an array sorted by line number
    then line id; empty when the order has none."""
    headers = read_table(spark, base_dir, "order_headers").select(
        "order_id", "account_id", "order_ts")
    lines = read_table(spark, base_dir, "order_lines")
    nested = nesting.nest_children(headers, lines, "order_id", LINE_FIELDS,
                                   array_col="lines", count_col="n_lines")
    return nested.select("order_id", "account_id", "order_ts", "n_lines", "lines")


def order_lines_flattened(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested orders expanded back to one row per line, keeping orders without
    lines as one row with null position and line fields."""
    nested = orders_with_lines(spark, base_dir)
    return nesting.flatten_children(nested, ["order_id"], "lines",
                                    ["line_id", "line_no", "sku", "qty"])
