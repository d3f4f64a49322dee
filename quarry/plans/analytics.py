"""Analytical jobs: per-group ranking, running and trailing sums, neighbouring rows
and sessions, comparison with a group mean, subtotals, pivots, quantiles, typed JSON
fields of webhooks and events with a webhook quality report, and the category
hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quarry.functions import json as jf
from quarry.functions.text import normalized_label
from quarry.functions.time import MICROS_PER_DAY, days_between, hours_between
from quarry.operators import hierarchy, quantiles, ranking, reshape, windows
from quarry.sources.tables import read_table

PRIORITIES = ["urgent", "high", "normal", "low"]
EVENT_TYPES = ["click", "error", "purchase", "signup", "view"]


def _owned_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_headers").filter(F.col("account_id").isNotNull())


def _unique_lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """``line_id`` and ``columns`` of the order lines, each line id once.

    Rows sharing a line id are copies, so a distinct over the needed columns keeps
    one row per line id.  It plans as a hash aggregate that drops copies map-side
    and shuffles only those columns.
    """
    return read_table(spark, base_dir, "order_lines").select("line_id", *columns).distinct()


def top_orders_per_account(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each account's ``k`` largest orders by stated total (ties by smaller id), with
    row number, rank and dense rank."""
    h = _owned_orders(spark, base_dir).filter(F.col("total").isNotNull())
    top = ranking.top_k_per_group(h, "account_id", k,
                                  [F.col("total").desc(), F.col("order_id").asc()],
                                  [F.col("total").desc()])
    return top.select("account_id", "order_id", "total", "row_num", "rnk", "dense_rnk")


def account_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative order count and spend, and spend over the trailing seven days, for
    each account, order by order (by time, then id).  An account with very many
    orders is split into time chunks so it is spread over many tasks."""
    h = _owned_orders(spark, base_dir).select("account_id", "order_id", "order_ts", "total")
    out = windows.running_totals(h, "account_id", "order_ts", "order_id", "total",
                                 7 * MICROS_PER_DAY, count_col="cum_orders",
                                 sum_col="cum_total", trailing_col="total_7d")
    return out.select("account_id", "order_id", "order_ts", "cum_orders", "cum_total",
                      "total_7d")


def order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each account's orders (by time, then id): the previous and next order ids
    and the days since the previous order."""
    h = _owned_orders(spark, base_dir).select("account_id", "order_id", "order_ts")
    out = windows.neighbors(h, "account_id", "order_ts", "order_id",
                            prev_col="prev_order_id", next_col="next_order_id",
                            prev_ts_col="_prev_ts")
    return out.select("account_id", "order_id", "order_ts", "prev_order_id",
                      "next_order_id",
                      days_between("_prev_ts", "order_ts").alias("days_since_prev"))


def lines_above_sku_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines priced strictly above the exact mean unit price of their product code.

    The comparison is exact: price * count > sum, in decimals.  The per-product sums
    are one row per product; adaptive execution broadcasts them when measured small,
    and otherwise splits the shuffle partition of a very common product.
    """
    lines = (_unique_lines(spark, base_dir, "sku", "unit_price")
             .filter(F.col("sku").isNotNull() & F.col("unit_price").isNotNull()))
    stats = lines.groupBy("sku").agg(F.sum("unit_price").alias("_sum"),
                                     F.count(F.lit(1)).alias("_n"))
    joined = lines.join(stats, "sku")
    above = F.col("unit_price") * F.col("_n").cast(DecimalType(20, 0)) > F.col("_sum")
    return joined.filter(above).select(
        "line_id", "sku", "unit_price",
        (F.col("_sum").cast("double") / F.col("_n").cast("double")).alias("sku_mean"))


def order_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order counts and stated totals per (status, priority), per status, per
    priority and overall.  Level 0..3 tells the rolled-up levels apart."""
    h = read_table(spark, base_dir, "order_headers").select(
        "status", normalized_label("priority").alias("priority"), "total")
    return reshape.subtotals(h, ["status", "priority"],
                             {"n_orders": F.count(F.lit(1)), "sum_total": F.sum("total")})


def priority_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, one column of order counts for each priority plus 'other'."""
    h = _owned_orders(spark, base_dir)
    return reshape.pivot_counts(h, "account_id", normalized_label("priority"), PRIORITIES)


def priority_counts_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pivoted priority counts unpivoted back to (account_id, priority, n > 0)."""
    wide = priority_counts(spark, base_dir)
    return reshape.unpivot_counts(wide, "account_id",
                                  [f"n_{p}" for p in PRIORITIES + ["other"]],
                                  label_col="priority")


def order_sessions(spark: SparkSession, base_dir: str, gap_days: int = 30) -> DataFrame:
    """Each account's orders split into sessions: a session starts at the account's
    first order and at every order placed more than ``gap_days`` after the previous
    one (by time, then id).  One row per session with its 1-based number, first and
    last order time, order count and stated total (null if all totals are null).

    Built from the neighbour and running-count operators, which split a very active
    account over many tasks; the final per-session aggregation combines
    map-side.
    """
    h = _owned_orders(spark, base_dir).select("account_id", "order_id", "order_ts", "total")
    with_prev = windows.neighbors(h, "account_id", "order_ts", "order_id",
                                  prev_col="_prev_id", next_col="_next_id",
                                  prev_ts_col="_prev_ts")
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), F.col("order_ts"))
    starts = with_prev.withColumn(
        "_starts", F.when(F.col("_prev_ts").isNull() | (gap > gap_days * MICROS_PER_DAY), 1)
                    .otherwise(0))
    numbered = windows.running_totals(starts, "account_id", "order_ts", "order_id", "_starts",
                                      MICROS_PER_DAY, count_col="_seq",
                                      sum_col="session_no", trailing_col=None)
    return (numbered.groupBy("account_id", "session_no")
            .agg(F.min("order_ts").alias("first_order_ts"),
                 F.max("order_ts").alias("last_order_ts"),
                 F.count(F.lit(1)).alias("n_orders"),
                 F.sum("total").alias("session_total")))


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, one column of distinct event ids for each event type, plus 'other'
    (null or unknown type).  An id seen with two types counts under both.

    (user, type, id) triples are de-duplicated map-side first; the pivot is then one
    conditional aggregation per user.
    """
    events = (read_table(spark, base_dir, "events").filter(F.col("user_id").isNotNull())
              .select("user_id", "event_type", "event_id").distinct())
    return reshape.pivot_counts(events, "user_id", F.col("event_type"), EVENT_TYPES)


def events_by_prop_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events grouped by the integer field ``k`` of their JSON ``props`` (null when
    props is missing, not an object or has no integer k): distinct event ids and
    users, and the smallest and largest value."""
    events = read_table(spark, base_dir, "events")
    k = jf.integer_field(jf.parse_object("props"), "$.k")
    return (events.select(k.alias("k"), "event_id", "user_id", "value")
            .groupBy("k")
            .agg(F.count_distinct("event_id").alias("n_events"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def fulfilment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised priority (null as its own group): orders with at least one
    shipped line, and the exact median and 90th percentile of the hours from order
    time to the first and to the last shipped line.

    First and last shipment times come from a per-order min/max aggregation, which
    combines map-side and is unaffected by repeated line rows.
    """
    shipped = (read_table(spark, base_dir, "order_lines").filter(F.col("shipped_at").isNotNull())
               .groupBy("order_id").agg(F.min("shipped_at").alias("_first"),
                                        F.max("shipped_at").alias("_last")))
    orders = read_table(spark, base_dir, "order_headers").select(
        "order_id", "order_ts", normalized_label("priority").alias("priority"))
    timed = orders.join(shipped, "order_id").select(
        "priority",
        hours_between("order_ts", "_first").alias("to_first"),
        hours_between("order_ts", "_last").alias("to_last"))
    # Both measures in one histogram: one row per (priority, measure, hours).
    long = timed.select(F.struct("priority", F.lit("first").alias("measure")).alias("_g"),
                        F.col("to_first").alias("_h")).unionByName(
           timed.select(F.struct("priority", F.lit("last").alias("measure")).alias("_g"),
                        F.col("to_last").alias("_h")))
    pct = quantiles.exact_percentiles(long, "_g", "_h", [0.5, 0.9], names=["p50", "p90"])
    pick = {"first": F.col("_g.measure") == "first", "last": F.col("_g.measure") == "last"}
    return pct.groupBy(F.col("_g.priority").alias("priority")).agg(
        F.max(F.when(pick["first"], F.col("n"))).alias("n_orders"),
        F.max(F.when(pick["first"], F.col("p50"))).alias("p50_hours_to_first"),
        F.max(F.when(pick["first"], F.col("p90"))).alias("p90_hours_to_first"),
        F.max(F.when(pick["last"], F.col("p50"))).alias("p50_hours_to_last"),
        F.max(F.when(pick["last"], F.col("p90"))).alias("p90_hours_to_last"))


def quantity_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of line quantity per line status."""
    lines = _unique_lines(spark, base_dir, "line_status", "qty")
    return quantiles.exact_percentiles(lines, "line_status", "qty", [0.5, 0.9],
                                       names=["p50", "p90"])


def price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of unit price per product code."""
    lines = (_unique_lines(spark, base_dir, "sku", "unit_price")
             .filter(F.col("sku").isNotNull()))
    return quantiles.approx_percentiles(lines, "sku", "unit_price", [0.5, 0.9],
                                        names=["p50", "p90"])


def webhook_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of each distinct webhook delivery, with a validity flag.

    Bodies are parsed where they are read and re-deliveries (identical rows) are
    removed afterwards, so only the typed fields cross the shuffle, not the bodies.
    """
    return typed_webhook_fields(read_table(spark, base_dir, "payloads")).distinct()


def typed_webhook_fields(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Row-by-row typed fields of webhook bodies (no de-duplication), after
    ``payload_id`` and the ``keep`` columns."""
    parsed = payloads.select("payload_id", *keep, jf.parse_object("body").alias("_v"))
    doc = F.col("_v")
    return parsed.select(
        "payload_id", *keep,
        doc.isNotNull().alias("is_valid"),
        jf.string_field(doc, "$.event").alias("event"),
        jf.integer_field(doc, "$.order_id").alias("order_ref"),
        jf.decimal_field(doc, "$.amount", 12, 2).alias("amount"),
        jf.array_length(doc, "$.tags").alias("n_tags"),
        jf.string_field(doc, "$.note").alias("note"))


def payload_quality_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Webhook data quality per source: rows received, distinct deliveries,
    re-delivered copies, deliveries with an invalid body, deliveries whose order id
    is null or names no order, and valid bodies whose order id differs from the
    delivery's.

    Bodies are parsed where they are read; copies then collapse into one row per
    delivery with their count, and the order check joins distinct order ids only.
    """
    p = read_table(spark, base_dir, "payloads")
    doc = jf.parse_object("body")
    deliveries = (p.select("source", "payload_id", "order_id",
                           doc.isNotNull().alias("is_valid"),
                           jf.integer_field(doc, "$.order_id").alias("ref"))
                  .groupBy("source", "payload_id", "order_id", "is_valid", "ref")
                  .agg(F.count(F.lit(1)).alias("_copies")))
    orders = (read_table(spark, base_dir, "order_headers").select("order_id").distinct()
              .withColumn("_known", F.lit(True)))
    checked = deliveries.join(orders, "order_id", "left")
    n_rows = F.sum("_copies").cast("long")
    return checked.groupBy("source").agg(
        n_rows.alias("n_rows"),
        F.count(F.lit(1)).alias("n_deliveries"),
        (n_rows - F.count(F.lit(1))).alias("n_redelivered_rows"),
        F.count_if(~F.col("is_valid")).alias("n_invalid"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown_order"),
        F.count_if(F.col("is_valid") & ~F.col("ref").eqNullSafe(F.col("order_id")))
         .alias("n_ref_mismatch"))


def category_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root, depth and root-to-node path of every category, or its broken state."""
    cats = read_table(spark, base_dir, "categories")
    out = hierarchy.resolve_paths(cats, "category_id", "parent_id")
    return out.select(F.col("id").alias("category_id"), "status", "root_id", "depth", "path")
