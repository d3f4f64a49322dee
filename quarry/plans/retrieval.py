"""Retrieval jobs over order headers, order lines and accounts: projections,
filters, joins, aggregates, de-duplication, top-k, set comparison, derived columns,
a late-ingestion report and a cleaned account directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import exact_net_amount
from quarry.functions.text import collapsed, normalized_label
from quarry.functions.time import MICROS_PER_DAY, days_between, hours_between
from quarry.operators import joins, ranking, sets
from quarry.sources.tables import read_table

def _headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_headers")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_lines")


def line_net_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw order line (repeated rows included) with its exact net amount.

    Only the seven columns needed are read from the file.
    """
    return _lines(spark, base_dir).select(
        "line_id", "order_id", "line_no", "sku",
        exact_net_amount("qty", "unit_price", "discount").alias("net_amount"))


def urgent_orders_2024(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders placed in 2024 whose priority, trimmed and case-folded, is 'urgent'.

    The time range reaches the Parquet scan as a pushed filter; the priority test
    runs on the scanned rows.  Stored values are returned untouched.
    """
    h = _headers(spark, base_dir)
    in_2024 = ((F.col("order_ts") >= F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
               & (F.col("order_ts") < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")))
    return h.filter(in_2024 & (normalized_label("priority") == F.lit("urgent")))


def lines_with_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line with its order's owner, the owner's segment and the order time.

    Headers are joined to accounts first: that join is keyed by account, where one
    owner may hold a large share of orders, and it runs on the smaller table.  Lines
    then join on order id, which is evenly spread.  Lines of missing orders, and
    orders with a null or unknown owner, drop out.
    """
    owners = (_headers(spark, base_dir).select("order_id", "account_id", "order_ts")
              .join(read_table(spark, base_dir, "accounts").select("account_id", "segment"),
                    "account_id"))
    lines = _lines(spark, base_dir)
    return lines.join(owners, "order_id").select(
        "line_id", "order_id", "line_no", "account_id", "segment", "order_ts",
        exact_net_amount("qty", "unit_price", "discount").alias("net_amount"))


def line_counts_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every order id seen in headers or lines: header presence, owner and the
    number of distinct line ids (0 without lines)."""
    return joins.presence_counts(_headers(spark, base_dir), _lines(spark, base_dir),
                                 "order_id", "line_id", ["account_id"],
                                 flag_col="has_header", count_col="n_lines")


def orders_with_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers of orders with at least one line whose status is 'returned'."""
    lines = _lines(spark, base_dir)
    return joins.keep_matching(_headers(spark, base_dir), lines, "order_id",
                               normalized_label("line_status") == F.lit("returned"))


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers of orders that have no line at all."""
    return joins.keep_unmatched(_headers(spark, base_dir), _lines(spark, base_dir), "order_id")


def product_volume(spark: SparkSession, base_dir: str, min_orders: int = 10) -> DataFrame:
    """Volume and revenue per product code bought in at least ``min_orders`` orders.

    Three aggregations, each combining map-side before its shuffle.  Copies of a line
    collapse to one row per (sku, order, line) inside every task, so even a line
    repeated very many times crosses the shuffle once per task.  Per-(sku, order)
    partial sums follow, then per-sku totals, so a product holding a large share of
    the lines is summed by many tasks.
    """
    lines = _lines(spark, base_dir).filter(F.col("sku").isNotNull())
    unique = lines.groupBy("sku", "order_id", "line_id").agg(
        F.first("qty").alias("qty"), F.first("unit_price").alias("unit_price"),
        F.first("discount").alias("discount"))
    net = exact_net_amount("qty", "unit_price", "discount")
    per_order = (unique.groupBy("sku", "order_id")
                       .agg(F.count(F.lit(1)).alias("lines"),
                            F.sum("qty").alias("qty"),
                            F.sum(net).alias("revenue")))
    per_sku = (per_order.groupBy("sku")
               .agg(F.sum("lines").cast("long").alias("n_lines"),
                    F.count("order_id").alias("n_orders"),
                    F.sum("qty").cast("long").alias("total_qty"),
                    F.sum("revenue").cast("decimal(38,4)").alias("revenue")))
    return per_sku.filter(F.col("n_orders") >= min_orders)


def unique_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw order lines with exact repeated rows removed (all nine columns,
    nulls compared equal)."""
    return _lines(spark, base_dir).distinct()


def largest_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` orders with the largest stated total, ties broken by smaller id."""
    h = _headers(spark, base_dir).filter(F.col("total").isNotNull())
    top = ranking.top_k(h, k, [F.col("total").desc(), F.col("order_id").asc()])
    return top.select("rank_pos", "order_id", "account_id", "total", "order_ts")


def buyers_2024_vs_2025(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts buying in 2024 (A) and 2025 (B), compared as sets and as bags of
    orders.  The range of years is pushed to the reader."""
    h = (_headers(spark, base_dir)
         .filter((F.col("order_ts") >= F.lit("2024-01-01").cast("timestamp_ntz"))
                 & (F.col("order_ts") < F.lit("2026-01-01").cast("timestamp_ntz")))
         .select("account_id", F.year("order_ts").alias("y")))
    a = h.filter(F.col("y") == 2024)
    b = h.filter(F.col("y") == 2025)
    return sets.bag_compare(a, b, "account_id")


def order_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar month and weekday, normalised priority, size band and loading delay
    of every order."""
    h = _headers(spark, base_dir)
    total = F.col("total")
    delay = hours_between("order_ts", "ingested_at")
    return h.select(
        "order_id",
        F.trunc(F.to_date("order_ts"), "month").alias("order_month"),
        F.dayofweek("order_ts").alias("order_dow"),
        normalized_label("priority").alias("priority_norm"),
        F.when(total < 50, "small").when(total < 500, "medium")
         .when(total >= 500, "large").alias("total_band"),
        delay.alias("delay_hours"),
        (delay > 24).alias("is_late"))


def late_ingestion_report(spark: SparkSession, base_dir: str,
                          late_hours: float = 24.0) -> DataFrame:
    """Per ingestion day and stored status: orders loaded, orders loaded more than
    ``late_hours`` after they were placed, and the late share of the day's loads."""
    h = _headers(spark, base_dir)
    late = hours_between("order_ts", "ingested_at") > F.lit(late_hours)
    counts = (h.groupBy(F.to_date("ingested_at").alias("ingest_day"), "status")
              .agg(F.count(F.lit(1)).alias("n_loaded"), F.count_if(late).alias("n_late")))
    return counts.withColumn("late_share",
                             F.col("n_late").cast("double") / F.col("n_loaded").cast("double"))


def account_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with cleaned names and segments, their nation's name, and how many
    accounts share the same name (compared case-insensitively).

    ``name`` has outer white space removed and inner runs collapsed to one space;
    ``nation_name`` is null when the nation code is null or unknown.  Name counts come
    from an aggregation joined back on the name, so a very common name is counted by
    many tasks and its join is split by adaptive execution rather than windowed in
    one task.
    """
    accounts = read_table(spark, base_dir, "accounts")
    nation = read_table(spark, base_dir, "nation").select(
        F.col("n_nationkey").alias("nation_key"), F.col("n_name").alias("nation_name"))
    clean = accounts.select(
        "account_id", collapsed("name").alias("name"),
        F.lower(collapsed("name")).alias("name_key"),
        normalized_label("segment").alias("segment"), "nation_key", "balance")
    same = (clean.filter(F.col("name_key").isNotNull()).groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("n_same_name")))
    return (clean.join(nation, "nation_key", "left")
            .join(same, "name_key", "left")
            .select("account_id", "name", "name_key", "segment", "nation_key", "nation_name",
                    "balance",
                    F.coalesce(F.col("n_same_name"), F.lit(0)).cast("long").alias("n_same_name")))


def dormant_accounts(spark: SparkSession, base_dir: str, idle_days: int = 90) -> DataFrame:
    """Accounts whose latest order is more than ``idle_days`` days before the latest
    order time in the data, with their normalised segment (null for owners missing
    from accounts), latest order time and days dormant.

    The data's latest order time is one scalar from a global aggregate, used as a
    literal, so no row is paired with a one-row table.
    """
    headers = _headers(spark, base_dir)
    latest = headers.agg(F.max("order_ts")).first()[0]
    # Passed as text so no time zone touches the zone-less value.
    text = None if latest is None else latest.strftime("%Y-%m-%d %H:%M:%S.%f")
    latest_col = F.lit(text).cast("timestamp_ntz")
    last = (headers.filter(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.max("order_ts").alias("last_order_ts")))
    idle = F.timestamp_diff("MICROSECOND", F.col("last_order_ts"), latest_col)
    segments = read_table(spark, base_dir, "accounts").select(
        "account_id", normalized_label("segment").alias("segment"))
    return (last.filter(idle > idle_days * MICROS_PER_DAY)
            .join(segments, "account_id", "left")
            .select("account_id", "segment", "last_order_ts",
                    days_between("last_order_ts", latest_col).alias("days_dormant")))
