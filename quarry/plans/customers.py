"""Jobs about how accounts and products develop: dated account details, returning
accounts, the way from view to purchase, order totals against their lines, products
bought together, and groups of similar accounts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quarry.functions.money import exact_net_amount
from quarry.functions.time import MICROS_PER_DAY, micros_between
from quarry.operators.joins import pair_up
from quarry.operators.timelines import neighbours
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

DETAILS = ["name", "nation_key", "balance", "segment"]


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account's details as dated periods without gaps or overlaps.

    Periods come from the snapshot and from all changes, however late they arrived.  Of
    several versions at one time a change outranks the snapshot, and the change with the
    greatest id the others; a version that changes nothing starts no period.
    """
    snapshot = read_table(spark, base_dir, "accounts").select(
        "account_id", F.col("updated_at").alias("valid_from"), F.lit(None).cast("long").alias("change_id"),
        *DETAILS)
    changes = read_table(spark, base_dir, "account_updates").filter("account_id is not null").select(
        "account_id", F.col("changed_at").alias("valid_from"), "change_id", *DETAILS)
    order = F.struct(F.col("change_id").isNotNull(), "change_id")
    versions = (snapshot.unionByName(changes).groupBy("account_id", "valid_from")
                .agg(F.max_by(F.struct(*DETAILS), order).alias("details")))
    checkpoint_root(spark)
    periods = (neighbours(versions.checkpoint(eager=True), "account_id", "valid_from", "details",
                          before="before", after="after")
               .filter(~F.col("details").eqNullSafe(F.col("before"))).drop("before", "after"))
    dated = neighbours(periods, "account_id", "valid_from", "valid_from", before="before", after="valid_to")
    return dated.select("account_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                        "details.*")


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts by the month of their first order: how many order again in each later
    month up to the latest one, and what they spend."""
    monthly = (read_table(spark, base_dir, "order_headers").filter("account_id is not null")
               .groupBy("account_id", F.trunc("order_ts", "month").alias("month"))
               .agg(F.sum("total").cast("decimal(38,2)").alias("spend")))
    first = monthly.groupBy("account_id").agg(F.min("month").alias("cohort_month"))
    latest = monthly.agg(F.max("month")).first()[0]
    active = (monthly.join(first, "account_id").groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("n_active"), F.sum("spend").alias("spend")))
    months = (first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
              .select("*", F.explode(F.sequence("cohort_month", F.lit(latest).cast("date"),
                                                F.expr("interval 1 month"))).alias("month")))
    n_active = F.coalesce("n_active", F.lit(0))
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_no"),
        "cohort_size", n_active.alias("n_active"), (n_active / F.col("cohort_size")).alias("retention"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"))


def daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, users who viewed, then clicked, then purchased, in this order."""
    events = (read_table(spark, base_dir, "events")
              .filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                      & F.col("event_type").isin("view", "click", "purchase"))
              .select(F.to_date("ts").alias("day"), "user_id", "event_type", "ts").distinct())
    own_day = Window.partitionBy("day", "user_id")

    def first(kind: str, after: str | None) -> Column:
        hit = F.col("event_type") == kind
        return F.min(F.when(hit & (F.col("ts") > F.col(after)) if after else hit, F.col("ts"))).over(own_day)

    steps = (events.withColumn("viewed", first("view", None)).withColumn("clicked", first("click", "viewed"))
             .withColumn("purchased", first("purchase", "clicked")))
    users = steps.groupBy("day", "user_id").agg(*[F.first(c).alias(c) for c in ("viewed", "clicked", "purchased")])
    return (users.filter("viewed is not null").groupBy("day")
            .agg(*[F.count(c).alias(f"n_{c}") for c in ("viewed", "clicked", "purchased")]))


def order_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's stated total against the sum of the latest version of its lines."""
    lines = read_table(spark, base_dir, "order_lines")
    net = exact_net_amount("qty", "unit_price", "discount")
    latest = lines.groupBy("order_id", "line_no").agg(F.max_by(net, "line_id").alias("net"))
    sums = latest.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.when(F.count("net") == F.count(F.lit(1)), F.sum("net")).cast("decimal(38,4)").alias("lines_total"))
    n_lines = F.coalesce("lines", F.lit(0))
    outcome = (F.when(F.col("total").isNull(), "no_total").when(n_lines == 0, "no_lines")
               .when(F.col("lines_total").isNull(), "incomplete")
               .when(F.round("lines_total", 2) == F.col("total"), "match").otherwise("mismatch"))
    headers = read_table(spark, base_dir, "order_headers").select("order_id", "total")
    return headers.join(sums, "order_id", "left").select(
        "order_id", "total", n_lines.alias("n_lines"), "lines_total",
        (F.col("total") - F.col("lines_total")).cast(DecimalType(38, 4)).alias("difference"),
        outcome.alias("outcome"))


def product_affinity(spark: SparkSession, base_dir: str, min_orders: int = 10) -> DataFrame:
    """Pairs of products that are together in at least ``min_orders`` orders, and how much
    more often than chance (``lift``).  Products in fewer orders are left out before
    orders are joined with themselves."""
    lines = read_table(spark, base_dir, "order_lines").filter("sku is not null").select("order_id", "sku")
    # Apart from lines without an order id, which count as one order, so that the counts and
    # the pairs read the same rows and share their shuffle.
    bought = lines.filter("order_id is not null").distinct()
    no_order = lines.filter("order_id is null").distinct()
    orders = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    n, most_lines = orders.agg(F.count(F.lit(1)), F.max("n_lines")).first()
    frequent = (bought.union(no_order).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_orders))
    kept = bought.join(frequent, "sku")
    a = kept.select("order_id", F.col("sku").alias("sku_a"), F.col("n").alias("n_a"))
    b = kept.select("order_id", F.col("sku").alias("sku_b"), F.col("n").alias("n_b"))
    pairs = (pair_up(a, b, "order_id", most_rows=most_lines).filter("sku_a < sku_b")
             .groupBy("sku_a", "sku_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_both"))
             .filter(F.col("n_both") >= min_orders))
    lift = F.col("n_both").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("sku_a", "sku_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def customer_groups(spark: SparkSession, base_dir: str, k: int = 5, starts: int = 4) -> DataFrame:
    """Accounts in ``k`` groups by how recently, how often and for how much they order.

    Groups come from k-means over the logarithms of the three measures, each scaled to the same
    spread; of several random ``starts`` the one with the closest groups counts.  Group 1 spends
    the most on average.  Where fewer than ``k`` accounts differ, there are fewer groups.
    """
    orders = read_table(spark, base_dir, "order_headers").filter("account_id is not null")
    now = orders.agg(F.max("order_ts").alias("now"))
    days = F.floor(micros_between("last", "now") / MICROS_PER_DAY).cast("int")
    accounts = (orders.groupBy("account_id")
                .agg(F.max("order_ts").alias("last"), F.count(F.lit(1)).alias("n_orders"),
                     F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("spend"))
                .crossJoin(F.broadcast(now))  # one row
                .select("account_id", days.alias("days_since"), "n_orders", "spend"))
    checkpoint_root(spark)
    accounts = accounts.checkpoint(eager=True)
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in ("days_since", "n_orders", "spend")]
    spread = accounts.agg(*[f(x) for x in logs for f in (F.avg, F.stddev_pop)]).first()
    if spread[0] is None:
        return accounts.withColumn("group_no", F.lit(None).cast("int"))
    scaled = [(x - mean) / (sd or 1.0) for x, mean, sd in zip(logs, spread[::2], spread[1::2])]
    points = accounts.withColumn("measures", array_to_vector(F.array(*scaled)))
    # The solver for blocks fails where fewer than k accounts differ.
    kmeans = KMeans(k=k, featuresCol="measures", predictionCol="cluster", maxIter=100, tol=1e-5, solver="row")
    fits = [kmeans.copy({kmeans.seed: s}).fit(points) for s in range(1, starts + 1)]
    grouped = min(fits, key=lambda m: m.summary.trainingCost).transform(points)
    ranked = (grouped.groupBy("cluster").agg(F.avg(F.col("spend").cast("double")).alias("mean"))
              .orderBy(F.desc("mean"), "cluster").collect())
    number = F.array_position(F.array(*[F.lit(r.cluster) for r in ranked]), F.col("cluster"))
    return grouped.select(*accounts.columns, number.cast("int").alias("group_no"))
