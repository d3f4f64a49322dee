"""Jobs about what users do: how many are active, and visits that ended in errors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.timelines import latest
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

# Each day's sketch takes 16 KB at most; its counts are off by 0.8 % (one standard deviation).
SKETCH_BITS = 14


def write_daily_users(events: DataFrame, path: str) -> DataFrame:
    """Write one row per day with events to ``path``: ``day`` and ``users``, a sketch of the
    different users, of bounded size however many there are."""
    used = events.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    (used.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
     .write.parquet(path))
    return events.sparkSession.read.parquet(path)


def users_between(daily: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many different users were active from ``first`` to ``last``, both included."""
    span = daily.filter(F.col("day").between(first, last))
    return span.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0


def active_users(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day, about how many users were active in the 1, 7 and 30 days that end with it.

    Events are read once, into daily sketches; these are then added up for every span.
    """
    path = f"{out_dir or new_output_dir(spark, 'daily-users')}/days"
    daily = write_daily_users(read_table(spark, base_dir, "events"), path)
    days = daily.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    # Every sketch counts for its own day and the 29 after it.
    later = daily.select("users", F.posexplode(F.sequence("day", F.date_add("day", 29))).alias("age", "day"))
    spans = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
    merged = later.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(c) for c, n in spans.items()])
    return days.join(merged, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in spans])


def failed_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits with errors and without a purchase.

    A visit starts whenever the user views something, and lasts until the next view.
    """
    events = read_table(spark, base_dir, "events").filter(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isin("view", "error", "purchase"))
    did = lambda kind: F.bool_or(F.col("event_type") == kind).alias(kind)
    moments = events.groupBy("user_id", F.col("ts").alias("at")).agg(did("view"), did("error"), did("purchase"))
    moments = moments.withColumn("view_at", F.when(F.col("view"), F.col("at")))
    visits = latest(moments, "user_id", "at", "view_at", out="started_at").filter("started_at is not null")
    failed_at = F.when(F.col("error") & (F.col("at") > F.col("started_at")), F.col("at"))
    return (visits.groupBy("user_id", "started_at")
            .agg(F.count(failed_at).alias("n_errors"), F.min(failed_at).alias("first_error_at"),
                 F.max(failed_at).alias("last_error_at"), F.bool_or("purchase").alias("bought"))
            .filter("n_errors > 0 and not bought").drop("bought"))
