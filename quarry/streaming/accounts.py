"""Keep each account's order totals up to date from the streams of orders and cancellations.

An order adds to its account's totals when it arrives.  A cancellation takes it away again as
soon as both have arrived, in whichever order: a join of the two streams, whose state Spark keeps
with the stream's checkpoint, finds each such pair once.  Batch n writes

- ``<out_dir>/changes/batch=<n>``: the orders that it added or took away;
- ``<out_dir>/totals/batch=<n>``: the new totals of the accounts concerned, worked out from their
  last totals and the changes.  Every ``FULL_EVERY`` batches all accounts are written, so no
  batch reads further back than that.

Only where an account's latest order was taken away are its earlier changes read again, to find
the one that is now the latest.  A retried batch overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import new_output_dir
from quarry.sources import schemas
from quarry.sources.tables import table_path
from quarry.streaming.payments import DISK_STATE, settings

FULL_EVERY = 20
CHANGES = "account_id long, total decimal(12,2), order_ts timestamp_ntz, cancelled boolean, batch long"
TOTALS = ("account_id long, n_orders long, total decimal(38,2), last_order_ts timestamp_ntz, n_cancelled long, "
          "batch long")


def totals_after(spark: SparkSession, out_dir: str, batch: int) -> DataFrame:
    """Every account's totals as they stood after ``batch``."""
    written = spark.read.schema(TOTALS).parquet(f"{out_dir}/totals").filter(
        F.col("batch").between(batch // FULL_EVERY * FULL_EVERY, batch))
    values = ["n_orders", "total", "last_order_ts", "n_cancelled"]
    return (written.groupBy("account_id").agg(F.max_by(F.struct(*values), "batch").alias("state"))
            .select("account_id", "state.*"))


def _update_totals(spark: SparkSession, out_dir: str, batch: int) -> None:
    changes = spark.read.schema(CHANGES).parquet(f"{out_dir}/changes").filter(F.col("batch") <= batch)
    gone = F.col("cancelled")
    sign = F.when(gone, -1).otherwise(1)
    money = F.coalesce("total", F.lit(0)).cast("decimal(38,2)")
    new = changes.filter(F.col("batch") == batch).select(
        "account_id", sign.cast("long").alias("n_orders"), F.when(gone, -money).otherwise(money).alias("total"),
        F.when(~gone, F.col("order_ts")).alias("last_order_ts"), gone.cast("long").alias("n_cancelled"),
        F.when(gone, F.col("order_ts")).alias("gone_ts"), F.lit(True).alias("changed"))
    if batch:
        new = new.unionByName(totals_after(spark, out_dir, batch - 1).withColumn("changed", F.lit(False)),
                              allowMissingColumns=True)
    sums = new.groupBy("account_id").agg(
        F.sum("n_orders").alias("n_orders"), F.sum("total").cast("decimal(38,2)").alias("total"),
        F.max("last_order_ts").alias("last_order_ts"), F.sum("n_cancelled").alias("n_cancelled"),
        F.max("gone_ts").alias("gone_ts"), F.bool_or("changed").alias("changed"))
    if batch % FULL_EVERY:
        sums = sums.filter("changed")
    sums = sums.withColumn("lost", F.coalesce(F.col("gone_ts") >= F.col("last_order_ts"), F.lit(False)))
    # Orders and cancellations of one time cancel out; the latest time with any left counts.
    lost = sums.filter("lost").select(F.col("account_id").alias("of"))
    found = (changes.join(lost, F.col("account_id").eqNullSafe(F.col("of")), "left_semi")
             .groupBy("account_id", "order_ts").agg(F.sum(sign).alias("left")).filter("left > 0")
             .groupBy(F.col("account_id").alias("of")).agg(F.max("order_ts").alias("found_ts")))
    last = F.when(F.col("lost"), F.col("found_ts")).otherwise(F.col("last_order_ts"))
    (sums.join(found, F.col("account_id").eqNullSafe(F.col("of")), "left")
     .select("account_id", "n_orders", "total", last.alias("last_order_ts"), "n_cancelled")
     .write.mode("overwrite").parquet(f"{out_dir}/totals/batch={batch}"))


def start_account_totals_stream(spark: SparkSession, orders: str, cancels: str, out_dir: str, *,
                                files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet files of ``orders`` and ``cancels``; returns the running
    query.  With ``available_now`` it reads the files present, in batches, and stops."""
    out_dir = out_dir.rstrip("/")
    source = lambda schema, path: (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                                   .parquet(path))
    placed = source(schemas.ORDER_HEADERS, orders).select("order_id", "account_id", "total", "order_ts")
    requests = source("order_id long", cancels).filter("order_id is not null").dropDuplicates(["order_id"])
    cancelled = placed.join(requests, "order_id").withColumn("cancelled", F.lit(True))
    changes = placed.withColumn("cancelled", F.lit(False)).unionByName(cancelled).drop("order_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
        _update_totals(batch.sparkSession, out_dir, batch_id)

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/_checkpoint")
    with settings(spark, DISK_STATE):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_account_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read all orders and cancellations of ``base_dir`` as streams and return every account's
    totals.  Called again with the same ``out_dir``, it reads only what has arrived since."""
    out_dir = (out_dir or new_output_dir(spark, "account-totals")).rstrip("/")
    # A stream takes a table that is a single file only by a pattern.
    start_account_totals_stream(spark, table_path(base_dir, "order_header[s]"), table_path(base_dir, "order_cancel[s]"),
                                out_dir).awaitTermination()
    latest = spark.read.schema(TOTALS).parquet(f"{out_dir}/totals").agg(F.max("batch")).first()[0]
    return totals_after(spark, out_dir, latest or 0)
