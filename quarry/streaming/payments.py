"""Keep each order's payments and refunds up to date from the stream of webhooks.

Two pieces of keyed state carry the work, both kept by Spark and stored with the stream's
checkpoint: the ids of the payments and refunds already counted, so that a re-delivery never
counts twice, however late it comes; and the running sums of each order.  Neither forgets
anything, so the result depends only on which deliveries were read, not on their order, on the
size of the batches or on restarts.

Batch n writes the orders that it changed to ``<out_dir>/batch=<n>``, and a retried batch
overwrites its own folder.  An order's latest row is its state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.analytics import typed_webhook_fields
from quarry.session import new_output_dir
from quarry.sources.tables import read_table, table_path
from quarry.streaming.webhooks import PAYLOADS

STATE = ["n_payments", "paid", "n_refunds", "refunded", "last_at"]
# State on disk instead of in the executors' memory; each batch stores only what it changed.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings for a while; a stream keeps those it is started with."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def start_payment_stream(spark: SparkSession, deliveries: str, out_dir: str, *, files_per_batch: int = 1000,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet files of ``deliveries``; returns the running query.

    With ``available_now`` it reads the files present, in batches, and stops.
    """
    out_dir = out_dir.rstrip("/")
    raw = (spark.readStream.schema(PAYLOADS).option("maxFilesPerTrigger", files_per_batch)
           .parquet(deliveries))
    used = (typed_webhook_fields(raw, keep=["order_id", "received_at"])
            .filter(F.col("event").isin("payment", "refund") & F.col("amount").isNotNull())
            .select("payload_id", "order_id", "received_at", "event", "amount").dropDuplicates(["payload_id"]))

    def of(event: str, name: str, total: str) -> list:
        own = F.col("event") == event
        amount = F.when(own, F.col("amount")).otherwise(0)
        return [F.count_if(own).alias(name), F.sum(amount).cast("decimal(38,2)").alias(total)]

    state = used.groupBy("order_id").agg(*of("payment", "n_payments", "paid"), *of("refund", "n_refunds", "refunded"),
                                         F.max("received_at").alias("last_at"))

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (state.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    with settings(spark, DISK_STATE):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def payment_status(states: DataFrame, headers: DataFrame) -> DataFrame:
    """Every order's latest state with its open balance: the stated total, less what was
    paid, plus what was refunded."""
    latest = states.groupBy("order_id").agg(F.max_by(F.struct(*STATE), "batch").alias("state")).select("order_id", "state.*")
    owed = headers.select("order_id", "total")
    balance = (F.col("total") - F.col("paid") + F.col("refunded")).cast("decimal(38,2)")
    return latest.join(owed, "order_id", "left").select(
        "order_id", "n_payments", "paid", "n_refunds", "refunded", balance.alias("open_balance"), "last_at")


def read_payment_status(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read all webhooks of ``base_dir`` as a stream and return every order's payment status.

    Called again with the same ``out_dir``, it reads only what has arrived since.
    """
    out_dir = out_dir or new_output_dir(spark, "payments")
    # A stream takes a table that is a single file only by a pattern.
    start_payment_stream(spark, table_path(base_dir, "payload[s]"), out_dir).awaitTermination()
    types = "order_id long, n_payments long, paid decimal(38,2), n_refunds long, refunded decimal(38,2), last_at timestamp_ntz"
    states = spark.read.schema(f"{types}, batch long").parquet(out_dir)
    return payment_status(states, read_table(spark, base_dir, "order_headers"))
