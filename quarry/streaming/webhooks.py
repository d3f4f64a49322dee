"""Turn arriving webhook deliveries into typed rows, once per delivery.

Deliveries land as Parquet files.  A re-delivery repeats the whole row, at any later time.
Each micro-batch is reduced to one row per ``payload_id``, and ids that earlier batches
have written are left out; only the id column of the output is read for that.  A first
delivery is written however late it comes.

Batch n writes ``<out_dir>/batch=<n>``, and a retried batch overwrites its own folder.  The
stream remembers the files it has read in ``<out_dir>/_checkpoint``, so a restart neither
loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from quarry.plans.analytics import typed_webhook_fields

PAYLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("order_id", LongType()),
    StructField("source", StringType()),
    StructField("received_at", TimestampNTZType()),
    StructField("body", StringType()),
])


def start_webhook_stream(spark: SparkSession, deliveries_dir: str, out_dir: str, *,
                         checkpoint_location: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; rows of (payload_id, source, received_at, typed fields) are
    added to ``out_dir`` as Parquet.  With ``available_now`` the query processes the
    files present and stops."""
    out_dir = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["payload_id"])
        if batch_id > 0:
            written = (batch.sparkSession.read.schema("payload_id long, batch int").parquet(out_dir)
                       .filter(F.col("batch") < batch_id).select("payload_id"))
            new = new.join(written, "payload_id", "left_anti")
        (typed_webhook_fields(new, keep=["source", "received_at"])
         .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))

    writer = (spark.readStream.schema(PAYLOADS).parquet(deliveries_dir).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_location or f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
