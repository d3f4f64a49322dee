"""Apply account change batches to the account snapshot as they arrive.

Each file that lands in the folder is one change batch, applied with the same upsert as
the batch job: valid changes replace or insert accounts, null and repeated keys go to
quarantine.  So do changes from before an account's stored details, which a late file may
hold; of changes made at the same time, the one in the later file counts.  Files are taken one
at a time, so it doesn't matter how many wait.  Every file gives a complete new snapshot version,
``<out_root>/snapshots/v<n>``, read by the next one.  Version n+1 depends only on version n
and file n, and a retried file overwrites its own version with the same rows.  The stream
remembers the files it has applied in ``<out_root>/_checkpoint``, so a restart goes on from
the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.changes import plan_upsert
from quarry.sources import schemas

ACCOUNT_VALUES = ["name", "nation_key", "balance", "segment"]


def snapshot_version_path(out_root: str, version: int) -> str:
    return f"{out_root.rstrip('/')}/snapshots/v{version:08d}"


def start_account_change_stream(spark: SparkSession, snapshot_path: str, changes_dir: str,
                                out_root: str, *, checkpoint_location: str | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream; returns the running query.

    ``snapshot_path`` is the starting snapshot (never modified).  File n (from 0) reads
    version n (version 0 is the starting snapshot) and writes version n + 1,
    ``<out_root>/rejected/batch=<n>`` and ``<out_root>/reports/batch=<n>``.
    Files are taken in order of modification time, oldest first.  With
    ``available_now`` the query processes the files present and stops.
    """
    changes = (spark.readStream.schema(schemas.ACCOUNT_UPDATES)
               .option("maxFilesPerTrigger", 1)
               .parquet(changes_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        source = snapshot_path if batch_id == 0 else snapshot_version_path(out_root, batch_id)
        plan = plan_upsert(spark.read.parquet(source), batch, "account_id",
                           ACCOUNT_VALUES, "changed_at", keep_newer=True)
        plan.snapshot.write.mode("overwrite").parquet(snapshot_version_path(out_root, batch_id + 1))
        plan.rejected.write.mode("overwrite").parquet(f"{out_root}/rejected/batch={batch_id}")
        plan.report.write.mode("overwrite").json(f"{out_root}/reports/batch={batch_id}")

    location = checkpoint_location or f"{out_root.rstrip('/')}/_checkpoint"
    writer = (changes.writeStream.foreachBatch(apply)
              .option("checkpointLocation", location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
