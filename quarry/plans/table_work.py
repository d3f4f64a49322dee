"""Jobs that bind parameters, move tables between file formats, and apply bulk
changes.  Writers put their output in new folders under the shared checkpoint
folder and return what they read back, so a lost executor only re-reads files."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.changes import plan_cascading_delete, plan_upsert
from quarry.session import new_output_dir
from quarry.sources import formats, schemas
from quarry.sources.tables import read_table

SEGMENT_QUERY = """
SELECT *
FROM {accounts}
WHERE lower(trim(BOTH ' \t\n\r\f\u000B' FROM segment)) = lower(trim(BOTH ' \t\n\r\f\u000B' FROM :seg))
  AND balance >= :min_balance
"""


def accounts_by_segment(spark: SparkSession, base_dir: str, seg: str = "Wholesale ",
                        min_balance: Decimal = Decimal("1000.00")) -> DataFrame:
    """Accounts of segment ``seg`` with balance at least ``min_balance``.

    Both values are bound as named parameters, so they are only ever values: a
    segment text containing quotes or SQL matches no row and cannot alter the query.
    """
    accounts = read_table(spark, base_dir, "accounts")
    return spark.sql(SEGMENT_QUERY, args={"seg": seg, "min_balance": min_balance},
                     accounts=accounts)


def export_round_trip(spark: SparkSession, base_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write order headers as Parquet, CSV (with header) and JSON lines, each in a new
    folder partitioned by order month (yyyy-MM), read each back with the declared
    schema and return the rows read with their format.  Fails when a format reads
    back a different number of rows."""
    root = out_dir or new_output_dir(spark, "export")
    source = read_table(spark, base_dir, "order_headers")
    staged = source.withColumn("order_month", F.date_format("order_ts", "yyyy-MM"))
    expected = source.count()
    parts = []
    for fmt in formats.FORMATS:
        path = f"{root}/{fmt}"
        formats.write_partitioned(staged, path, fmt, ["order_month"])
        back = formats.read_declared(spark, path, fmt, schemas.ORDER_HEADERS)
        got = back.count()
        if got != expected:
            raise RuntimeError(f"{fmt} read back {got} rows, expected {expected}")
        parts.append(back.select(F.lit(fmt).alias("format"), *schemas.ORDER_HEADERS.fieldNames()))
    return reduce(DataFrame.unionByName, parts)


ACCOUNT_VALUES = ["name", "nation_key", "balance", "segment"]


def apply_account_changes(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Apply the account change batch to the account snapshot.

    Writes the new snapshot, the quarantined change rows (reason null_key or
    repeated_key) and a one-row report of updated, inserted and rejected counts to
    new folders, leaving the old snapshot intact; returns the new snapshot as read
    back from its folder.
    """
    root = out_dir or new_output_dir(spark, "upsert")
    plan = plan_upsert(read_table(spark, base_dir, "accounts"),
                       read_table(spark, base_dir, "account_updates"),
                       "account_id", ACCOUNT_VALUES, "changed_at")
    plan.snapshot.write.mode("errorifexists").parquet(f"{root}/snapshot")
    plan.rejected.write.mode("errorifexists").parquet(f"{root}/rejected")
    plan.report.write.mode("errorifexists").json(f"{root}/report")
    return spark.read.parquet(f"{root}/snapshot")


def delete_cancelled_orders(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Delete the orders named in the cancellation requests, with their lines.

    Writes the remaining lines, the remaining headers, the requests that match no
    order (null order id or unknown order), and a one-row report of deleted header
    and line counts to new folders;
    returns the remaining headers as read back.
    """
    root = out_dir or new_output_dir(spark, "delete")
    plan = plan_cascading_delete(read_table(spark, base_dir, "order_headers"),
                                 {"lines": read_table(spark, base_dir, "order_lines")},
                                 read_table(spark, base_dir, "order_cancels"),
                                 "order_id", parent_name="headers")
    plan.kept["lines"].write.mode("errorifexists").parquet(f"{root}/order_lines")
    plan.kept["headers"].write.mode("errorifexists").parquet(f"{root}/order_headers")
    plan.unmatched.write.mode("errorifexists").parquet(f"{root}/unmatched_requests")
    plan.deleted_counts.write.mode("errorifexists").json(f"{root}/report")
    return spark.read.parquet(f"{root}/order_headers")
