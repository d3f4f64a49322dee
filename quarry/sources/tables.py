"""Reading the Parquet tables a job works on.

Every table lives at ``<base_dir>/<name>.parquet``.  Readers return lazy DataFrames;
Catalyst prunes the columns a job does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
