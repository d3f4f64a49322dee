"""Declared schemas of the order-management tables.

Files written as CSV or JSON are read back with these schemas, never by inference.
"""

from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

ORDER_HEADERS = StructType([
    StructField("order_id", LongType()),
    StructField("account_id", LongType()),
    StructField("status", StringType()),
    StructField("priority", StringType()),
    StructField("total", DecimalType(12, 2)),
    StructField("order_ts", TimestampNTZType()),
    StructField("ingested_at", TimestampNTZType()),
])

ORDER_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("order_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("sku", StringType()),
    StructField("qty", IntegerType()),
    StructField("unit_price", DecimalType(12, 2)),
    StructField("discount", DecimalType(4, 2)),
    StructField("line_status", StringType()),
    StructField("shipped_at", TimestampNTZType()),
])

ACCOUNTS = StructType([
    StructField("account_id", LongType()),
    StructField("name", StringType()),
    StructField("nation_key", IntegerType()),
    StructField("balance", DecimalType(12, 2)),
    StructField("segment", StringType()),
    StructField("created_at", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
])

ACCOUNT_UPDATES = StructType([
    StructField("change_id", LongType()),
    StructField("account_id", LongType()),
    StructField("name", StringType()),
    StructField("nation_key", IntegerType()),
    StructField("balance", DecimalType(12, 2)),
    StructField("segment", StringType()),
    StructField("changed_at", TimestampNTZType()),
])
