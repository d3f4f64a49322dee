"""Partitioned Parquet, CSV and JSON folders read back exactly with a declared schema."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.sources import formats, schemas

# Order rows made up for the test, with the awkward text a round trip must survive.
ROWS = [
    (1, 10, "open", " urgent ", Decimal("12.34"), dt.datetime(2024, 1, 31, 23, 59, 59, 999999),
     dt.datetime(2024, 2, 1, 0, 0, 0, 1)),
    (2, None, "", "", None, dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1)),
    (3, 30, None, None, Decimal("-0.01"), dt.datetime(2023, 12, 1, 8), dt.datetime(2023, 12, 9)),
    (4, 40, 'has "quotes", commas', "line\nbreak", Decimal("9999999999.99"),
     dt.datetime(2025, 6, 1, 12, 30, 0, 123456), dt.datetime(2025, 6, 1, 12, 30)),
    (5, 50, "  both  ", "\ttab", Decimal("0.00"), dt.datetime(2025, 6, 2), dt.datetime(2025, 6, 3)),
]


def test_round_trip_is_exact(spark):
    df = spark.createDataFrame(ROWS, schemas.ORDER_HEADERS)
    staged = df.withColumn("order_month", F.date_format("order_ts", "yyyy-MM"))
    root = tempfile.mkdtemp(prefix="quarry-formats-")
    for fmt in formats.FORMATS:
        path = f"{root}/{fmt}"
        formats.write_partitioned(staged, path, fmt, ["order_month"])
        back = formats.read_declared(spark, path, fmt, schemas.ORDER_HEADERS)
        assert back.schema == schemas.ORDER_HEADERS, fmt
        assert sorted(back.collect()) == sorted(df.collect()), fmt


def test_values_that_start_with_nul(spark, tmp_path):
    from quarry.sources import formats

    values = ["\0", "\0\0a", "", None, "a\0"]  # made up for the test
    df = spark.createDataFrame(list(enumerate(values)), "id int, v string").selectExpr("id", "v", "id % 2 as part")
    for fmt in formats.FORMATS:
        formats.write_partitioned(df, f"{tmp_path}/{fmt}", fmt, ["part"])
        back = formats.read_declared(spark, f"{tmp_path}/{fmt}", fmt, df.select("id", "v").schema)
        assert {r.id: r.v for r in back.collect()} == dict(enumerate(values))
