"""Revenue over the shared star schema (lineitem, orders, customer, nation, region)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quarry.sources.tables import read_table


def revenue_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net line revenue and order count per customer region and order year.

    Lines are first summed per order, which shrinks the largest table to one row per
    order before any join and keys the sum by the join key, so only ``orders`` is
    shuffled to meet it.  Customers are resolved to their region through the two
    small code tables (broadcast by Spark's size check).  Revenue is the exact
    decimal sum of price * (1 - discount), each rounded half up to cents first,
    converted to double at the end.
    """
    lineitem = read_table(spark, base_dir, "lineitem")
    orders = read_table(spark, base_dir, "orders")
    customer = read_table(spark, base_dir, "customer")
    nation = read_table(spark, base_dir, "nation")
    region = read_table(spark, base_dir, "region")

    price = F.col("l_extendedprice").cast(DecimalType(12, 2))
    discount = F.col("l_discount").cast(DecimalType(4, 2))
    per_order = (lineitem.filter(F.col("l_orderkey").isNotNull())
                 .groupBy("l_orderkey")
                 .agg(F.sum(price * (F.lit(1) - discount)).alias("order_revenue")))

    customer_region = (customer
                       .join(nation, customer.c_nationkey == nation.n_nationkey)
                       .join(region, nation.n_regionkey == region.r_regionkey)
                       .select("c_custkey", F.col("r_name").alias("region")))

    order_facts = (per_order
                   .join(orders, per_order.l_orderkey == orders.o_orderkey)
                   .join(customer_region, orders.o_custkey == customer_region.c_custkey)
                   .select("region",
                           F.year("o_orderdate").cast("int").alias("order_year"),
                           "order_revenue"))
    return (order_facts.groupBy("region", "order_year")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("order_revenue").cast("double").alias("revenue")))
