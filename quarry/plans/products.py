"""Jobs about products: expected weekly sales, and which products others lead to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph_rank import rank_nodes
from quarry.operators.joins import pair_up
from quarry.operators.timelines import neighbours
from quarry.plans.sales import latest_lines
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table


def demand_forecast(spark: SparkSession, base_dir: str, weeks: int = 13, half_life: float = 26) -> DataFrame:
    """Units of each product expected in the current week, and in each of the ``weeks`` before it
    as they would have been forecast then, beside the units sold.

    The forecast is the mean of all earlier weeks, in which a week counts half as much as one
    ``half_life`` weeks later.  All forecasts of a product come from one pass over its weeks.
    """
    orders = read_table(spark, base_dir, "order_headers").select("order_id", F.trunc("order_ts", "week").alias("week"))
    first, current = orders.agg(F.min("week"), F.max("week")).first()
    current = current or dt.date(1970, 1, 5)  # without orders there are no rows
    sold = (latest_lines(spark, base_dir, "sku", "qty").filter("sku is not null").join(orders, "order_id")
            .groupBy("sku", "week").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("sold")))

    def forecast(back: int):
        week = current - dt.timedelta(weeks=back)
        age = F.date_diff(F.lit(week), "week") / 7
        known = (week - first).days // 7 if first else 0
        weight = sum(0.5 ** (k / half_life) for k in range(1, known + 1)) or 1.0
        past = F.sum(F.when(age > 0, F.col("sold") * F.pow(F.lit(0.5), age / half_life)))
        units = F.coalesce(F.sum(F.when(age == 0, F.col("sold"))), F.lit(0)) if back else F.lit(None)
        return F.struct(F.lit(week).alias("week"), units.cast("long").alias("units"),
                        (F.coalesce(past, F.lit(0.0)) / weight).alias("forecast"))

    return sold.groupBy("sku").agg(F.array(*map(forecast, range(weeks + 1))).alias("weeks")).select("sku", F.inline("weeks"))


def product_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products by how strongly buying leads to them, from one order of an account to its next.

    ``n_before`` counts the other products that were bought in the order before.
    """
    checkpoint_root(spark)
    bought = read_table(spark, base_dir, "order_lines").filter("sku is not null").select("order_id", "sku").distinct()
    placed = read_table(spark, base_dir, "order_headers").filter("account_id is not null").select(
        "account_id", "order_id", F.struct("order_ts", "order_id").alias("at"))
    used = bought.join(placed, "order_id").checkpoint(eager=True)
    orders = used.select("account_id", "order_id", "at").distinct()
    steps = (neighbours(orders, "account_id", "at", "order_id", before="before", after="after").filter("before is not null")
             .select("order_id", "before"))
    source = used.select(F.col("order_id").alias("before"), F.col("sku").alias("source"))
    target = used.join(steps, "order_id").select("before", F.col("sku").alias("target"))
    edges = (pair_up(source, target, "before").filter("source != target").groupBy("source", "target")
             .agg(F.count(F.lit(1)).alias("weight")).checkpoint(eager=True))
    before = edges.groupBy(F.col("target").alias("sku")).agg(F.count(F.lit(1)).alias("n_before"))
    scores = rank_nodes(used.select("sku").distinct(), edges, "sku")
    return scores.join(before, "sku", "left").select("sku", F.coalesce("n_before", F.lit(0)).alias("n_before"), "score")
