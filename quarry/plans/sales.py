"""Jobs about sales: the fact table with the owners' details of the time, revenue along the
category tree, and how much was open at once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.money import exact_net_amount
from quarry.operators.rollup import subtree_sums
from quarry.operators.timelines import latest, running_sums
from quarry.plans.customers import account_history
from quarry.session import checkpoint_root, new_output_dir
from quarry.sources.tables import read_table

FACTS = ["line_id", "order_id", "line_no", "account_id", "order_ts", "segment", "nation_key", "sku", "qty",
         "net_amount"]


def latest_lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """``order_id``, ``line_no``, ``line_id`` and ``columns`` of the latest version of every
    order line.  Versions and copies are reduced before they are shuffled."""
    lines = read_table(spark, base_dir, "order_lines")
    return (lines.groupBy("order_id", "line_no").agg(F.max(F.struct("line_id", *columns)).alias("line"))
            .select("order_id", "line_no", "line.*"))


def sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every used order line with the details that its owner had when the order was placed,
    and the first ``reason`` why it can't be loaded, if there is one."""
    history = account_history(spark, base_dir)
    details = F.struct("segment", "nation_key")
    periods = history.select("account_id", F.col("valid_from").alias("at"), details.alias("details"))
    first = history.groupBy("account_id").agg(F.min_by(details, "valid_from").alias("first"))
    orders = read_table(spark, base_dir, "order_headers").select("order_id", "account_id", "order_ts")
    # Each account's order times and periods on one line; a time with many orders is one point.
    times = orders.filter("account_id is not null").select(
        "account_id", F.col("order_ts").alias("at"), F.lit(None).cast(periods.schema["details"].dataType).alias("details"))
    points = periods.union(times).groupBy("account_id", "at").agg(F.max("details").alias("details"))
    then = (latest(points, "account_id", "at", "details", out="then").join(first, "account_id")
            .select("account_id", F.col("at").alias("order_ts"), F.coalesce("then", "first").alias("owner")))
    placed = orders.join(then, ["account_id", "order_ts"], "left").withColumn("known", F.lit(True))
    lines = latest_lines(spark, base_dir, "sku", "qty", "unit_price", "discount")
    reason = (F.when(F.col("known").isNull(), "no_order").when(F.col("owner").isNull(), "no_account")
              .when(F.col("net_amount").isNull(), "no_amount"))
    return (lines.join(placed, "order_id", "left")
            .withColumn("net_amount", exact_net_amount("qty", "unit_price", "discount"))
            .select("*", "owner.*").withColumn("reason", reason).select(*FACTS, "reason"))


def _written_before(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_sales_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the order lines into the fact table ``<out_dir>/facts`` and return it.

    Lines that can't be loaded go to ``<out_dir>/rejected`` with the ``reason``: no_order,
    no_account or no_amount.  A load only adds what isn't there yet, so it can be repeated, after
    a failure too.  A rejected line that can be loaded later is then added to the facts.  Where
    a later load brought a newer version of a line, the returned table has only that one.
    """
    checkpoint_root(spark)
    out_dir = out_dir or new_output_dir(spark, "sales")
    lines = sales_lines(spark, base_dir)
    schema = lines.schema
    facts, rejected = (_written_before(spark, f"{out_dir}/{name}", schema) for name in ("facts", "rejected"))
    known = facts.unionByName(rejected).select("line_id", F.coalesce("reason", F.lit("")).alias("outcome")).distinct()
    new = (lines.withColumn("outcome", F.coalesce("reason", F.lit(""))).join(known, ["line_id", "outcome"], "left_anti")
           .drop("outcome").checkpoint(eager=True))
    first_load = facts.isEmpty()
    new.filter("reason is null").write.mode("append").parquet(f"{out_dir}/facts")
    new.filter("reason is not null").write.mode("append").parquet(f"{out_dir}/rejected")
    facts = spark.read.schema(schema).parquet(f"{out_dir}/facts").select(*FACTS)
    if first_load:
        return facts  # one load has one version of each line
    others = [c for c in FACTS if c not in ("order_id", "line_no")]
    return (facts.groupBy("order_id", "line_no").agg(F.max(F.struct(*others)).alias("line"))
            .select("order_id", "line_no", "line.*").select(*FACTS))


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each category's own products, and with everything below it in the tree."""
    amount = F.coalesce(exact_net_amount("qty", "unit_price", "discount"), F.lit(0))
    lines = read_table(spark, base_dir, "order_lines").filter("sku is not null")
    per_sku = (lines.groupBy("line_id", "sku").agg(F.first(amount).alias("net"))
               .groupBy("sku").agg(F.sum("net").alias("net")))
    filed = (read_table(spark, base_dir, "sku_categories").groupBy("sku")
             .agg(F.max(F.struct("assigned_at", "assignment_id", "category_id"))["category_id"].alias("category_id")))
    own = per_sku.join(filed, "sku").groupBy("category_id").agg(F.sum("net").alias("own"))
    revenue = F.coalesce("own", F.lit(0)).cast("decimal(38,4)").alias("own_revenue")
    nodes = (read_table(spark, base_dir, "categories").join(own, "category_id", "left")
             .select("category_id", "parent_id", revenue))
    sums = subtree_sums(nodes, "category_id", "parent_id", "own_revenue", out="revenue")
    return nodes.join(sums, "category_id").select(
        "category_id", "own_revenue", F.col("revenue").cast("decimal(38,4)").alias("revenue"))


def account_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most orders, and the most money, that each account had open at the same time.

    An order opens when it is placed and closes with its last shipment.  Openings and closings
    are netted per instant and summed up along each account's time.
    """
    lines = latest_lines(spark, base_dir, "shipped_at").groupBy("order_id").agg(
        F.when(F.count("shipped_at") == F.count(F.lit(1)), F.max("shipped_at")).alias("closed"))
    orders = (read_table(spark, base_dir, "order_headers").filter("account_id is not null")
              .join(lines, "order_id", "left").filter("closed is null or closed > order_ts"))
    total = F.coalesce("total", F.lit(0)).cast("decimal(38,2)")

    def change(at: str, sign: int) -> DataFrame:
        return orders.filter(F.col(at).isNotNull()).select(
            "account_id", F.col(at).alias("at"), F.lit(sign).alias("orders"), (total * sign).cast("decimal(38,2)").alias("money"))

    steps = change("order_ts", 1).union(change("closed", -1)).groupBy("account_id", "at").agg(
        F.sum("orders").alias("orders"), F.sum("money").cast("decimal(38,2)").alias("money"))
    level = running_sums(steps, "account_id", "at", {"orders": "n_open", "money": "open_total"}).filter("n_open > 0")
    # The highest level, and of equal ones the earliest: the least of (-level, time).
    peak = lambda c: F.min(F.struct((-F.col(c)).alias("level"), "at"))
    return (level.groupBy("account_id").agg(peak("n_open").alias("o"), peak("open_total").alias("t"))
            .select("account_id", (-F.col("o.level")).alias("peak_orders"), F.col("o.at").alias("peak_orders_at"),
                    (-F.col("t.level")).cast("decimal(38,2)").alias("peak_total"), F.col("t.at").alias("peak_total_at")))
