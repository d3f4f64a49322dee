"""Shards of near equal size, through fixed virtual slots.

Every record hashes to one of some thousand slots, for good.  A small table, the map, says
which shard each slot belongs to, and only the map is edited when shards fill up unevenly or
their number changes: a shard that is too full gives up slots, and these go one by one, the
largest first, to the shard that is emptiest.  All other slots, and so most records, stay
where they are.  Every edit is stored as a new version beside the old ones.

Only built-in DataFrame functions are used.  The map has one row per slot, whatever the size of
the data, so it may be sent to every task and be balanced in one of them.

Defined results: records with equal keys share a slot, null keys too, so a shard is never
smaller than its heaviest key; slots without records are dealt out like others; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
TASK_ROWS = 1_000_000


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    """The slot that a record's key belongs to."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame, *, slot: str = "virtual_slot", size: str = "size",
               slots: int = SLOTS) -> DataFrame:
    """``bytes`` and ``rows`` of every ``slot``, empty ones included."""
    used = rows.groupBy(F.col(slot).cast("long").alias("id")).agg(
        F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    none = F.lit(0).cast("long")
    return rows.sparkSession.range(slots).join(used, "id", "left").select(
        F.col("id").cast("int").alias("slot"), F.coalesce("bytes", none).alias("bytes"),
        F.coalesce("rows", none).alias("rows"))


def rebalanced(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The map (``slot``, ``shard``) for ``shards`` shards of near equal ``bytes``.

    Slots stay where the ``current`` map has them as long as their shard's equal share
    lasts; the rest, and those of shards that no longer exist, are dealt out anew.
    """
    placed = (sizes.withColumn("shard", F.lit(None).cast("int")) if current is None
              else sizes.join(current.select("slot", "shard"), "slot", "left"))
    whole = placed.agg(  # one row, with the largest slots first
        F.sort_array(F.collect_list(F.struct("bytes", "slot", "shard")), asc=False).alias("slots"),
        (F.sum("bytes") / shards).alias("share"))
    no_shards = F.expr("cast(array() as array<int>)")

    def deal(slots: Column, loads: Column, choose, weigh) -> Column:
        """Gives the slots to shards in turn; ``choose`` sees the loads so far."""
        def put(state: Column, x: Column) -> Column:
            to = choose(state["loads"], x)
            grown = F.transform(state["loads"], lambda v, k: v + F.when(k == to, weigh(x)).otherwise(0))
            return F.struct(grown.alias("loads"), F.concat(state["shards"], F.array(to)).alias("shards"))
        return F.aggregate(slots, F.struct(loads.alias("loads"), no_shards.alias("shards")), put)

    def if_room(loads: Column, x: Column) -> Column:
        room = (x["shard"] < shards) & (F.get(loads, x["shard"]) + x["bytes"] <= F.col("share"))
        return F.when(room, x["shard"]).otherwise(-1)

    def emptiest(loads: Column, x: Column) -> Column:
        return F.when(x["kept"] >= 0, x["kept"]).otherwise(
            F.array_position(loads, F.array_min(loads)).cast("int") - 1)

    empty = F.array_repeat(F.lit(0).cast("long"), shards)
    kept = whole.withColumn("first", deal(F.col("slots"), empty, if_room, lambda x: x["bytes"]))
    pairs = F.zip_with("slots", "first.shards", lambda x, to: F.struct(
        x["slot"].alias("slot"), x["bytes"].alias("bytes"), to.alias("kept")))
    dealt = kept.withColumn("pairs", pairs).withColumn("last", deal(
        F.col("pairs"), F.col("first.loads"), emptiest, lambda x: F.when(x["kept"] >= 0, 0).otherwise(x["bytes"])))
    return dealt.select(F.inline(F.zip_with("pairs", "last.shards", lambda x, to: F.struct(
        x["slot"].alias("slot"), to.alias("shard")))))


def save_map(shard_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a new version of the map, never replacing one, and return it as read back."""
    shard_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return read_map(shard_map.sparkSession, folder, version)


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """``slot``, ``shard`` and ``version`` of one version of the map, the latest by default."""
    maps = spark.read.schema("slot int, shard int, version int").parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.filter(F.col("version") == version)


def numbered(rows: DataFrame, shard_map: DataFrame, sizes: DataFrame, *, slot: str = "virtual_slot",
             place: str = "place", task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` with their ``shard`` and their ``place`` in it, from 0 without gaps.

    ``rows`` must be stored (read from files or checkpointed), as its order fixes the
    places.  A slot with more than ``task_rows`` rows is numbered in several parts.
    """
    parts = max(1, -(-(sizes.agg(F.max("rows")).first()[0] or 0) // task_rows))
    own = F.monotonically_increasing_id()
    placed = rows.withColumn("_row", own).withColumn("_part", F.pmod("_row", F.lit(parts)))
    sent = F.broadcast(shard_map.select(F.col("slot").alias(slot), "shard"))  # one row per slot
    counts = placed.groupBy(slot, "_part").agg(F.count(F.lit(1)).alias("_n")).join(sent, slot)
    before = Window.partitionBy("shard").orderBy(slot, "_part")
    starts = counts.withColumn("_start", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    inside = F.row_number().over(Window.partitionBy(slot, "_part").orderBy("_row"))
    return (placed.withColumn("_inside", inside).join(starts, [slot, "_part"])
            .withColumn(place, F.col("_start") + F.col("_inside") - 1)
            .drop("_row", "_part", "_start", "_inside"))
