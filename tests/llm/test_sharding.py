"""Shards are near equal in bytes, most slots stay put, and places have no gaps."""

import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.llm import sharding
from quarry.llm.tables import materialize


def _sizes(spark, sizes):
    return spark.createDataFrame([(k, b, 1) for k, b in enumerate(sizes)], "slot int, bytes long, rows long")


def _loads(shard_map, sizes):
    loads = Counter()
    for slot, shard in shard_map.items():
        loads[shard] += sizes[slot]
    return loads


def _as_dict(df):
    return {r.slot: r.shard for r in df.collect()}


def test_maps_are_even_and_change_little(spark):
    sizes = [(k * 7919) % 1000 + (50_000 if k == 3 else 0) for k in range(1500)]
    table, folder = _sizes(spark, sizes), tempfile.mkdtemp(prefix="quarry-map-") + "/maps"
    eight = _as_dict(sharding.save_map(sharding.rebalanced(table, 8), folder, 1))
    assert len(eight) == 1500 and set(eight.values()) == set(range(8))
    loads = _loads(eight, sizes).values()
    assert max(loads) - min(loads) <= 10
    for shards, moved_at_most in ((9, 1.1 / 9), (5, 3.3 / 8)):  # growing, then shrinking
        after = _as_dict(sharding.rebalanced(table, shards, sharding.read_map(spark, folder)))
        loads = _loads(after, sizes).values()
        assert len(after) == 1500 and len(loads) == shards and max(loads) - min(loads) <= 1000
        moved = sum(sizes[s] for s in after if after[s] != eight[s])
        assert moved <= moved_at_most * sum(sizes)
    # the second version stands beside the first
    sharding.save_map(sharding.rebalanced(table, 9, sharding.read_map(spark, folder)), folder, 2)
    assert {r.version for r in sharding.read_map(spark, folder).collect()} == {2}
    assert _as_dict(sharding.read_map(spark, folder, 1)) == eight


def test_a_map_in_balance_stays_as_it_is(spark):
    table = _sizes(spark, [100] * 64)
    first = materialize(sharding.rebalanced(table, 4))
    assert _as_dict(sharding.rebalanced(table, 4, first)) == _as_dict(first)


def test_places_have_no_gaps(spark):
    # one id holds a third of the rows, some ids are null, and extra columns have inner names
    rows = [(None if k % 50 == 0 else 7 if k % 3 == 0 else k, k % 90 + 1, "x") for k in range(3000)]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, size long, slot string")
                       .withColumn("virtual_slot", sharding.virtual_slot(F.col("doc_id"), slots=64)))
    sizes = materialize(sharding.slot_sizes(docs, slots=64))
    shard_map = sharding.rebalanced(sizes, 4)
    places, slot_of = defaultdict(list), {}
    for r in sharding.numbered(docs, shard_map, sizes, task_rows=100).collect():
        places[r.shard].append(r.place)
        assert slot_of.setdefault(r.doc_id, r.virtual_slot) == r.virtual_slot
    assert sum(map(len, places.values())) == 3000
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    none = docs.limit(0)
    assert sharding.numbered(none, shard_map, sharding.slot_sizes(none, slots=64)).count() == 0
    assert sharding.rebalanced(sharding.slot_sizes(none, slots=64), 4).count() == 64
