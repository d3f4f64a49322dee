"""Search results equal a brute-force ranking with integers."""

import random

from pyspark.sql import functions as F

from quarry.llm import nearest


def test_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(k, [rng.gauss(0, 1 + k % 3) for _ in range(8)]) for k in range(700)]
    rows += [(1000 + k, rows[50][1]) for k in range(30)]  # ties
    rows += [(2000, None), (2050, [1.0, None]), (2100, [float("nan")] * 8), (2150, [float("inf")] * 8),
             (2200, [5.0]), (2250, []), (None, [1.0] * 8), (50, rows[50][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", nearest.whole_components(F.col("embedding"), 256).alias("vector"))
    known = [(r.vec_id, r.vector) for r in vectors.collect() if r.vector is not None and r.vec_id is not None]
    assert len(known) == len(rows) - 5
    for queries in (vectors.filter("vec_id % 50 = 0"), vectors.limit(0)):
        found = {}
        for r in nearest.top_k(vectors, queries, 5, part_rows=40, block_rows=7).orderBy("rank").collect():
            found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        asked = {r.vec_id: r.vector for r in queries.collect() if r.vector is not None}
        assert set(found) == set(asked)
        for query, v in asked.items():
            scores = sorted((-sum(a * b for a, b in zip(v, w)), k) for k, w in known if k != query)
            assert found[query] == scores[:5]


def test_large_components_stay_exact(spark):
    rows = [(k, [2 ** 30 + k, k]) for k in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    best = nearest.top_k(vectors, vectors.filter("vec_id = 3"), 1).first()
    assert (best.vec_id, best.score) == (39, (2 ** 30 + 3) * (2 ** 30 + 39) + 3 * 39)


def test_id_with_different_vectors_is_answered_for_each(spark):
    rows = [(1, [1, 0]), (1, [0, 1]), (1, [0, 1]), (2, [5, 1]), (3, [4, 9]), (4, [2, 3])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    best = nearest.top_k(vectors, vectors.filter("vec_id = 1"), 2).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in best) == [(1, 2, 5), (1, 3, 9), (2, 3, 4), (2, 4, 3)]
