"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it.  Sorted by that key,
the vectors around a pivot form rings (annuli).  A query visits rings from the nearest
outwards; by the triangle inequality no vector of a ring can be nearer to the query than
the gap between the query's distance to the pivot and the ring's, so a ring whose gap
exceeds the k-th best distance so far is skipped.

The largest inner product becomes the smallest distance once each vector gets one more
component that lifts all of them to the same length.  Distances only decide which rings
are skipped, with a margin for rounding; scores are exact integer sums.

The index is cut into parts by a hash of the id and the queries into blocks; each task
searches one part for one block, and the best k of all parts are merged.  So no task
holds more than ``part_rows`` vectors and ``block_rows`` queries, whatever their number,
and copies of one vector spread over all parts.

Defined results: vectors that are null, or hold null or non-finite components, take no
part, nor do rows without an id; a shorter vector counts as zero in its missing components; ties go to the smaller
id; repeated ids are separate candidates, but a query never meets rows of its own id; equal
query rows are one query, and an id with different vectors gets ``k`` rows for each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import materialize

RING_ROWS = 256
_EXACT = 2.0 ** 53


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component as long; null if the vector is null or
    has a null or non-finite component."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer lists as the rows of a matrix, padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    length = np.asarray(column.value_lengths(), np.int64)
    values = np.asarray(column.flatten(), np.int64)
    out = np.zeros((len(length), width), np.int64)
    out[np.arange(width) < length[:, None]] = values
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


class PivotIndex:
    """The rings of one part of the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        x = vectors.astype(float)
        lift = np.sqrt(np.maximum(longest - (x * x).sum(1), 0))
        to_pivot = _distances(np.column_stack([x, lift]), pivots)
        nearest = to_pivot.argmin(1)
        distance = to_pivot[np.arange(len(x)), nearest]
        order = np.lexsort((ids, distance, nearest))
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        nearest, distance = nearest[order], distance[order]
        new = np.flatnonzero(np.diff(nearest, prepend=-1))
        self.start = np.array([s for a, b in zip(new, [*new[1:], len(x)])
                               for s in range(a, b, RING_ROWS)], int)
        self.end = np.minimum(np.append(self.start[1:], len(x)), self.start + RING_ROWS)
        self.pivot, self.inner, self.outer = (
            nearest[self.start], distance[self.start], distance[self.end - 1])
        self.longest = longest

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query number, id, score) of the best k of this part for each query."""
        q = queries.astype(float)
        length = (q * q).sum(1)
        to_pivot = _distances(np.column_stack([q, np.zeros(len(q))]), self.pivots)
        near = to_pivot[:, self.pivot]
        gap = np.maximum(np.maximum(self.inner - near, near - self.outer), 0)
        margin = 1e-6 * (1 + self.longest + length)
        # No integer product of these vectors exceeds this, so floats add it exactly.
        exact = np.sqrt(self.longest * length.max(initial=0)) < _EXACT / 4
        best = [np.empty(0, np.int64)] * 3  # query number, id, score
        kth = np.full(len(q), -np.inf)
        first = gap.argmin(1)
        for rings_first in (True, False):
            for r in np.argsort(gap.mean(0)):
                reach = np.maximum(length + self.longest - 2 * kth, 0) + margin
                wanted = (first == r) if rings_first else (first != r) & (gap[:, r] ** 2 <= reach)
                who = np.flatnonzero(wanted)
                if not len(who):
                    continue
                rows = slice(self.start[r], self.end[r])
                x = self.vectors[rows]
                score = ((q[who] @ x.T.astype(float)).astype(np.int64) if exact
                         else queries[who] @ x.T)
                other = self.ids[rows] != own[who][:, None]
                at_least = kth[who]
                if score.shape[1] > k:
                    valid = np.where(other, score.astype(float), -np.inf)
                    at_least = np.maximum(at_least, np.partition(valid, -k, axis=1)[:, -k])
                # floats may round large scores up, so the bar is lowered a little
                row, col = np.nonzero(other & (score >= (at_least - np.abs(at_least) * 1e-15)[:, None]))
                found = [who[row], self.ids[rows][col], score[row, col]]
                best = _best([np.concatenate(p) for p in zip(best, found)], k)
                count = np.bincount(best[0], minlength=len(q))
                full = np.flatnonzero(count >= k)
                kth[full] = best[2][np.cumsum(count)[full] - 1]
        return tuple(best)


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The first k of each query, by score and then by smaller id."""
    query, ids, score = found
    order = np.lexsort((ids, -score, query))
    query = query[order]
    start = np.flatnonzero(np.diff(query, prepend=-1))
    place = np.arange(len(query)) - np.repeat(start, np.diff(np.append(start, len(query))))
    keep = order[place < k]
    return [p[keep] for p in found]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, *, vec_id: str = "vec_id",
          vector: str = "vector", n_pivots: int = 32, part_rows: int = 50_000,
          block_rows: int = 20_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables hold a long id and an array of long components.  Returns ``query_id``,
    ``rank`` (from 1), the id as ``vec_id`` and ``score``.  The pivots are ``n_pivots``
    of the vectors, those with the smallest hash.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v")).filter(
            "id is not null and v is not null")

    index, asked = materialize(usable(vectors)), usable(queries).distinct()
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n, width, longest = index.agg(F.count("*"), F.max(F.size("v")), F.max(length)).first()
    n_asked, asked_width = asked.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, asked_width or 0)
    # Copies of one vector make one pivot at most.
    chosen = (index.select("v", F.xxhash64("v").alias("h")).distinct()
              .orderBy("h", "v").limit(n_pivots).collect())
    pivots = np.zeros((max(len(chosen), 1), width + 1))
    for row, pivot in zip(pivots, chosen):
        row[:len(pivot.v)] = pivot.v
    pivots[:, -1] = np.sqrt(np.maximum((longest or 0) - (pivots * pivots).sum(1), 0))

    n_parts = max(16, -(-n // part_rows))
    n_blocks = max(1, -(-n_asked // block_rows))

    def numbered(df: DataFrame, own: str, count: int, other: str, other_count: int) -> DataFrame:
        """Each row with its own part, once for every part of the other table."""
        return df.select("id", "v", F.pmod(F.xxhash64("id", "v"), F.lit(count)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {other_count - 1}L)")).alias(other))

    parts = numbered(index, "part", n_parts, "block", n_blocks)
    blocks = numbered(asked, "block", n_blocks, "part", n_parts).withColumn("asked", F.xxhash64("v"))

    def search(part: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "asked", "vec_id", "score"]
        if not part.num_rows or not block.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in names})
        built = PivotIndex(np.asarray(part["id"]), _matrix(part["v"], width), pivots, longest)
        own = np.asarray(block["id"])
        query, ids, score = built.search(own, _matrix(block["v"], width), k)
        return pa.table(dict(zip(names, [own[query], np.asarray(block["asked"])[query], ids, score])))

    found = (parts.groupBy("part", "block").cogroup(blocks.groupBy("part", "block"))
             .applyInArrow(search, "query_id long, asked long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
