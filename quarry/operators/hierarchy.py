"""Roots, depths and paths in a parent-link tree, by pointer jumping.

Walking up one link per step needs as many joins as the tree is deep.  Pointer
jumping instead lets every node that has not reached an end yet jump to its
pointer's pointer, doubling the distance covered with each self-join, so the number
of joins grows with the logarithm of the depth.

Each node ends in one of three states:

* ``rooted``: the walk reaches a node whose parent is null (the root);
* ``dangling``: the walk reaches a parent id that names no node;
* ``cycle``: neither happens - the node is on a cycle or below one.

After jump k every node within 2^k - 1 links of an end is resolved, and jump k
resolves exactly those between 2^(k-1) and 2^k - 1 links away.  A chain that reaches
an end has nodes at every distance from it, so a jump that resolves nothing proves
that every unresolved node never reaches an end.  The loop also stops once 2^k
reaches the number of nodes, when some node must have been visited twice.

While jumping, each unresolved node carries the ids it has passed (its path
segment); a rooted target hands over its finished root-to-node path.  Because the
loop stops after about log2 of the deepest finite chain plus two jumps, a segment
never grows beyond a few times that depth.  Each step is checkpointed to the shared
checkpoint folder, which cuts the lineage and keeps retries cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

ROOTED, DANGLING, CYCLE = "rooted", "dangling", "cycle"


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def resolve_paths(nodes: DataFrame, node: str, parent: str, *,
                  separator: str = "/") -> DataFrame:
    """One row per ``node`` with columns ``id``, ``status``, ``root_id``, ``depth``
    and ``path`` (ids from root to node joined by ``separator``).  ``root_id``,
    ``depth`` and ``path`` are null unless the node is rooted.

    ``node`` must be unique and non-null.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
    known = links.select(F.col("id").alias("_q_pid"), F.lit(True).alias("_q_known"))
    is_root = F.col("parent").isNull()
    walks = F.col("parent").isNotNull() & F.col("_q_known").isNotNull()
    state = (links.join(known, F.col("parent") == F.col("_q_pid"), "left")
             .select("id",
                     F.when(is_root, F.lit(ROOTED))
                      .when(F.col("_q_known").isNull(), F.lit(DANGLING)).alias("status"),
                     F.when(is_root, F.col("id")).alias("root_id"),
                     F.when(is_root, F.lit(0)).alias("depth"),
                     F.when(is_root, F.col("id").cast("string")).alias("path"),
                     F.when(walks, F.col("parent")).alias("ptr"),
                     F.lit(1).alias("dist"),
                     F.when(walks, F.col("id").cast("string")).alias("seg")))
    state = _materialize(state)
    n_nodes = state.count()

    covered = 1
    n_pending = state.filter(F.col("status").isNull()).count()
    while n_pending and covered < n_nodes:
        target = state.select(F.col("id").alias("t_id"), F.col("status").alias("t_status"),
                              F.col("root_id").alias("t_root"),
                              F.col("depth").alias("t_depth"), F.col("path").alias("t_path"),
                              F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
                              F.col("seg").alias("t_seg"))
        pending = state.filter(F.col("status").isNull())
        stepped = pending.join(target, F.col("ptr") == F.col("t_id"), "inner")
        rooted = F.col("t_status") == ROOTED
        open_ = F.col("t_status").isNull()
        stepped = stepped.select(
            "id",
            F.col("t_status").alias("status"),
            F.when(rooted, F.col("t_root")).alias("root_id"),
            F.when(rooted, F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(rooted, F.concat_ws(separator, "t_path", "seg")).alias("path"),
            F.when(open_, F.col("t_ptr")).alias("ptr"),
            F.when(open_, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(open_, F.concat_ws(separator, "t_seg", "seg")).alias("seg"))
        state = _materialize(state.filter(F.col("status").isNotNull()).unionByName(stepped))
        covered *= 2
        still = state.filter(F.col("status").isNull()).count()
        if still == n_pending:
            break
        n_pending = still

    return state.select("id", F.coalesce(F.col("status"), F.lit(CYCLE)).alias("status"),
                        "root_id", F.col("depth").cast("int").alias("depth"), "path")
