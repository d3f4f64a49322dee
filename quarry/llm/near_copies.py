"""Groups of near copies by weighted Jaccard similarity, with BagMinHash signatures.

A text is the bag of its five-word windows.  Two texts are linked when the bags' overlap
(sum of the smaller counts over sum of the larger ones) is at least ``similarity``; the
groups are the connected components of the links.

*Signatures.*  Each window draws points in time and height from a Poisson process; a
window that occurs c times keeps the points up to height c.  Every point falls into one
of the signature's slots, which remembers its earliest point.  Two texts agree in a slot
with a probability equal to their weighted similarity.  Heights are whole numbers, and
the process is split into strips of doubling height, so a count of thousands costs a few
strips.  Points later than the time by which all slots are surely filled aren't drawn.

*Candidates.*  Equal texts are first joined into one node.  Nodes that agree in all slots
of a band share a bucket.  In each bucket every node is first compared with the ``HUBS``
nodes that share most buckets with others: these stand in the middle of their group, so
most of a large group is joined by work in proportion to the bucket.  Where nodes of a
bucket are still in different components, they are compared across components if they
share one of their rarest windows, as all texts that are alike do.  So no link between
components is missed, and links within one are never listed in full.

*Verification.*  Pairs whose signatures agree well enough are checked on the whole texts.

Defined results: null counts as an empty text; texts without words form one group; a text
of under five words is one window; equal texts are always in one group, whatever their
ids; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.hashing import mix, window_hashes, word_hashes
from quarry.llm.tables import map_batches, materialize, release_memory, strings

WINDOW = 5
BANDS, BAND_SLOTS = 25, 5
SLOTS = BANDS * BAND_SLOTS
HUBS = 5
TASK_PAIRS = 2_000_000  # pairs that share one window and meet in one task
SLACK = 0.15  # four standard deviations of the similarity that a signature estimates
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different windows of a text and how often each occurs."""
    words = word_hashes(text)
    if not len(words):
        return words, np.empty(0, np.int64)
    return np.unique(window_hashes(words, min(WINDOW, len(words))), return_counts=True)


def signature(windows: np.ndarray, counts: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The BagMinHash signature of a bag that isn't empty: 32 bits per slot."""
    seed, low, width, cap = [mix(windows)], [np.zeros(len(windows))], [np.ones(len(windows))], [counts]
    step = 1
    while (tall := counts > step).any():
        seed.append(mix(windows[tall] + np.uint64(step)))
        low.append(np.full(tall.sum(), float(step)))
        width.append(low[-1])
        cap.append(counts[tall])
        step *= 2
    strips = [np.concatenate(p) for p in (seed, low, width, cap)]
    latest = slots * (np.log(slots) + 3) / counts.sum()
    while True:
        out, filled = _earliest(*strips, latest, slots)
        if filled:
            return out
        latest *= 2


def _earliest(seed, low, width, cap, latest: float, slots: int) -> tuple[np.ndarray, bool]:
    time = np.zeros(len(seed))
    drawn, block = 0, 1
    found = []
    while len(seed):
        number = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64)
        point = mix(seed[:, None] + number * _STEP)
        wait = -np.log(((point >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / width[:, None]
        when = time[:, None] + np.cumsum(wait, axis=1)
        strip, k = np.nonzero(when <= latest)
        chosen = point[strip, k]
        place = mix(chosen)
        height = low[strip] + 1 + np.floor((place & np.uint64(0xFFFFFFFF)) * 2.0 ** -32 * width[strip])
        inside = height <= cap[strip]
        slot = ((place >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)
        found.append((when[strip, k][inside], slot[inside], chosen[inside]))
        on = when[:, -1] <= latest
        seed, low, width, cap, time = seed[on], low[on], width[on], cap[on], when[on, -1]
        drawn += block
        block = min(2 * block, 512)
    when, slot, point = (np.concatenate(p) for p in zip(*found))
    order = np.argsort(-when)  # the earliest point of a slot is written last
    out, filled = np.zeros(slots, np.uint32), np.zeros(slots, bool)
    out[slot[order].astype(np.int64)] = point[order] & np.uint64(0xFFFFFFFF)
    filled[slot.astype(np.int64)] = True
    return out, bool(filled.all())


@lru_cache(maxsize=256)
def _kept_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    return bag(text)


def similarity_of(a: str, b: str) -> float:
    """The weighted Jaccard similarity of two texts."""
    (x, n), (y, m) = _kept_bag(a), _kept_bag(b)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = np.minimum(n[i], m[j]).sum()
    either = n.sum() + m.sum() - both
    return float(both / either) if either else 1.0


@F.arrow_udf(DoubleType())
def _text_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    alike = pa.array((similarity_of(x.as_py() or "", y.as_py() or "") for x, y in zip(a, b)), pa.float64())
    release_memory()
    return alike


@F.arrow_udf(DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(len(c), SLOTS) for c in (a, b))
    share = pa.array((x == y).mean(1))
    release_memory()
    return share


def text_key(text: str) -> Column:
    """128 bits that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(f"`{text}`"), F.lit(""))))


def _signatures(texts: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> dict:
        bags = map(bag, strings(batch.column(1)))
        return {"key": batch.column(0),
                "signature": pa.array([signature(*b).tobytes() if len(b[0]) else b"" for b in bags],
                                      pa.binary())}
    return map_batches(texts, run, "key binary, signature binary")


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): each ``node`` with its ``root``,
    the smallest node of the component.

    Alternates two steps that hang every node's larger, then smaller neighbours on its
    smallest one, until nothing changes; each is a minimum per node and a join.
    """
    edges, before = materialize(links.select("a", "b").distinct()), None
    while True:
        for larger in (True, False):
            ways = edges.union(edges.select("b", "a")) if larger else edges.select(
                F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            smallest = ways.groupBy("a").agg(F.min("b").alias("low"))
            smallest = smallest.select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
            moved = ways.join(smallest, ways.a == smallest.node)
            if larger:
                edges = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            else:
                edges = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                    smallest.select("node", "low"))
            edges = edges.filter("a <> b").distinct()
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _buckets(nodes: DataFrame) -> DataFrame:
    """``bucket`` and ``key`` of every node that shares a bucket, with the bucket's ``size``."""
    band = [F.xxhash64(F.lit(b), F.expr(f"substring(signature, {4 * BAND_SLOTS * b + 1}, {4 * BAND_SLOTS})"))
            for b in range(BANDS)]
    bands = nodes.select("key", F.explode(F.array(*band)).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return materialize(bands.join(shared, "bucket"))


def _agreeing(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose signatures don't rule out that they are alike."""
    return (pairs.join(nodes.select(F.col("key").alias("a"), F.col("signature").alias("s")), "a")
            .join(nodes.select(F.col("key").alias("b"), F.col("signature").alias("t")), "b")
            .filter(_agreement("s", "t") >= similarity - SLACK).select(pairs.columns))


def _near_hubs(nodes: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a node and a hub of one of its buckets whose signatures agree."""
    central = members.groupBy("key").agg(F.sum("size").alias("met"))
    order = Window.partitionBy("bucket").orderBy(F.desc("met"), "key")
    hubs = (members.join(central, "key").withColumn("place", F.row_number().over(order))
            .filter(F.col("place") <= HUBS).select("bucket", F.col("key").alias("hub")))
    pairs = (members.join(hubs, "bucket").filter("key <> hub")
             .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b"))
             .distinct())
    return _agreeing(pairs, nodes, similarity)


def _rare_windows(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest windows of every text: ``window``, ``key``, ``n`` (the size of its
    bag) and ``after``, how many windows of the bag are more common.

    Texts alike share ``similarity`` of each one's windows, so they share one of the rest and
    one more, whatever order the windows are taken in.  Copies of a window count as others.
    """
    def run(batch: pa.RecordBatch) -> dict | None:
        bags = [bag(t) for t in strings(batch.column(1))]
        sizes = [int(c.sum()) for _, c in bags]
        copy = [np.arange(n) - np.repeat(np.cumsum(c) - c, c) for (_, c), n in zip(bags, sizes)]
        windows = [mix(np.repeat(w, c) + k.astype(np.uint64)) for (w, c), k in zip(bags, copy)]
        return {"key": batch.column(0).take(pa.array(np.repeat(np.arange(len(bags)), sizes))),
                "n": pa.array(np.repeat(sizes, sizes), pa.int32()),
                "window": np.concatenate(windows).view(np.int64)}

    windows = map_batches(texts, run, "key binary, n int, window long")
    shared = windows.groupBy("window").agg(F.count("*").alias("texts")).filter("texts > 1")
    in_text = Window.partitionBy("key")
    unique = F.col("n") - F.count("*").over(in_text)  # windows of one text only come first
    rank = unique + F.row_number().over(in_text.orderBy("texts", "window"))
    return (windows.join(shared, "window").withColumn("rank", rank)
            .filter(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * similarity - 1e-6) + 1)
            .select("window", "key", "n", (F.col("n") - F.col("rank")).alias("after")))


def _apart(placed: DataFrame, by: str) -> DataFrame:
    """Each ``by`` whose nodes lie in several components: its ``main`` one, which has the
    most of its nodes, how many it has (``inside``) and the number of all (``size``)."""
    return (placed.groupBy(by, "root").agg(F.count("*").alias("n")).groupBy(by)
            .agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("size"))
            .filter("most.n < size").select(by, F.col("most.root").alias("main"),
                                            F.col("most.n").alias("inside"), "size"))


def _near_strangers(texts: DataFrame, nodes: DataFrame, members: DataFrame, root: DataFrame,
                    similarity: float) -> DataFrame:
    """Pairs that can be alike, from buckets whose nodes lie in several components of ``root``.

    The nodes of these buckets meet where they share a rare window: there, every node outside
    the largest component is paired with those of the others.  A window with many such pairs
    is dealt to several tasks.
    """
    rooted = root.withColumnRenamed("node", "key")
    own_root = F.coalesce("root", "key").alias("root")
    placed = materialize(members.filter(F.col("size") > HUBS + 1).join(rooted, "key", "left")
                         .select("bucket", "key", own_root))
    unsettled = placed.join(_apart(placed, "bucket"), "bucket").select("key", "root").distinct()
    whole = texts.join(unsettled, "key", "left_semi")
    rare = materialize(_rare_windows(whole, similarity).join(unsettled, "key"))
    tasks = F.ceil((F.col("size") - F.col("inside")) * F.col("size") / TASK_PAIRS).cast("int")
    met = rare.join(_apart(rare, "window").select("window", "main", tasks.alias("tasks")), "window")
    outside = met.filter("root <> main").select(
        "window", F.pmod(F.xxhash64("key"), "tasks").cast("int").alias("task"),
        F.col("key").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("after").alias("after_a"))
    others = met.select(
        "window", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.col("key").alias("b"),
        F.col("root").alias("root_b"), F.col("n").alias("n_b"), F.col("after").alias("after_b"))
    # From the first window they share on, enough must be left for the overlap that is needed.
    needed = (F.col("n_a") + F.col("n_b")) * (similarity / (1 + similarity)) - 1e-6
    pairs = (outside.join(others, ["window", "task"]).filter("root_a <> root_b")
             .filter(F.least("after_a", "after_b") + 1 >= needed))
    ordered = F.col("a") < F.col("b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                         F.when(ordered, F.col("root_a")).otherwise(F.col("root_b")).alias("root_a"),
                         F.when(ordered, F.col("root_b")).otherwise(F.col("root_a")).alias("root_b"))
    return _agreeing(pairs.distinct(), nodes, similarity)


def _alike(near: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``near`` whose texts ``a`` and ``b`` are at least ``similarity`` alike."""
    return (near.join(texts.select(F.col("key").alias("a"), F.col("text").alias("s")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("t")), "b")
            .filter(_text_similarity("s", "t") >= similarity).select(near.columns))


def groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
           similarity: float = 0.8) -> DataFrame:
    """One row per document: its id, ``text_key`` and ``class_id``, the smallest id of its
    group (null if no member has an id); documents without near copies are alone."""
    texts = docs.select(text_key(text).alias("key"), F.col(f"`{text}`").alias("text"))
    nodes = materialize(_signatures(texts).filter("length(signature) > 0").dropDuplicates(["key"]))
    members = _buckets(nodes)
    # Only these can have near copies, so later steps need not move the other texts.
    texts = materialize(texts.join(members.select("key").distinct(), "key", "left_semi")
                        .dropDuplicates(["key"]))
    root = components(_alike(_near_hubs(nodes, members, similarity), texts, similarity))
    late = _alike(_near_strangers(texts, nodes, members, root, similarity), texts, similarity)
    joined = components(late.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))

    rows = docs.select(F.col(f"`{doc_id}`").alias(doc_id), text_key(text).alias("text_key"))
    per_text = rows.groupBy("text_key").agg(F.min(doc_id).alias("first"))
    part = (per_text.join(root, per_text.text_key == root.node, "left")
            .select("text_key", "first", F.coalesce("root", "text_key").alias("part")))
    rooted = (part.join(joined, part.part == joined.node, "left")
              .select("text_key", "first", F.coalesce("root", "part").alias("root")))
    classes = rooted.groupBy("root").agg(F.min("first").alias("class_id"))
    named = rooted.join(classes, "root").select("text_key", "class_id", "root")
    return rows.join(named, "text_key").select(doc_id, "class_id", "text_key", "root")


def keep_one(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
             similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id (a null id
    comes last), and of several rows with that id any one."""
    found = groups(docs, doc_id=doc_id, text=text, similarity=similarity)
    best = F.min(F.struct(F.col(doc_id).isNull(), F.col(doc_id).alias("id"), "text_key"))
    chosen = (found.groupBy("root").agg(best.alias("best"))
              .select("best.id", F.col("best.text_key").alias("key")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{doc_id}`").alias("own_id"), text_key(text).alias("own_key"))
    kept = rows.join(chosen.hint("merge"), (rows.own_key == chosen.key)
                     & rows.own_id.eqNullSafe(chosen.id))
    return kept.dropDuplicates(["own_key", "own_id"]).select("row.*")
