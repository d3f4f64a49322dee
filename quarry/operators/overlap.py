"""Passages that texts share with a small set of other texts.

The small side is indexed by its runs of words.  A first look finds the documents that can
share a passage: of any ``min_words`` words in a row, a stretch of half that length starts at a
multiple of it, so only these stretches are looked up.  Then every run of ``min_words`` words of
the documents found is.  Runs that follow one another in both texts join to one passage; a
passage inside a longer one is dropped.

The index is as small as its texts, so Spark sends it to every task, and the documents stay
where they are read.  Should it be too large for that, the same join is done by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_words(text: Column) -> Column:
    """The lower-case words of a text: runs of letters, marks and digits of any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _runs(texts: DataFrame, own_id: str, place: str, length: int, step: int = 1) -> DataFrame:
    """The hash of every run of ``length`` words that starts at a multiple of ``step``, with
    the number of its start."""
    hashed = texts.filter(F.size("words") >= length).select(own_id, F.transform("words", lambda w: F.xxhash64(w)).alias("keys"))
    starts = F.sequence(F.lit(1), F.size("keys") - length + 1, F.lit(step))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice("keys", i, length)))
    return hashed.select(own_id, F.posexplode(runs).alias(place, "run"))


def shared_passages(docs: DataFrame, items: DataFrame, *, doc_id: str, item_id: str, text: str = "text",
                    min_words: int = 13) -> DataFrame:
    """One row for every passage of at least ``min_words`` words of a document that also
    stands in an item, as long as it goes.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 1), ``n_words``, ``passage`` and its
    ``share`` of the document's words.  Both ids are unique.  Null texts hold no passage.
    """
    of_docs = docs.select(F.col(doc_id).alias("doc"), text_words(F.col(text)).alias("words"))
    of_items = items.select(F.col(item_id).alias("item"), text_words(F.col(text)).alias("words"))
    half = (min_words + 1) // 2
    likely = (_runs(of_docs, "doc", "at", half, step=half)
              .join(_runs(of_items, "item", "there", half).select("run").distinct(), "run", "left_semi"))
    of_docs = of_docs.join(likely.select("doc").distinct(), "doc", "left_semi")
    hits = (_runs(of_docs, "doc", "at", min_words).join(_runs(of_items, "item", "there", min_words), "run")
            .select("doc", "item", "at", (F.col("at") - F.col("there")).alias("shift")))
    # Hits with one shift and without gaps are one passage.
    in_step = Window.partitionBy("doc", "item", "shift").orderBy("at")
    passages = (hits.withColumn("gap", F.col("at") - F.row_number().over(in_step))
                .groupBy("doc", "item", "shift", "gap")
                .agg(F.min("at").alias("start"), (F.max("at") + min_words).alias("end")))
    earlier = (Window.partitionBy("doc", "item").orderBy("start", F.desc("end"), "shift")
               .rowsBetween(Window.unboundedPreceding, -1))
    longest = (passages.withColumn("reach", F.max("end").over(earlier))
               .filter(F.col("reach").isNull() | (F.col("end") > F.col("reach"))))
    n_words = F.col("end") - F.col("start")
    own = F.slice("words", F.col("start") + 1, n_words)
    item = of_items.withColumnRenamed("words", "item_words")
    same = own == F.slice("item_words", F.col("start") - F.col("shift") + 1, n_words)  # not only their hashes
    return longest.join(of_docs, "doc").join(item, "item").filter(same).select(
        F.col("doc").alias(doc_id), F.col("item").alias(item_id), (F.col("start") + 1).alias("first_word"),
        n_words.alias("n_words"), F.array_join(own, " ").alias("passage"), (n_words / F.size("words")).alias("share"))
