"""From raw documents to token ids, in stages that are each written as a table.

``STAGES`` lists the stages in order.  Each takes the documents that the stage before it
kept and returns those it keeps, with the same columns; the source mix returns some of them
several times; the last returns token ids.
``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, jobs, near_copies, passages, toxicity
from quarry.session import new_output_dir
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that score as toxic."""
    scored = toxicity.score(docs, jobs.fitted_grammar(spark, sf_dir), out="_q_score")
    return scored.filter(F.col("_q_score") < jobs.TOXIC_AT).drop("_q_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages that occur earlier and counts the characters again."""
    return passages.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents, up to four times, towards the target shares; leaves none out."""
    return jobs.mixed(docs, share=None, max_epochs=4).select("row.*")


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    encoded = bpe.encode(docs, bpe.read_vocabulary(jobs.VOCABULARY), keep=["doc_id", "lang", "source"],
                         lossless="lossless")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage for the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        out = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
