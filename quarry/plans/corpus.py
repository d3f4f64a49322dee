"""Jobs that check a text corpus against other texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.overlap import shared_passages
from quarry.sources.tables import read_table


def benchmark_passages(spark: SparkSession, base_dir: str, min_words: int = 13) -> DataFrame:
    """Passages of the benchmark texts in the documents: training on them would spoil the
    benchmark."""
    return shared_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"),
                           doc_id="doc_id", item_id="item_id", min_words=min_words)
