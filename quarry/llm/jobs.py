"""The text operations applied to the tables of a folder.

Every function takes the session and the folder that holds ``<name>.parquet`` tables and
covers all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (alignment, bpe, licences, mixing, near_copies, nearest, passages, phrases,
                        quality, sequences, sharding, toxicity)
from quarry.llm.tables import materialize
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TOXIC_AT = 0.3
# Shares of the mix: domains at the top, then languages within each domain.
MIX_WEIGHTS = {"domain": {"web": 0.4, "reference": 0.3, "books": 0.2, "forums": 0.1},
               "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with how its wording differs."""
    return licences.find_notices(read_table(spark, base_dir, "documents"))


def with_digests(encoded: DataFrame, vocabulary_json: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text."""
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), vocabulary_json), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as a token count and two digests."""
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    docs = read_table(spark, base_dir, "documents")
    return with_digests(bpe.encode(docs, vocabulary, keep=["doc_id"]), vocabulary)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitted_grammar(spark: SparkSession, base_dir: str) -> toxicity.Grammar:
    """The toxicity grammar learned from the labels outside the held-out quarter."""
    labels = read_table(spark, base_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    return toxicity.fit(read_table(spark, base_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    scored = toxicity.score(read_table(spark, base_dir, "documents"), fitted_grammar(spark, base_dir),
                            keep=["doc_id"])
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur earlier too, with a document that has them."""
    found = passages.repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "source_id", "start_word", "end_word")


def domain(source: Column) -> Column:
    """The domain a source belongs to: numbered sources are dealt to four domains."""
    number = F.try_to_number(F.regexp_extract(source, r"(\d+)$", 1), F.lit("999999999")).cast("int")
    names = F.array(*[F.lit(d) for d in MIX_WEIGHTS["domain"]])
    return F.coalesce(F.get(names, F.pmod(number, F.lit(4))), F.lit("other"))


def mixed(docs: DataFrame, *, share: float | None, max_epochs: int) -> DataFrame:
    """Documents chosen for the target shares; see ``mixing.mix``."""
    levels = {"domain": domain(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, mixing.word_count(F.col("text")), share, MIX_WEIGHTS,
                      key=["doc_id", "text"], max_epochs=max_epochs, seed=17)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A training mix as large as the corpus, with small sources read up to four times."""
    chosen = mixed(read_table(spark, base_dir, "documents"), share=1.0, max_epochs=4)
    return chosen.select("row.doc_id", "domain", "lang", "source", "tokens", "epoch")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth id."""
    table = read_table(spark, base_dir, "embeddings")
    vectors = table.select("vec_id", nearest.whole_components(F.col("embedding"), 256).alias("vector"))
    return nearest.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    return near_copies.groups(read_table(spark, base_dir, "documents")).select("doc_id", "class_id")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it is good enough to keep."""
    return quality.judge(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")


def training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token sequences in a shuffled order; returns the index."""
    out = f"{new_output_dir(spark, 'training-order')}/shards"
    return sequences.write_in_training_order(read_table(spark, base_dir, "documents"),
                                             bpe.read_vocabulary(VOCABULARY), out, key=17)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards of near equal size, and its shard of nine."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), sharding.virtual_slot(F.col("doc_id")).alias("virtual_slot")))
    sizes = materialize(sharding.slot_sizes(rows))
    folder = new_output_dir(spark, "shard-map")
    eight = sharding.save_map(sharding.rebalanced(sizes, 8), folder, version=1)
    nine = sharding.save_map(sharding.rebalanced(sizes, 9, eight), folder, version=2)
    after = F.broadcast(nine.select(F.col("slot").alias("virtual_slot"), F.col("shard").alias("shard_of_nine")))
    return sharding.numbered(rows, eight, sizes).join(after, "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "shard_of_nine")


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentencepiece model are linked in
    every document."""
    return alignment.measure(read_table(spark, base_dir, "documents"), bpe.read_vocabulary(VOCABULARY),
                             alignment.read_model(PIECES)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    found = phrases.collocations(read_table(spark, base_dir, "documents"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
                        F.col("n_words").alias("n"), "score")
