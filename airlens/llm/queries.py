"""Ready-to-run corpus jobs: each takes (spark, tables_dir) and returns a DataFrame over the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import fingerprints, language, line_dedup, mixing, near_duplicates, ngram_model, packing, phrases, private_data, repeated_bytes, similarity_sketches, vector_search, whitening
from airlens.llm.tables import id_remainder, read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest language of every document, learned from three of four labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    fold = docs.withColumn("held_out", F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False)))
    model = language.train(fold.filter(~F.col("held_out")))
    return language.identify(fold.select("doc_id", "held_out", "text"), model).drop("text")


def find_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and exact places of personal data in every document."""
    return private_data.find_private_data(read_table(spark, tables_dir, "documents")).select("doc_id", "private.*")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path())


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a curriculum takes, and when it reads them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken", "positions")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of three lines or sentences and more that occurred before."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "row.text")


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select(F.col("id").alias("doc_id"), "class_id", "n_links")


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector, in steps of 1/256."""
    table = read_table(spark, tables_dir, "embeddings").filter(vector_search.usable(F.col("embedding")))
    vectors = table.select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return vector_search.nearest_vectors(vectors, vectors.filter(F.col("id") % 50 == 0), k=5)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occurred before."""
    found = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under a model learned from six of seven."""
    docs = read_table(spark, tables_dir, "documents")
    scores = ngram_model.score_documents(docs, id_remainder(F.col("doc_id"), 7) != 2)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document at 85 % of shared shingles, and whether it is the one to keep."""
    found = similarity_sketches.near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumnRenamed("id", "doc_id")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four strongest components of all different ones, scaled to unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
