"""The corpus operators with production parameters over a folder of corpus tables.

Each job takes a session and the folder holding ``documents.parquet`` and the
other corpus tables, works on every row and every whole text, and returns one
table of identifiers, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_pairs, nearest, packing, personal_data, quality_model, quality_rules, repeats,
                        secret_scan, simhash, token_alignment)
from strata.llm import hard_negatives as contrast
from strata.llm.bit_slices import top_inner_products
from strata.llm.chat_perspectives import perspectives
from strata.llm.spans import base_only, number_of, written
from strata.llm.staging import corpus_table
from strata.workspace import staged


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the first document of its near-duplicate group."""
    docs = corpus_table(spark, tables_dir, "documents")
    return simhash.near_duplicate_groups(docs, shingle_words=3, limit=3)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur twice."""
    docs = corpus_table(spark, tables_dir, "documents")
    kept = repeats.without_repeats(docs, width=200).select(
        "digest", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return docs.select("doc_id", repeats.text_digest().alias("digest")).join(kept, "digest").drop("digest")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers of the documents labelled as good and not toxic."""
    return corpus_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's rule counts, n-gram score and whether it is kept."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.judged(docs, trusted_documents(spark, tables_dir)).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept", "score")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and random tokens."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(docs, secret_scan.evidence_limit(docs))
    return found.select(
        "doc_id", *[number_of(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(written(base_only(F.col("spans"))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def personal_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds addresses, card numbers and phone numbers."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.trained_judge(docs))
    return found.select(
        "doc_id", *[number_of(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(written(base_only(F.col("spans"))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training windows of 4096 tokens."""
    docs = corpus_table(spark, tables_dir, "documents")
    return sequence_pieces(docs).drop("ids")


def sequence_pieces(docs: DataFrame) -> DataFrame:
    """``docs`` packed with the word tokenizer of the folder TOKENIZER_DIR names, with the pieces' ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-pair ids and of what they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_pairs.round_trip(corpus_table(spark, tables_dir, "documents"), path)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, from a model that never saw a fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = corpus_table(spark, tables_dir, "labels").where(~held_out)
    scores = quality_model.quality_scores(corpus_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as chat training turns, once for each participant."""
    return perspectives(corpus_table(spark, tables_dir, "conversations"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors of highest integer inner product with every fiftieth one, exactly."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document, and how usual its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.aligned(
        corpus_table(spark, tables_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = staged(found.withColumn("groups_sha256", digest).drop("groups")
                   .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    return found.join(token_alignment.link_counts(found), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. A seventh of all rows counts under the next
    of the ten labels, as mislabelled rows do that make negatives hard."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = corpus_table(spark, tables_dir, "embeddings").withColumn("label", label)
    return contrast.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
