"""The corpus operators with production parameters over landed tables.

Every function takes a session and the folder of the landed Parquet tables.
Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytables.llm import clusters, html_text, mixing, pieces, pseudonyms, quality, shards, token_counts, topk
from tidytables.session import landed

#: Key of the pseudonyms; give your own to keep them from being traced back.
PSEUDONYM_KEY = b"replace this key"


def tokenizer_file(name: str) -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return html_text.extract_text(landed(spark, source_dir, "pages"))


def pseudonymized_documents(spark: SparkSession, source_dir: str, key: bytes = PSEUDONYM_KEY) -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    return pseudonyms.pseudonymize(landed(spark, source_dir, "documents"), key)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    vocabulary = tokenizer_file("byte_bpe_50k.json").decode()
    return token_counts.token_counts(landed(spark, source_dir, "documents"), vocabulary)


def document_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document, the chance of the best one, and whether it is selected."""
    docs = landed(spark, source_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, quality.graded_labels(landed(spark, source_dir, "labels")))
    graded = quality.grade(docs, model).withColumn("selected", F.col("p_best") >= quality.SELECTED)
    return graded.select("doc_id", "expected_grade", "p_best", "selected")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as SentencePiece numbers."""
    return pieces.encode_documents(landed(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 most similar vectors for every hundredth one, by inner product of whole numbers."""
    vectors = landed(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), topk.scaled(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors.where("id % 100 = 0"), vectors, 10)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed 3:1:2, half as much again in total."""
    return mixing.mix_sources(landed(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen clusters of the document vectors, with how tight they are."""
    found = landed(spark, source_dir, "embeddings").where(clusters.usable(F.col("embedding"), 64))
    vectors = found.select(F.col("vec_id").cast("long").alias("id"), clusters.whole(F.col("embedding"), 64).alias("vector"))
    return clusters.with_inertia(*clusters.cluster(vectors, k=16, rounds=3, seed=1)).withColumnRenamed("id", "vec_id")


def sharded_documents(spark: SparkSession, source_dir: str, shards_wanted: int = 24) -> DataFrame:
    """The place of every document in 24 shuffled shards, and its shard if there were one more."""
    docs = landed(spark, source_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shards.shuffled_shards(docs, shards_wanted).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shards.shard_of(F.col("doc_id"), shards_wanted + 1).alias("grown_shard"),
    )
