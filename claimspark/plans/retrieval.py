"""Policy retrieval jobs: documents, chunks, embeddings, the index and nearest-vector search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import policy, retrieval, vectors
from claimspark.plans import models
from claimspark.plans.layers import publish, raw


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return retrieval.load_documents(raw(spark, source_dir, "policy_files"))


def load_policy_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One text row per policy file, non-empty pages joined."""
    return _documents(spark, source_dir)


def chunk_policy_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive 100-word chunks of every policy document."""
    return retrieval.chunk_words(_documents(spark, source_dir))


def chunk_policy_chars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping 1,000-character chunks (200 overlap) of every policy document."""
    return retrieval.chunk_chars(_documents(spark, source_dir))


def embed_policy_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chunk texts and the policy search texts, embedded by the one shared embedder."""
    chunks = retrieval.chunk_words(_documents(spark, source_dir)).select(
        F.lit("chunk").alias("kind"), F.concat_ws("#", "path", F.col("chunk_id").cast("string")).alias("item"),
        "text")
    pairs = [(f"{a}. {b}",) for a in models.REASONS for b in models.REASONS if a != b]
    queries = spark.createDataFrame(pairs, "text string").select(
        F.lit("query").alias("kind"), F.col("text").alias("item"), "text")
    return retrieval.embed_text(chunks.unionByName(queries))


def build_policy_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titled, embedded 100-word chunks; replaces the policy index table."""
    index = retrieval.build_policy_index(_documents(spark, source_dir))
    return publish(index, source_dir, "policy_index")


def policy_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The policy index, built from the policy files of this folder."""
    return retrieval.build_policy_index(_documents(spark, source_dir))


def policy_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    return policy.policy_hits(spark, policy_index(spark, source_dir), models.REASONS)


def nearest_vectors(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """For every embedding, its k nearest other embeddings by cosine, ties to the smaller id."""
    emb = raw(spark, source_dir, "embeddings").select("vec_id", "embedding")
    found = vectors.top_k_cosine(emb, "vec_id", "embedding", emb, "embedding", ["vec_id"], k, exclude_same_id="vec_id")
    return found.select(F.col("query_id").alias("vec_id"), "rank", F.col("vec_id").alias("neighbour_id"), "similarity")


def attach_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy source and passage for every high-risk claim, matched on its two reasons."""
    high = models.explained(spark, source_dir, high_only=True)
    return policy.attach_policy(high, policy_hits(spark, source_dir)).select(
        "claim_id", "reason_1", "reason_2", "policy_violated", "policy_text")
