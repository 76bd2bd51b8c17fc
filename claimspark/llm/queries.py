"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.archive import archived
from claimspark.llm.codes import codebooks_digest, compressed
from claimspark.llm.common import stored, with_group
from claimspark.llm.fingerprints import edit_sensitivity
from claimspark.llm.licences import find_notices
from claimspark.llm.maintext import extracted
from claimspark.llm.mixing import Mix
from claimspark.llm.neardups import near_duplicates
from claimspark.llm.packing import pack_documents
from claimspark.llm.pseudonyms import pseudonyms
from claimspark.llm.ranking import ranked_documents
from claimspark.llm.recipes import exact_duplicates
from claimspark.llm.topk import top_inner_products, whole_numbers
from claimspark.llm.toxicity import fit_severity, severity
from claimspark.session import shared_dir, ship_package
from claimspark.sources.tables import read_table

log = logging.getLogger(__name__)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of the pseudonyms, from the session's ``spark.claimspark.pseudonymKey``.

    Whoever knows the key can turn pseudonyms back. If it isn't set, a random
    one is made once and kept in the shared folder, so that later runs give
    the same pseudonyms.
    """
    key = spark.conf.get("spark.claimspark.pseudonymKey", None)
    if key is None:
        log.warning("spark.claimspark.pseudonymKey isn't set; using a random key from the shared folder")
        path = f"{shared_dir(spark)}/llm-pseudonym-key"
        # "ignore" keeps a key that is there already.
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.mode("ignore").parquet(path)
        key = spark.read.schema("key string").parquet(path).first()["key"]
    return key.encode()[:64]


def pseudonymised_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for its personal data, and how many values were exchanged."""
    ship_package(spark)
    docs = read_table(spark, source_dir, "documents")
    return docs.select("doc_id", pseudonyms(F.col("text"), pseudonym_key(spark)).alias("new")).select("doc_id", "new.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    return Mix(read_table(spark, source_dir, "documents")).taken()


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens, with a checksum of its tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"), os.environ["TOKENIZER_DIR"]).drop("ids")


def duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def toxic_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_severity(docs, read_table(spark, source_dir, "labels"), grade="toxic", split_top=True)
    return docs.select("doc_id", severity(model, F.col("text")).alias("s")) \
        .select("doc_id", "s.*", (F.col("s.toxic_probability") > 0.5).alias("toxic"))


def nearest_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors, in whole 256ths."""
    rows = read_table(spark, source_dir, "embeddings") \
        .select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_inner_products(rows.filter(F.col("id") % 50 == 0), rows, 5) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents, and where it stands."""
    return find_notices(read_table(spark, source_dir, "documents"))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fingerprint of every document and of an edited copy, with their likeness."""
    return edit_sensitivity(read_table(spark, source_dir, "documents"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    pages = read_table(spark, source_dir, "pages")
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as a capture of a web archive that is written, read back and indexed."""
    return archived(read_table(spark, source_dir, "pages")) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def ranked_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def equal_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A short code for every vector, its error, and the error of all vectors with its label."""
    rows = read_table(spark, source_dir, "embeddings") \
        .select(F.col("vec_id").alias("id"), "label", whole_numbers(F.col("embedding"), 4096).alias("vector"))
    codes, codebooks = compressed(rows)
    codes = stored(codes, "codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return with_group(codes, labels, "label", "n", "id").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
