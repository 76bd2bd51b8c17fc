"""Prepares a text corpus for training, in stages that each write a table and read it back.

Toxic documents go, one document of each class of near duplicates stays,
personal data gets pseudonyms, the sources are mixed to their target
weights, and the result is packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.common import scratch_path
from claimspark.llm.mixing import Mix
from claimspark.llm.neardups import one_of_each
from claimspark.llm.packing import pack_documents
from claimspark.llm.pseudonyms import pseudonymise_documents
from claimspark.llm.queries import pseudonym_key
from claimspark.llm.toxicity import fit_severity, severity
from claimspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are more likely clean than toxic by the labels of the folder."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"), grade="toxic", split_top=True)
    return docs.filter(severity(model, F.col("text"))["toxic_probability"] <= 0.5)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest id."""
    return one_of_each(docs)


def exchange_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; ``n_chars`` follows the new text."""
    changed = pseudonymise_documents(docs, pseudonym_key(spark))
    return changed.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The parts of documents that a mix by weight draws, repeats included; ``n_chars`` is the part's."""
    return Mix(docs).texts().withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every part and their place in sequences of 2,048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_duplicates),
    ("personal data", exchange_personal_data),
    ("source mix", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents of the folder to packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
