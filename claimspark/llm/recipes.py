"""Exact duplicates of texts, found by recipes of content-defined chunks.

A text is cut where the hash of its last 64 bytes falls below a bound, so
that equal passages give equal chunks wherever they stand. Each chunk gets a
short identifier. The contents of all chunks are compared once, each distinct
one moving once from every task, to make sure that no two share an
identifier. From then on a text is the list of its chunks' identifiers, its
recipe. Texts are equal if their recipes are, so long texts never move to be
compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm.common import mix64, stored, with_group
from claimspark.session import ship_package

#: Bytes of a chunk; the usual length is what chance adds to the shortest.
SHORTEST, USUAL, LONGEST = 2048, 8192, 65536
WINDOW = 64
#: Bytes of a text that are hashed at a time.
SLICE = 1 << 20
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def _marks(content: bytes) -> np.ndarray:
    """Places in ``content`` after which a chunk may end."""
    found = []
    for at in range(0, len(content), SLICE):
        start = max(0, at - WINDOW + 1)
        rolled = _BYTE_HASHES[np.frombuffer(content[start:at + SLICE], np.uint8)]
        width = 1
        while width < WINDOW:
            rolled[width:] += rolled[:-width] << np.uint64(width)
            width *= 2
        found.append(np.flatnonzero(rolled[at - start:] < np.uint64(2 ** 64 // USUAL)) + at + 1)
    return np.concatenate(found)


def chunks(content: bytes) -> list[bytes]:
    """``content`` cut into chunks; an empty one has none."""
    parts, start = [], 0
    marks = _marks(content) if len(content) > SHORTEST else np.empty(0, np.int64)
    while start < len(content):
        end = min(start + LONGEST, len(content))
        next_mark = np.searchsorted(marks, start + SHORTEST)
        if next_mark < len(marks):
            end = min(end, int(marks[next_mark]))
        parts.append(content[start:end])
        start = end
    return parts


def identifier(chunk: bytes, attempt: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, attempt)


Identify = Callable[[bytes, int], bytes]


def recipe(content: Column, attempt: int = 0, identify: Identify = identifier) -> Column:
    """The identifiers of a text's chunks, joined in order."""

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: b"".join(identify(chunk, attempt) for chunk in chunks(text)))

    return joined(content)


def _all_differ(texts: DataFrame, attempt: int, identify: Identify) -> bool:
    """Whether no two different chunks of the column ``content`` share an identifier."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distinct = {chunk for text in batch["content"] for chunk in chunks(text)}
            yield pd.DataFrame([(identify(chunk, attempt), chunk) for chunk in distinct], columns=["name", "chunk"])

    contents = texts.mapInPandas(listed, "name binary, chunk binary").distinct()
    return contents.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").isEmpty()


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     identify: Identify = identifier) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Of equal texts, the row with the largest id stays. Texts are equal if
    all their bytes are; a null text counts as empty. A row that repeats an
    id and its text counts in its group and is marked like the other.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("content", F.col("text").cast("binary"))
    attempt = 0
    while not _all_differ(texts.select("content"), attempt, identify):
        attempt += 1
    listed = stored(texts.select("id", F.sha2("content", 256).alias("text_sha256"),
                                 recipe(F.col("content"), attempt, identify).alias("recipe")), "recipes")
    groups = listed.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return with_group(listed, stored(groups, "groups"), "recipe", "group_size", "id").select(
        F.col("id").alias(doc_id), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")
