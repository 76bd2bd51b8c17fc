"""Policy documents: loading, chunking, embedding and the searchable index.

Documents arrive as rows of a binary file listing (``path``, ``content`` ...),
as ``spark.read.format("binaryFile")`` produces them, so loading is one
distributed pass with no per-file driver work.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.columns import source_title

POLICY_SUFFIX = ".txt"
PAGE_BREAK = "\f"
EMBED_DIM = 1024
# Unicode white space: separates words for chunking.
_WHITE_SPACE = r"(?U)\s+"


# Turns a file's content into the texts of its pages.
Extractor = Callable[[bytes], list[str]]
# Turns texts into as many vectors of equal length.
Embedder = Callable[[list[str]], list[list[float]]]


def read_policy_files(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """List policy files as binary rows (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true") \
        .load(path)


def extracted_pages(content: str, extractor: Extractor) -> Column:
    """The pages that the caller's function finds in each file; a null content has none."""

    @F.pandas_udf("array<string>")
    def pages(files: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in files:
            yield pd.Series([None if c is None else list(extractor(c)) for c in batch], dtype=object)

    return pages(content)


def load_documents(files: DataFrame, suffix: str = POLICY_SUFFIX, extractor: Extractor | None = None) -> DataFrame:
    """One text row per policy file: non-empty pages, each followed by a newline, in page order.

    Only paths ending in ``suffix`` are policies. By default, content is
    UTF-8 and pages are separated by form feeds; for other formats, give an
    ``extractor``. A page of only white space is kept.
    """
    docs = files.filter(F.col("path").endswith(suffix))
    found = F.split(F.decode(F.col("content"), "UTF-8"), PAGE_BREAK, -1) if extractor is None else extracted_pages("content", extractor)
    docs = docs.select("path", found.alias("pages")).withColumn("pages", F.filter("pages", lambda p: F.length(p) > 0))
    return docs.select(
        "path",
        F.array_join(F.transform("pages", lambda p: F.concat(p, F.lit("\n"))), "").alias("text"),
        F.size("pages").cast("int").alias("n_pages"),
    )


def words(text_col: str) -> F.Column:
    """Maximal runs of non-white-space characters (Unicode white space separates)."""
    return F.filter(F.split(F.col(text_col), _WHITE_SPACE, -1), lambda w: F.length(w) > 0)


def chunk_words(docs: DataFrame, size: int = 100) -> DataFrame:
    """Consecutive ``size``-word chunks joined by single spaces; the last keeps the tail."""
    w = docs.select("path", words("text").alias("_w"))
    n = F.size("_w")
    starts = F.when(n > 0, F.sequence(F.lit(0), F.floor((n - 1) / size).cast("int"))).otherwise(F.array())
    exploded = w.select("path", "_w", F.posexplode(starts).alias("chunk_id", "_n"))
    piece = F.slice("_w", F.col("_n") * size + 1, size)
    return exploded.select("path", F.col("chunk_id").cast("int"), F.array_join(piece, " ").alias("text"),
                           F.size(piece).cast("int").alias("n_words"))


def chunk_chars(docs: DataFrame, size: int = 1000, overlap: int = 200) -> DataFrame:
    """Chunks of ``size`` code points starting every ``size - overlap``, while the start is inside the text."""
    step = size - overlap
    n = F.length("text")
    starts = F.when(n > 0, F.sequence(F.lit(0), F.floor((n - 1) / step).cast("int"))).otherwise(F.array())
    exploded = docs.select("path", "text", F.posexplode(starts).alias("chunk_id", "_n"))
    start = F.col("_n") * step
    return exploded.select("path", F.col("chunk_id").cast("int"), start.cast("int").alias("start"),
                           F.substring(F.col("text"), start + 1, size).alias("text"))


def embedder(text_col: str, out_col: str, dim: int = EMBED_DIM) -> PipelineModel:
    """The text embedder used for both chunks and queries: hashed, L2-normalised term counts.

    Tokens are lower-cased runs of letters and digits. Equal texts get equal
    vectors; texts sharing words get a positive cosine.
    """
    tok = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim)
    norm = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0)
    return PipelineModel(stages=[tok, tf, norm])


def embed_text(df: DataFrame, text_col: str = "text", out_col: str = "embedding", dim: int = EMBED_DIM) -> DataFrame:
    """Add ``out_col`` (array<float>) embedding ``text_col``; runs in the JVM, no Python per row."""
    model = embedder(text_col, out_col, dim)
    out = model.transform(df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(""))))
    return out.withColumn(out_col, vector_to_array("_vec", "float32")).drop("_tokens", "_tf", "_vec")


def persistent(embedder: Embedder, attempts: int = 3, wait: float = 3.0) -> Embedder:
    """``embedder``, called up to ``attempts`` times with ``wait`` seconds in between while it fails."""

    def embed(texts: list[str]) -> list[list[float]]:
        for attempt in range(1, attempts + 1):
            try:
                return embedder(texts)
            except Exception:
                if attempt == attempts:
                    raise
                time.sleep(wait)

    return embed


def embed_by(df: DataFrame, embedder: Embedder, text_col: str = "text", out_col: str = "embedding") -> DataFrame:
    """Add ``out_col`` (array<float>) with the vectors that the caller's function gives for ``text_col``."""

    @F.pandas_udf("array<float>")
    def vectors(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = embedder(batch.to_list()) if len(batch) else []
            if len(found) != len(batch):
                raise ValueError(f"the embedder gave {len(found)} vectors for {len(batch)} texts")
            yield pd.Series([[float(x) for x in vector] for vector in found], dtype=object)

    return df.withColumn(out_col, vectors(text_col))


def build_policy_index(docs: DataFrame, embedder: Embedder | None = None) -> DataFrame:
    """Titled 100-word chunks with one embedding each: (path, source, chunk_id, text, embedding)."""
    chunks = chunk_words(docs).select("path", source_title("path").alias("source"), "chunk_id", "text")
    return embed_text(chunks) if embedder is None else embed_by(chunks, embedder)
