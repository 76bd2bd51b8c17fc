"""A policy index that follows a stream of files.

Every micro-batch adds the chunks of its files, and a list of these files, in
folders of its own. The index is what the latest listing of each file points
to, so a file that arrives again replaces all its earlier chunks, even if it
has none left. A file is listed only after its chunks are written: a run that
fails half-way leaves no trace in the index, and the same batch, done again
after a restart, replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from claimspark.operators.retrieval import POLICY_SUFFIX, Embedder, Extractor, build_policy_index, load_documents, persistent

LISTING = "path string, batch bigint"
INDEX = "path string, source string, chunk_id int, text string, embedding array<float>"


def sync_policy_index(files: DataFrame, index_dir: str, checkpoint_dir: str, extractor: Extractor | None = None,
                      embedder: Embedder | None = None, attempts: int = 3, wait: float = 3.0) -> None:
    """Bring the index below ``index_dir`` up to date with all files of the stream that have arrived, then return.

    ``files`` is a stream of ``(path, modificationTime, content)``, as a
    binary file source gives it. Of rows for one path in a micro-batch, the
    last modified counts. ``extractor`` and ``embedder`` are the caller's
    functions; a failing embedder is tried ``attempts`` times in all, ``wait``
    seconds apart, and then fails the run.
    """
    embed = None if embedder is None else persistent(embedder, attempts, wait)

    def add(batch: DataFrame, number: int) -> None:
        row = F.struct("modificationTime", "content")
        latest = batch.filter(F.col("path").endswith(POLICY_SUFFIX)).groupBy("path").agg(F.max(row).alias("f")).select("path", "f.content")
        chunks = build_policy_index(load_documents(latest, extractor=extractor), embed)
        chunks.write.mode("overwrite").parquet(f"{index_dir}/chunks/batch={number}")
        latest.select("path").write.mode("overwrite").parquet(f"{index_dir}/files/batch={number}")

    query = files.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def read_policy_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The chunks of the latest version of every file: (path, source, chunk_id, text, embedding)."""
    try:
        files = spark.read.schema(LISTING).parquet(f"{index_dir}/files")
    except AnalysisException:  # no batch has been completed yet
        return spark.createDataFrame([], INDEX)
    latest = files.groupBy("path").agg(F.max("batch").alias("batch"))
    chunks = spark.read.schema(f"{INDEX}, batch bigint").parquet(f"{index_dir}/chunks")
    return chunks.join(latest, ["path", "batch"]).drop("batch")
