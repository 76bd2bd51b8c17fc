"""Helpers shared by the corpus operators: stored intermediate tables and word hashes."""

from __future__ import annotations

import atexit
import contextlib
import re
import uuid

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.session import shared_dir

WORD = re.compile(r"[^\W_]+")
_MADE: list[tuple[SparkSession, str]] = []


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the cluster's shared folder; its content goes when this program ends."""
    path = f"{shared_dir(spark)}/llm/{purpose}-{uuid.uuid4().hex}"
    _MADE.append((spark, path))
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage and read back: computed once, and safe from lost executors."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@atexit.register
def _remove_scratch() -> None:
    for spark, path in _MADE:
        with contextlib.suppress(Exception):  # the session may have ended before the program
            jvm = spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


#: Groups with more than one in so many rows are joined in as many parts.
LARGE, SALTS = 1000, 64


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str) -> DataFrame:
    """``rows`` joined with the row of ``groups`` that has the same ``key``; null keys match.

    ``size`` holds how many rows each group has. The rows of a large group
    are dealt to several tasks by their column ``spread``. Fewer than a
    thousand groups can be large, so their hashes are a short list.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hashed = F.xxhash64(key)
    large = hashed.isin([r[0] for r in groups.filter(F.col(size) * LARGE > total).select(hashed).collect()])
    salted = rows.withColumn("_salt", F.when(large, F.pmod(F.xxhash64(spread), F.lit(SALTS))).otherwise(0).cast("int"))
    everywhere = F.when(large, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    copies = groups.withColumn("_salt", F.explode(everywhere)).withColumnRenamed(key, "_key")
    return salted.join(copies, (F.col(key).eqNullSafe(F.col("_key"))) & (salted["_salt"] == copies["_salt"])).drop("_salt", "_key")


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``limit`` distinct words."""

    limit = 250_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def forget_words() -> None:
    """Free the remembered words at the end of a task, since later jobs use the same Python workers."""
    _HASHES.clear()


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(text: str, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``size`` words in ``text``, and how often each occurs.

    Words are runs of letters and digits, in lower case. A text of fewer
    words is one run; a text without words has none.
    """
    words = WORD.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
    return np.unique(mix64(runs), return_counts=True)
