"""Exact search for the highest inner products, in the three phases of a uniform threshold.

A score is the sum of partial scores, one for each list of dimensions.

1. Every list names its best candidates for each query, and their scores
   are computed. The k-th best of all of them is a cutoff that is safe: at
   least k candidates reach it.
2. A candidate that reaches the cutoff must reach an equal share of it in at
   least one list. The lists collect all candidates that do.
3. The scores of these alone are added up exactly, and the best k remain.

Queries and candidates are dealt to the cells of a grid, so that each task
holds a bounded number of both; no pair ever becomes a row unless it may be
among the best.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.common import stored
from claimspark.session import ship_package

LISTS = 2
CELL_CANDIDATES, CELL_QUERIES, QUERIES_AT_ONCE = 8192, 2048, 256
LONG = 2 ** 63 - 1


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null, or one isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as floating point if every sum of products stays exact, else as Python's unbounded integers."""
    whole = np.array(rows.tolist(), np.int64).reshape(len(rows), -1)
    small = np.abs(whole).max(initial=0) < 2 ** 22 and whole.shape[1] < 512
    return whole.astype(np.float64 if small else object)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; ties go to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _cell(k: int, final: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Phase 1, or with ``final`` phases 2 and 3, for the queries and candidates of one cell."""

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        for size, some in candidates.groupby(candidates["vector"].map(len)):
            asked = queries[queries["vector"].map(len) == size]
            ids, table = some["id"].to_numpy(), _matrix(some["vector"])
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                part = asked.iloc[at:at + QUERIES_AT_ONCE]
                block = _matrix(part["vector"])
                if object in (block.dtype, table.dtype):
                    block, table = block.astype(object), table.astype(object)
                lists = [block[:, d] @ table[:, d].T for d in np.array_split(np.arange(size), LISTS)]
                for i, (query, cutoff) in enumerate(zip(part["id"], part["cutoff"], strict=True)):
                    if final:
                        share = -np.inf if pd.isna(cutoff) else int(cutoff)
                        reach = np.flatnonzero((ids != query) & np.any([x[i] * LISTS >= share for x in lists], axis=0))
                    else:
                        others = np.flatnonzero(ids != query)
                        reach = np.unique(np.concatenate([others[_best(x[i][others], ids[others], k)] for x in lists]))
                    total = sum(x[i][reach] for x in lists)
                    for j in _best(total, ids[reach], k):
                        found.append((query, ids[reach[j]], int(max(-LONG - 1, min(LONG, total[j])))))
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    return search


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` highest inner products of each query, ties to the smaller id.

    Both tables hold a long ``id`` and an ``array<long>`` named ``vector``.
    Rows with a null vector take no part, a query isn't compared with rows
    of its own id, and vectors of different lengths have no score. Scores
    beyond a long are held at its bounds. A repeated query id counts once.
    """
    ship_package(queries.sparkSession)
    queries = queries.filter("vector is not null and id is not null").dropDuplicates(["id"]).select("id", "vector")
    candidates = candidates.filter("vector is not null and id is not null").select("id", "vector")
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = max(tasks, -(-candidates.count() // CELL_CANDIDATES))
    blocks = max(1, -(-queries.count() // CELL_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, others: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))) \
            .withColumn(others, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    table = dealt(candidates, "cell", cells, "block", blocks).groupBy("cell", "block")
    schema = "query_id long, id long, score long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def searched(asked: DataFrame, final: bool) -> DataFrame:
        return dealt(asked, "block", blocks, "cell", cells).groupBy("cell", "block").cogroup(table) \
            .applyInPandas(_cell(k, final), schema).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    heads = searched(queries.withColumn("cutoff", F.lit(None).cast("long")), final=False)
    cutoffs = heads.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    return searched(stored(queries.join(cutoffs, "id", "left"), "cutoffs"), final=True).select("query_id", "rank", "id", "score")
