"""Ranked lexical search: the best documents for each query, from short and long lists of matches.

Documents are dealt into shards. A shard holds, for every term of the
queries, the list of its documents that hold it. A query treats its lists in
two ways. The short ones, of rare terms, are added up term by term into one
list of partial scores. That list and the long ones are then gone through
document by document: in ranges of neighbouring documents, each list says how
much it can add at most, and a range whose lists can't lift any document
among the best so far is skipped, as is the rest of the lists once no
document of the range can get there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.common import stored
from claimspark.session import ship_package

#: Queries that are answered by one pass over the documents.
QUERIES_AT_ONCE = 2000
#: Neighbouring documents that are skipped or scored together.
RANGE = 1024
#: A list is short if it holds at most this share of the shard's documents.
SHORT = 1 / 16
#: Turns A to Z into lower case and all other ASCII characters but digits and letters into spaces.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
SHARD = "ids array<long>, lengths array<long>, spans array<int>, docs array<int>, counts array<int>"


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A to Z in lower case."""
    return text.translate(_FOLD).split()


def _shards(vocabulary: dict[bytes, int]):
    """Turn documents ``(id, content)`` into shards: for each term how many documents hold it, which, and how often."""

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, docs, numbers, counts = [], [], [], []
            for doc, content in enumerate(batch.column("content")):
                found = Counter(terms(content.as_py()))
                lengths.append(found.total())
                known = found.keys() & vocabulary.keys()
                docs.append(np.full(len(known), doc, np.int32))
                numbers += [vocabulary[t] for t in known]
                counts += [found[t] for t in known]
            if not lengths:
                continue
            numbers = np.array(numbers, np.int64)
            order = np.argsort(numbers, kind="stable")
            lists = [np.bincount(numbers, minlength=len(vocabulary)), np.concatenate(docs)[order], np.array(counts, np.int64)[order]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 *(pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in lists)],
                ["ids", "lengths", "spans", "docs", "counts"])

    return shard


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0; ties go to the smaller id."""
    some = np.flatnonzero(scores > 0)
    if len(some) > k:
        some = some[scores[some] >= np.partition(scores[some], -k)[-k]]
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


class Shard:
    """The lists of one shard, with what each of them can add at most to a document of each range."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, spans: np.ndarray, docs: np.ndarray, counts: np.ndarray,
                 n_docs: int, n_terms: int) -> None:
        self.ids, self.docs = ids, docs
        ranges = -(-len(ids) // RANGE)
        norm = 75 + 25 * lengths * n_docs // max(1, n_terms)
        self.points = 1_000_000_000 * counts // (1000 * counts + 12 * norm[docs])
        number = np.repeat(np.arange(len(spans)), spans)
        place = number * ranges + docs // RANGE
        self.most = np.zeros(len(spans) * ranges, np.int64)
        np.maximum.at(self.most, place, self.points)
        self.most = self.most.reshape(len(spans), ranges)
        self.starts = np.searchsorted(place, np.arange(len(spans) * ranges + 1))
        self.spans, self.ranges = spans, ranges

    def lists(self, number: int, at: int, ranges: int = 1) -> slice:
        """Where the documents of a term stand, from range ``at`` on."""
        first = number * self.ranges + at
        return slice(self.starts[first], self.starts[first + ranges])

    def search(self, query: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best documents for ``query``, a list of terms and their weights."""
        query = [(t, w) for t, w in query if w and self.spans[t]]
        sums = np.zeros(len(self.ids), np.int64)
        long = []
        for term, weight in query:
            if self.spans[term] <= SHORT * len(self.ids):
                some = self.lists(term, 0, self.ranges)
                sums[self.docs[some]] += weight * self.points[some]
            else:
                long.append((term, weight))
        if not long:
            best = best_of(self.ids, sums, k)
            return best, sums[best]
        # What the short lists add up to is a lower bound of the scores, so its k-th best is safe to begin with.
        least = np.partition(sums, -k)[-k] if len(sums) > k else 0
        edges = np.arange(0, len(sums), RANGE)
        bounds = np.array([weight * self.most[term] for term, weight in long])
        hopes = np.maximum.reduceat(sums, edges) + bounds.sum(axis=0)
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(self.ranges):
            if hopes[at] < max(least, 1):
                continue
            first = at * RANGE
            here = sums[first:first + RANGE].copy()
            rest = int(bounds[:, at].sum())
            for i in np.argsort(-bounds[:, at]):
                if here.max() + rest < least:
                    break
                rest -= int(bounds[i, at])
                some = self.lists(long[i][0], at)
                here[self.docs[some] - first] += long[i][1] * self.points[some]
            else:
                places, scores = np.concatenate([places, np.arange(first, first + len(here))]), np.concatenate([scores, here])
                best = best_of(self.ids[places], scores, k)
                places, scores = places[best], scores[best]
                if len(scores) == k:
                    least = max(least, scores[-1])
        return places, scores


def _ranked(queries: list[list[tuple[int, int]]], n_docs: int, n_terms: int, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                columns = (np.asarray(column[row].values) for column in batch.columns)
                ids, lengths, spans, docs, counts = (column.astype(np.int64) for column in columns)
                shard = Shard(ids, lengths, spans, docs, counts, n_docs, n_terms)
                found = [shard.search(query, k) for query in queries]
                number = np.repeat(np.arange(len(queries)), [len(places) for places, _ in found])
                places, scores = (np.concatenate([f[i] for f in found]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids[places]), pa.array(scores)], ["query", "id", "score"])

    return rank


def _answers(texts: DataFrame, items: list, id_type: str, k: int) -> DataFrame:
    """``(item, rank, id, score)`` for some queries, given as rows of ``item`` and ``content``."""
    spark = texts.sparkSession
    asked = [Counter(terms(item["content"])) for item in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    shards = stored(texts.mapInArrow(_shards(vocabulary), SHARD), "shards")
    held = F.filter("lengths", lambda n: n > 0)
    total = shards.agg(F.sum(F.size(held)).alias("docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms")).first()
    n_docs, n_terms = total["docs"] or 0, total["terms"] or 0
    held_by = {r["term"]: r["df"] for r in shards.select(F.posexplode("spans").alias("term", "n"))
               .groupBy("term").agg(F.sum("n").alias("df")).filter("df > 0").collect()}
    weight = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for i, df in held_by.items()}
    queries = [[(vocabulary[t], times * weight[vocabulary[t]]) for t, times in counts.items() if vocabulary[t] in weight]
               for counts in asked]
    names = spark.createDataFrame([(i, item["item"]) for i, item in enumerate(items)], f"query long, item {id_type}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (shards.mapInArrow(_ranked(queries, n_docs, n_terms, k), "query long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item", "rank", "id", "score"))


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each query with a score above 0.

    Rare terms weigh more, and repeats in a document count less and less,
    the longer the document. Ties go to the smaller id. A null or empty text
    has no terms. Queries that repeat an id count once, with the text that
    comes first in order. Rows of ``docs`` that repeat an id are documents of
    their own. Document ids are whole numbers. Queries pass the driver in
    blocks; each block is one pass over all documents.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("content"))
    asked = queries.groupBy(F.col(item_id).alias("item")).agg(F.min(item_text).alias("text")) \
        .select("item", F.coalesce("text", F.lit("")).cast("binary").alias("content"))
    id_type = asked.schema["item"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item {id_type}, rank int, id long, score long")
    for items in batched(asked.toLocalIterator(), QUERIES_AT_ONCE):
        found = found.union(_answers(texts, list(items), id_type, k))
    return found.select(F.col("item").alias(item_id), "rank", F.col("id").alias(doc_id), "score")
