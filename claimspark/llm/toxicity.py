"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

A document's features are its words and the beginnings of its words (so that
inflected forms share what they have in common), weighted by the logarithm
of their counts. One score per document, a weighted sum of its features, is
cut by ordered thresholds: ``P(grade >= k) = sigmoid(score - threshold_k)``.
All thresholds share the weights; the expected severity is the sum of these
probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm.common import WORD
from claimspark.session import ship_package

#: At most so many labelled documents of each grade are used for fitting.
LABELLED_PER_GRADE = 3000
#: Features kept by the model: those most unevenly spread over the grades.
MODEL_FEATURES = 4000
STEMS = (4, 5)
SCORE_SCHEMA = "severity double, toxic_probability double, grade int"


def features_of(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its beginnings (marked ``*``)."""
    marked = [word, *(f"{word[:size]}*" for size in STEMS if len(word) >= size)]
    return tuple(xxhash.xxh3_64_intdigest(f) for f in marked)


class SeverityModel:
    """Weights by feature hash, and the ordered thresholds between grades."""

    def __init__(self, weights: dict[int, float], thresholds: list[float]) -> None:
        self.weights, self.thresholds = weights, thresholds
        self._known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def _weighted(self, word: str) -> tuple[int, ...]:
        """The model's features of a word; nearly always none."""
        known = self._known.get(word)
        if known is None:
            if len(self._known) >= 1_000_000:
                self._known.clear()
            known = self._known[word] = tuple(f for f in features_of(word) if f in self.weights)
        return known

    def score(self, text: str | None) -> float:
        """The weighted sum over the whole text; 0 for a null or empty one."""
        found: Counter = Counter()
        for word, n in Counter(WORD.findall((text or "").lower())).items():
            for f in self._weighted(word):
                found[f] += n
        return sum(self.weights[f] * math.log1p(found[f]) for f in sorted(found))

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """One row per score: the probability of reaching grade 1, 2, ..."""
        return _sigmoid(np.asarray(scores, float)[:, None] - np.array(self.thresholds)[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, grades: np.ndarray, n_features: int,
                weight: np.ndarray, penalty: float = 1e-4, steps: int = 600, rate: float = 0.05,
                ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the weighted likelihood of ``grades`` (0, 1, ... without gaps).

    The features come as coordinates of a sparse matrix. Thresholds are kept
    in order by fitting the logarithms of their distances.
    """
    n, top = len(grades), int(grades.max())
    share = weight / weight.sum()
    w, cut = np.zeros(n_features), np.concatenate([[1.0], np.zeros(top - 1)])
    first, second = np.zeros(n_features + top), np.zeros(n_features + top)
    for step in range(1, steps + 1):
        thresholds = cut[0] + np.concatenate([[0.0], np.cumsum(np.exp(cut[1:]))])
        score = np.bincount(rows, values * w[cols], n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = _sigmoid(edges[grades] - score), _sigmoid(edges[grades + 1] - score)
        p = np.maximum(high - low, 1e-12)
        by_score = share * (1 - low - high)
        by_edge = np.bincount(grades + 1, share * high * (1 - high) / p, top + 2) \
            - np.bincount(grades, share * low * (1 - low) / p, top + 2)
        by_threshold = -by_edge[1:-1]
        tail = by_threshold[::-1].cumsum()[::-1]
        slope = np.concatenate([np.bincount(cols, values * by_score[rows], n_features) + penalty * w,
                                tail * np.concatenate([[1.0], np.exp(cut[1:])])])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
        w, cut = w - move[:n_features], cut - move[n_features:]
    return w, cut[0] + np.concatenate([[0.0], np.cumsum(np.exp(cut[1:]))])


def fit_severity(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text", grade: str = "grade",
                 per_grade: int = LABELLED_PER_GRADE, n_features: int = MODEL_FEATURES,
                 split_top: bool = False) -> SeverityModel:
    """Fit the model on labelled documents.

    ``grades`` holds document ids and whole-number grades from 0 (clean)
    up. At most ``per_grade`` documents of each grade are used, chosen by a
    hash of the id; each stands for its share of all labelled documents.
    Null grades and ids without a document are ignored. Fewer than two
    different grades give a model that finds everything clean.

    ``split_top`` is for labels that only say yes or no: the raised documents
    that a first fit scores above their median hold more toxic language and
    become grade 2 of a second fit.
    """
    ship_package(docs.sparkSession)
    given = grades.select(F.col(doc_id).alias("id"), F.col(grade).cast("int").alias("grade")).filter("grade >= 0") \
        .dropDuplicates(["id"])
    sizes = {r["grade"]: r["count"] for r in given.groupBy("grade").count().collect()}
    chosen = None
    for g in sorted(sizes):
        part = given.filter(F.col("grade") == g).orderBy(F.xxhash64("id"), "id").limit(per_grade)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return SeverityModel({}, [1.0])
    # At most per_grade rows of two numbers for each grade: small by construction.
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = [(r["grade"], r["id"], np.frombuffer(r["hashes"], np.uint64), np.frombuffer(r["counts"], np.int32))
             for r in sample.mapInPandas(_hashed_features, "id long, grade int, hashes binary, counts binary")
             .toLocalIterator()]
    found.sort(key=lambda r: (r[0], r[1]))
    levels = sorted({r[0] for r in found})
    if len(levels) < 2:
        return SeverityModel({}, [1.0])
    y = np.array([levels.index(r[0]) for r in found])
    rows = np.repeat(np.arange(len(found)), [len(r[2]) for r in found])
    hashes, counts = np.concatenate([r[2] for r in found]), np.concatenate([r[3] for r in found])
    weight = np.array([sizes[g] for g in levels], float)[y] / np.bincount(y)[y]
    vocabulary, cols = np.unique(hashes, return_inverse=True)
    kept = _telling(rows, cols, y, len(vocabulary), n_features)
    place = np.full(len(vocabulary), -1)
    place[kept] = np.arange(len(kept))
    use = place[cols] >= 0
    rows, cols, values = rows[use], place[cols[use]], np.log1p(counts[use])
    w, thresholds = fit_ordinal(rows, cols, values, y, len(kept), weight)
    if split_top:
        score = np.bincount(rows, values * w[cols], len(y))
        top = y.max()
        above = (y == top) & (score > np.median(score[y == top]))
        if above.any():
            w, thresholds = fit_ordinal(rows, cols, values, y + above, len(kept), weight)
    return SeverityModel({int(h): float(v) for h, v in zip(vocabulary[kept], w, strict=True)}, [float(t) for t in thresholds])


def _telling(rows: np.ndarray, cols: np.ndarray, y: np.ndarray, size: int, n_features: int) -> np.ndarray:
    """Features in three documents or more whose presence departs most from independence of the grade (chi-square)."""
    raised = (y > 0)[rows]
    seen, seen_raised = np.bincount(cols, minlength=size), np.bincount(cols[raised], minlength=size)
    n, share = len(y), (y > 0).mean()
    expected = seen * share
    chi = (seen_raised - expected) ** 2 / np.maximum(expected * (1 - share) * (1 - seen / (n + 1)), 1e-9)
    chi[seen < 3] = -1
    order = np.lexsort((np.arange(size), -chi))[:n_features]
    return np.sort(order[chi[order] >= 0])


def _hashed_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashes, counts = [], []
        for text in batch["text"]:
            found: Counter = Counter()
            for word, n in Counter(WORD.findall((text or "").lower())).items():
                for f in features_of(word):
                    found[f] += n
            hashes.append(np.fromiter(found.keys(), np.uint64, len(found)).tobytes())
            counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
        yield batch[["id", "grade"]].assign(hashes=hashes, counts=counts)


def severity(model: SeverityModel, text: Column) -> Column:
    """A struct for each text: expected ``severity``, ``toxic_probability`` (grade 1 or above) and likeliest ``grade``."""

    @F.pandas_udf(SCORE_SCHEMA)
    def graded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            reach = model.at_least(np.array([model.score(t) for t in batch]))
            bounds = np.hstack([np.ones((len(reach), 1)), reach, np.zeros((len(reach), 1))])
            yield pd.DataFrame({"severity": reach.sum(axis=1), "toxic_probability": reach[:, 0],
                                "grade": np.argmax(bounds[:, :-1] - bounds[:, 1:], axis=1).astype("int32")})

    return graded(text)
