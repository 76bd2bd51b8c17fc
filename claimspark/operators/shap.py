"""Exact path-dependent tree Shapley values for Spark's gradient-boosted trees.

The method is the path-dependent TreeSHAP of Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles" (2018).
For one leaf, the conditional expectation of the tree given a feature subset
S is ``v * prod_j (o_j if j in S else z_j)`` over the distinct features j on
the leaf's path, where ``z_j`` is the share of training rows (cover) that
follow the path's conditions on j and ``o_j`` is 1 when the row meets all of
them. The leaf's Shapley values therefore depend on the row only through the
bits ``o_j``. When the model is compiled, each tree is cut into branches of up
to eight leaves, and the sums over a branch's leaves are tabulated for every
pattern of its own splits and of the conditions above it. Each bit of a pattern
depends on one feature, so an Arrow batch of claims needs one lookup for each
feature to know its patterns, and one for each branch to add up its values.

Spark's GBT probability is ``sigmoid(2 * sum_t w_t * tree_t(x))``, so
contributions are on the log-odds scale with each tree scaled by ``2 * w_t``.
The bias is the cover-weighted expected log-odds over the training rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from claimspark.session import ship_package

#: Splits between the top of a branch and its lowest leaves, at most.
BRANCH_HEIGHT = 3
#: Claims explained together, so that their patterns stay in the processor's cache.
ROWS_TOGETHER = 4096


@dataclass
class CompiledModel:
    thresholds: list[np.ndarray]  # per feature: its distinct thresholds, ascending
    bits: list[np.ndarray]        # per feature: (place among the thresholds, branch) -> its bits of the branch's pattern
    tables: list[np.ndarray]      # per branch: (pattern, feature) -> contribution


def _shapley_weights(u: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(u - k - 1) / math.factorial(u) for k in range(u)])


def leaf_table(z: np.ndarray) -> np.ndarray:
    """Shapley values of ``prod_j (o_j if j in S else z_j)`` for every bit pattern of o.

    Row p of the result is the pattern with ``o_j = (p >> j) & 1``. For
    feature i the value is ``(o_i - z_i) * sum_k w(k) e_k`` where ``e_k`` is
    the coefficient of t^k in ``prod_{j != i} (z_j + o_j t)``.
    """
    u = len(z)
    patterns = 1 << u
    bits = ((np.arange(patterns)[:, None] >> np.arange(u)[None, :]) & 1).astype(np.float64)
    weights = _shapley_weights(u)
    out = np.empty((patterns, u))
    for i in range(u):
        poly = np.ones((patterns, 1))
        for j in range(u):
            if j == i:
                continue
            grown = np.zeros((patterns, poly.shape[1] + 1))
            grown[:, :-1] += poly * z[j]
            grown[:, 1:] += poly * bits[:, j:j + 1]
            poly = grown
        out[:, i] = (bits[:, i] - z[i]) * (poly @ weights)
    return out


def branch_tops(nodes: dict[int, dict]) -> list[tuple[int, list[tuple[int, bool]]]]:
    """The top node of each branch of a tree, with the splits above it and whether the path goes left there."""
    heights: dict[int, int] = {}

    def height(nid: int) -> int:
        node = nodes[nid]
        heights[nid] = 0 if node["leftChild"] < 0 else 1 + max(height(node["leftChild"]), height(node["rightChild"]))
        return heights[nid]

    height(0)
    found, stack = [], [(0, [])]
    while stack:
        nid, path = stack.pop()
        if heights[nid] <= BRANCH_HEIGHT:
            found.append((nid, path))
        else:
            stack += [(nodes[nid]["leftChild"], [*path, (nid, True)]), (nodes[nid]["rightChild"], [*path, (nid, False)])]
    return found


def compile_branch(nodes: dict[int, dict], top: int, above: list[tuple[int, bool]], scale: float,
                   n_features: int) -> tuple[np.ndarray, list[tuple[int, list[tuple[float, bool]]]], float]:
    """A branch's table, its pattern's bits and its share of the expected value.

    A bit is a feature and the conditions ``(threshold, at or below it)``
    that a row must meet. First come the conditions above the branch, one
    bit for each feature, then the splits of the branch.
    """
    upper = list(dict.fromkeys(nodes[i]["featureIndex"] for i, _ in above))
    bits = [(f, [(nodes[i]["threshold"], left) for i, left in above if nodes[i]["featureIndex"] == f]) for f in upper]
    leaves, place, stack = [], {}, [(top, above)]
    while stack:
        nid, path = stack.pop()
        node = nodes[nid]
        if node["leftChild"] < 0:
            leaves.append((node, path))
            continue
        place[nid] = len(bits)
        bits.append((node["featureIndex"], [(node["threshold"], True)]))
        stack += [(node["leftChild"], [*path, (nid, True)]), (node["rightChild"], [*path, (nid, False)])]
    patterns = np.arange(1 << len(bits))
    table, expected = np.zeros((len(patterns), n_features)), 0.0
    for leaf, path in leaves:
        value = scale * float(leaf["prediction"])
        expected += value * float(leaf["rawCount"]) / (float(nodes[0]["rawCount"]) or 1.0)
        z: dict[int, float] = {}
        met = {f: (patterns >> k) & 1 for k, f in enumerate(upper)}
        for nid, left in path:
            node = nodes[nid]
            f, child = node["featureIndex"], nodes[node["leftChild" if left else "rightChild"]]
            z[f] = z.get(f, 1.0) * float(child["rawCount"]) / (float(node["rawCount"]) or 1.0)
            if nid in place:
                met[f] = met.get(f, 1) & (((patterns >> place[nid]) & 1) == left)
        if z:
            pattern = sum(met[f] << k for k, f in enumerate(z))
            table[:, list(z)] += value * leaf_table(np.array(list(z.values())))[pattern]
    return table, bits, expected


def read_gbt_nodes(spark: SparkSession, model_dir: str) -> dict[int, dict[int, dict]]:
    """Nodes of every tree of the saved pipeline's boosted-tree stage (model-sized); ``rawCount`` is the number of claims."""
    data = spark.read.parquet(f"{model_dir}/stages/*_GBTClassifier_*/data")
    rows = data.selectExpr(
        "treeID", "nodeData.id AS id", "nodeData.prediction AS prediction", "get(nodeData.impurityStats, 0) AS rawCount",
        "nodeData.leftChild AS leftChild", "nodeData.rightChild AS rightChild",
        "nodeData.split.featureIndex AS featureIndex", "nodeData.split.numCategories AS numCategories",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold").collect()
    trees: dict[int, dict[int, dict]] = {}
    for r in rows:
        if r["leftChild"] >= 0 and r["numCategories"] is not None and r["numCategories"] > 0:
            raise ValueError("categorical splits are not supported; features must be numeric")
        trees.setdefault(int(r["treeID"]), {})[int(r["id"])] = r.asDict()
    return trees


def compile_trees(trees: dict[int, dict[int, dict]], weights: Sequence[float], n_features: int) -> tuple[CompiledModel, float]:
    """Tables of all branches of the trees, and the bias (expected log-odds)."""
    thresholds = [np.unique([n["threshold"] for t in trees.values() for n in t.values()
                             if n["leftChild"] >= 0 and n["featureIndex"] == f]) for f in range(n_features)]
    compiled, bias = [], 0.0
    for tid in sorted(trees):
        for top, above in branch_tops(trees[tid]):
            table, bits, expected = compile_branch(trees[tid], top, above, 2.0 * weights[tid], n_features)
            bias += expected
            if bits:
                compiled.append((table, bits))
    numbers = [np.zeros((len(t) + 1, len(compiled)), np.int32) for t in thresholds]
    for b, (_, bits) in enumerate(compiled):
        for k, (f, conditions) in enumerate(bits):
            places = np.arange(len(thresholds[f]) + 1)
            met = np.all([(places <= np.searchsorted(thresholds[f], t)) == below for t, below in conditions], axis=0)
            numbers[f][:, b] |= met.astype(np.int32) << k
    return CompiledModel(thresholds, numbers, [table for table, _ in compiled]), bias


def compile_model(spark: SparkSession, model: PipelineModel, model_dir: str, n_features: int) -> tuple[CompiledModel, float]:
    """Compile the saved pipeline's trees; returns their tables and the bias (expected log-odds)."""
    return compile_trees(read_gbt_nodes(spark, model_dir), list(model.stages[-1].treeWeights), n_features)


def contributions(x: np.ndarray, model: CompiledModel) -> np.ndarray:
    """Per-row Shapley values (rows of ``x``) on the log-odds scale."""
    phi = np.zeros(x.shape)
    for start in range(0, len(x), ROWS_TOGETHER):
        some, out = x[start:start + ROWS_TOGETHER], phi[start:start + ROWS_TOGETHER]
        patterns = np.zeros((len(some), len(model.tables)), np.int32)
        for f, (thresholds, bits) in enumerate(zip(model.thresholds, model.bits, strict=True)):
            if len(thresholds):
                patterns += bits[np.searchsorted(thresholds, some[:, f])]
        for table, pattern in zip(model.tables, np.ascontiguousarray(patterns.T), strict=True):
            out += table.take(pattern, axis=0)
    return phi


def feature_contributions(spark: SparkSession, rows: DataFrame, feature_cols: list[str],
                          model: PipelineModel, model_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """``(claim_id, ...keep, contributions, bias)`` per row; rows with a null or NaN feature get nulls.

    The tables are broadcast once; executors look them up for Arrow batches
    with NumPy.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(compile_model(spark, model, model_dir, len(feature_cols)))

    def explain(batches):
        compiled, base = shared.value
        for batch in batches:
            x = np.column_stack([batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in feature_cols])
            bad = np.isnan(x).any(axis=1)
            phi = contributions(np.where(bad[:, None], 0.0, x), compiled)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(feature_cols))
            lists = pa.ListArray.from_arrays(ends, pa.array(phi.ravel()), mask=pa.array(bad))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists, pa.array(np.full(len(x), base), mask=bad)],
                                             [*kept, "contributions", "bias"])

    kept = ["claim_id", *keep]
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    needed = rows.select(*kept, *[c for c in feature_cols if c not in kept])
    return needed.mapInArrow(explain, f"{schema}, contributions array<double>, bias double")
