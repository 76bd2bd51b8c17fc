"""Tree Shapley values equal brute-force Shapley values and add up to the model's log-odds."""

from __future__ import annotations

import itertools
import math
import random
import uuid

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from claimspark.operators import model as M
from claimspark.operators import shap
from claimspark.session import shared_dir


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        billed = rnd.uniform(10, 5000)
        avg = rnd.uniform(50, 3000)
        sev = rnd.choice([0, 1, 2, 3])
        spec = rnd.choice(["Cardiology", "Radiology", "Urology"])
        cat = rnd.choice(["Blood", "Skin"])
        loc = rnd.choice(["Fenridge", "Larkspur", "Unknown"])
        score = billed / (avg + 1) + sev * 0.7 + (spec == "Urology") * 1.5 + rnd.gauss(0, 0.8)
        rows.append((f"C{i}", spec, cat, loc, billed, round(billed / (avg + 1), 2), int(billed > avg), sev,
                     int(score > 3.0)))
    # odd rows: a null amount, a NaN ratio and an unseen category
    rows.append(("odd-null", "Radiology", "Blood", "Fenridge", None, 1.0, 0, 1, 0))
    rows.append(("odd-nan", "Radiology", "Blood", "Fenridge", 100.0, float("nan"), 0, 1, 1))
    rows.append(("odd-unseen", "Dermatology", "Skin", "Nowhere", 900.0, 2.5, 1, 3, 1))
    return rows


SCHEMA = ("claim_id string, specialty string, category string, location string, billed_amount double, "
          "billed_vs_avg_cost double, high_cost_flag int, severity_score int, denial_flag int")


@pytest.fixture(scope="module")
def fitted(spark):
    df = spark.createDataFrame(_rows(400), SCHEMA)
    labels = [["Cardiology", "Radiology", "Urology"], ["Blood", "Skin"], ["Fenridge", "Larkspur", "Unknown"]]
    model = M.fit_boosted_trees(df.filter(~F.col("claim_id").startswith("odd")), labels,
                                params={"maxIter": 6, "maxDepth": 4})
    path = f"{shared_dir(spark)}/test-models/{uuid.uuid4().hex}"
    model.write().overwrite().save(path)
    return df, model, path


def _expectation(nodes, x, subset):
    def walk(nid):
        node = nodes[nid]
        if node["leftChild"] < 0:
            return node["prediction"]
        f = node["featureIndex"]
        if f in subset:
            return walk(node["leftChild"] if x[f] <= node["threshold"] else node["rightChild"])
        left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
        return (left["rawCount"] * walk(node["leftChild"]) + right["rawCount"] * walk(node["rightChild"])) \
            / node["rawCount"]
    return walk(0)


def _brute_force(trees, weights, x):
    m = len(x)
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                with_i = sum(2 * weights[t] * _expectation(trees[t], x, set(s) | {i}) for t in trees)
                without = sum(2 * weights[t] * _expectation(trees[t], x, set(s)) for t in trees)
                phi[i] += w * (with_i - without)
    return phi


def test_contributions_match_brute_force_and_log_odds(spark, fitted):
    df, model, path = fitted
    scored = model.transform(M.pipeline_input(df)).select(
        "claim_id", *M.SERVED_FEATURES, vector_to_array("probability")[1].alias("p"))
    out = shap.feature_contributions(spark, scored, list(M.SERVED_FEATURES), model, path)
    got = {r["claim_id"]: r for r in out.collect()}
    rows = {r["claim_id"]: r for r in scored.collect()}
    assert set(got) == set(rows)
    assert got["odd-null"]["contributions"] is None and got["odd-null"]["bias"] is None
    assert got["odd-nan"]["contributions"] is None
    trees = shap.read_gbt_nodes(spark, path)
    weights = list(model.stages[-1].treeWeights)
    checked = 0
    for cid in ["C0", "C1", "C2", "C3", "odd-unseen"]:
        r = rows[cid]
        x = [float(r[f]) for f in M.SERVED_FEATURES]
        contrib = np.array(got[cid]["contributions"])
        logit = math.log(r["p"] / (1 - r["p"]))
        assert abs(got[cid]["bias"] + contrib.sum() - logit) <= 1e-6 * max(1.0, abs(logit))
        assert np.allclose(contrib, _brute_force(trees, weights, x), atol=1e-9)
        checked += 1
    assert checked == 5


def test_unused_feature_gets_zero(spark, fitted):
    df, model, path = fitted
    trees = shap.read_gbt_nodes(spark, path)
    used = {n["featureIndex"] for t in trees.values() for n in t.values() if n["leftChild"] >= 0}
    scored = model.transform(M.pipeline_input(df)).select("claim_id", *M.SERVED_FEATURES)
    out = shap.feature_contributions(spark, scored, list(M.SERVED_FEATURES), model, path)
    for r in out.filter(F.col("contributions").isNotNull()).limit(50).collect():
        for f in range(len(M.SERVED_FEATURES)):
            if f not in used:
                assert r["contributions"][f] == 0.0


def test_leaf_table_matches_definition():
    z = np.array([0.3, 0.6, 0.25])
    table = shap.leaf_table(z)
    for p in range(8):
        o = [(p >> j) & 1 for j in range(3)]
        for i in range(3):
            others = [j for j in range(3) if j != i]
            want = 0.0
            for k in range(3):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(3 - k - 1) / math.factorial(3)
                    g = lambda S: math.prod(o[j] if j in S else z[j] for j in range(3))
                    want += w * (g(set(s) | {i}) - g(set(s)))
            assert abs(table[p, i] - want) < 1e-12


def test_a_deep_tree_takes_few_lookups_and_keeps_its_sums():
    rnd = random.Random(3)
    nodes = {}

    def grow(nid, depth, count):
        if depth == 0:
            nodes[nid] = {"leftChild": -1, "rightChild": -1, "prediction": rnd.gauss(0, 1), "rawCount": count}
            return
        nodes[nid] = {"leftChild": 2 * nid + 1, "rightChild": 2 * nid + 2, "prediction": 0.0, "rawCount": count,
                      "featureIndex": rnd.randrange(7), "threshold": rnd.random()}
        part = rnd.randint(1, 9) * count // 10
        grow(2 * nid + 1, depth - 1, part)
        grow(2 * nid + 2, depth - 1, count - part)

    grow(0, 6, 10**9)
    compiled, bias = shap.compile_trees({0: nodes}, [0.5], 7)
    assert len(compiled.tables) == 8  # for 64 leaves
    x = np.array([[rnd.random() for _ in range(7)] for _ in range(3)])
    for row, found in zip(x, shap.contributions(x, compiled)):
        assert abs(bias + found.sum() - _expectation(nodes, row, set(range(7)))) < 1e-9
        assert np.allclose(found, _brute_force({0: nodes}, [0.5], row), atol=1e-9)
