"""Model laws: deterministic split, alphabetical vocabulary, batch-independent scores, save/load equality."""

from __future__ import annotations

import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimspark.operators import model as M
from claimspark.plans.layers import gold_features
from claimspark.session import shared_dir


@pytest.fixture(scope="module")
def gold(spark, sf001):
    return gold_features(spark, sf001).checkpoint(eager=True)


@pytest.fixture(scope="module")
def small_model(spark, gold):
    labels = M.vocabulary_labels(M.category_vocabulary(gold))
    frame = M.holdout_split(M.training_frame(gold, labels))
    model = M.fit_boosted_trees(frame.filter(F.col("split") == "train"), labels,
                                params={"maxIter": 5, "maxDepth": 3})
    return model, labels


def test_split_ignores_partitioning(spark, gold):
    a = {r["claim_id"]: r["split"] for r in M.holdout_split(gold.repartition(7)).collect()}
    b = {r["claim_id"]: r["split"] for r in M.holdout_split(gold.coalesce(1).orderBy(F.desc("claim_id"))).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert abs(share - 0.30) < 0.03


def test_vocabulary_is_alphabetical_and_dense(gold):
    vocab = M.category_vocabulary(gold).collect()
    for col in M.CATEGORY_COLUMNS:
        entries = sorted((r["idx"], r["value"]) for r in vocab if r["column_name"] == col)
        values = [v for _, v in entries]
        assert values == sorted(values, key=lambda s: s.encode("utf-8"))
        assert [i for i, _ in entries] == list(range(len(entries)))


def test_unseen_and_null_categories_share_the_extra_index(spark, small_model):
    model, labels = small_model
    df = spark.createDataFrame(
        [("u1", "Nowhere", None, labels[2][0], 10.0, 1.0, 1, 2, 0)],
        "claim_id string, specialty string, category string, location string, billed_amount double, "
        "billed_vs_avg_cost double, high_cost_flag int, severity_score int, denial_flag int")
    row = model.transform(M.pipeline_input(df)).select(*[f"{c}_idx" for c in M.CATEGORY_COLUMNS]).first()
    assert row["specialty_idx"] == len(labels[0])
    assert row["category_idx"] == len(labels[1])
    assert row["location_idx"] == 0


def test_score_does_not_depend_on_batch(gold, small_model):
    model, _ = small_model
    whole = {r["claim_id"]: r["probability_raw"] for r in M.score_claims(gold, model).collect()}
    some = gold.orderBy("claim_id").limit(25)
    for r in M.score_claims(some, model).collect():
        assert r["probability_raw"] == whole[r["claim_id"]]
    assert len(whole) == gold.count()


def test_scores_survive_save_and_load(spark, gold, small_model):
    model, _ = small_model
    path = f"{shared_dir(spark)}/test-models/{uuid.uuid4().hex}"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = {r["claim_id"]: r["probability_raw"] for r in M.score_claims(gold, model).collect()}
    b = {r["claim_id"]: r["probability_raw"] for r in M.score_claims(gold, loaded).collect()}
    assert a == b


def test_invalid_features_keep_a_null_score(spark, small_model):
    model, labels = small_model
    df = spark.createDataFrame(
        [("n1", labels[0][0], labels[1][0], labels[2][0], None, 1.0, 0, 1, 0),
         ("n2", labels[0][0], labels[1][0], labels[2][0], 5.0, float("nan"), 0, 1, 0)],
        "claim_id string, specialty string, category string, location string, billed_amount double, "
        "billed_vs_avg_cost double, high_cost_flag int, severity_score int, denial_flag int")
    got = {r["claim_id"]: r["probability_raw"] for r in M.score_claims(df, model).collect()}
    assert got == {"n1": None, "n2": None}


def test_evaluation_metrics(spark):
    rows = [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.2, 0), (0.1, 1), (0.5, 1)]
    df = spark.createDataFrame(rows, "probability_raw double, denial_flag int")
    m = M.evaluate_scores(df).first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    pairs = [(1.0 if p > q else 0.5 if p == q else 0.0) for p in pos for q in neg]
    assert abs(m["roc_auc"] - sum(pairs) / len(pairs)) < 1e-12
    pred = [(1 if s >= 0.5 else 0, y) for s, y in rows]
    assert abs(m["accuracy"] - sum(p == y for p, y in pred) / len(rows)) < 1e-12
    assert m["n"] == len(rows)


def _pairwise_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_exact_auc_matches_all_pairs(spark, parts):
    import random

    rng = random.Random(7)
    # Made-up scores on a coarse grid so that many are tied, across both labels.
    pairs = [(rng.choice([0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0]), rng.randint(0, 1)) for _ in range(300)]
    pairs += [(0.5, 1), (0.5, 0), (0.0, 0), (1.0, 1)]
    rows = spark.createDataFrame([(float(s), float(y)) for s, y in pairs], "score double, label double") \
                .repartition(parts)
    assert M.exact_auc(rows) == pytest.approx(_pairwise_auc(pairs), abs=1e-12)


def test_exact_auc_of_one_class_is_nan(spark):
    rows = spark.createDataFrame([(0.3, 1.0), (0.7, 1.0)], "score double, label double")
    assert M.exact_auc(rows) != M.exact_auc(rows)


def test_baseline_survives_a_session_that_used_observations(spark, sf001):
    from pyspark.sql import Observation

    from claimspark.plans import models as jobs

    # Streaming and observed queries initialise the session's observation
    # manager, which cannot be serialised into tasks.
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    row = jobs.train_baseline_logistic(spark, sf001).first()
    assert row["train_rows"] > 0 and 0.0 <= row["roc_auc"] <= 1.0


def test_small_tables_are_learnt_by_one_task(spark):
    rows = spark.range(1000).selectExpr("string(id) AS claim_id").repartition(8)
    assert M.training_rows(rows).rdd.getNumPartitions() == 1
    assert M.training_rows(rows).count() == 1000


def test_training_weighs_every_claim(spark):
    from claimspark.operators import shap

    # Made-up claims with an amount of their own each; costly ones are denied more often.
    made = spark.range(20_000).selectExpr(
        "string(id) AS claim_id", "'Urology' AS specialty", "'Skin' AS category", "'Fenridge' AS location",
        "100 + id * 0.37 AS billed_amount", "2.5D AS billed_vs_avg_cost", "0 AS high_cost_flag", "1 AS severity_score",
        "int(id % 3 = 0 OR id > 12345) AS denial_flag").withColumn("billed_amount", F.col("billed_amount").cast("double"))
    rows = M.weighted_rows(made)
    assert rows.count() <= 2 * M.AMOUNT_VALUES
    assert rows.agg(F.sum("weight")).first()[0] == 20_000
    path = f"{shared_dir(spark)}/test-models/{uuid.uuid4().hex}"
    M.fit_boosted_trees(made, [["Urology"], ["Skin"], ["Fenridge"]], {"maxIter": 1, "maxDepth": 2}).save(path)
    nodes = shap.read_gbt_nodes(spark, path)[0]
    left = nodes[nodes[0]["leftChild"]]
    assert nodes[0]["rawCount"] == 20_000
    # The claims themselves lie on the sides of the split that they were learnt on.
    assert left["rawCount"] == made.filter(F.col("billed_amount") <= nodes[0]["threshold"]).count()


def test_metrics_need_each_score_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def probability(i):
        calls.add(1)
        return i / 50

    scored = spark.range(50).select(probability("id").alias("probability_raw"), (F.col("id") % 3 == 0).cast("int").alias("denial_flag"))
    found = M.evaluate_scores(scored).first()
    assert found["n"] == 50 and found["accuracy"] == pytest.approx(25 / 50, abs=0.05)
    assert calls.value == 50
