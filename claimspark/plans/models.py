"""Model jobs: vocabulary, training frame, split, training, scoring and explanation.

The served model lives in a registry folder per input folder. Jobs that need
it load the champion version (else version 1) and train and register one
first when the registry is empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.operators import model as M
from claimspark.operators import registry, shap
from claimspark.plans.layers import gold_features, publish, stored, stored_gold_features
from claimspark.session import dataset_dir, run_dir

MODEL_NAME = "boosted_trees"
BASELINE_NAME = "logistic_regression"
# Numbers of trees and their depths to compare, and the folds to compare them on.
TREE_SETTINGS = ((20, 3), (20, 6), (100, 3), (100, 6))
FOLDS = 3
# Models that are tuned at the same time: each one's many short jobs leave most of a cluster idle.
SIDE_BY_SIDE = 6
# Reason text for each served feature, in feature order.
REASONS = (
    "Billed amount is unusually high",
    "Billed amount significantly exceeds average cost",
    "Claim is flagged as high cost",
    "Severity level of the condition is high",
    "Specialty type is associated with higher denial rate",
    "Claim category has elevated risk",
    "Provider location shows elevated risk pattern",
)
TRAINING_COLUMNS = ("claim_id", "billed_amount", "billed_vs_avg_cost", "high_cost_flag", "provider_claim_count",
                    "provider_risk_score", "diagnosis_count", "claim_frequency", "severity_score",
                    "specialty_idx", "category_idx", "location_idx", "denial_flag")


def registry_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{dataset_dir(spark, source_dir)}/models/denial_model"


def _prepared(feats: DataFrame) -> tuple[list[list[str]], DataFrame]:
    """Vocabulary labels and the split training frame of gold features."""
    labels = M.vocabulary_labels(M.category_vocabulary(feats))
    return labels, M.holdout_split(M.training_frame(feats, labels))


def category_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alphabetical index of each distinct specialty, category and location of labelled claims."""
    return M.category_vocabulary(gold_features(spark, source_dir))


def training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven model inputs and the label for every labelled gold claim."""
    return _prepared(stored_gold_features(spark, source_dir))[1].select(*TRAINING_COLUMNS)


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 70/30 train/test assignment per training claim."""
    return M.holdout_split(M.labelled(gold_features(spark, source_dir))).select("claim_id", "split")


def _train_served(spark: SparkSession, source_dir: str, feats: DataFrame) -> tuple[int, DataFrame]:
    labels, frame = _prepared(feats)
    train = M.pipeline_input(frame.filter(F.col("split") == "train")).checkpoint(eager=True)
    model = M.fit_boosted_trees(train, labels)
    root = registry_dir(spark, source_dir)
    version = registry.register(spark, root, model, MODEL_NAME, M.params_json(M.GBT_PARAMS))
    test = frame.filter(F.col("split") == "test")
    metrics = M.evaluate_scores(M.score_claims(test, model)).drop("n")
    counts = frame.filter(M.valid_features([c for c in M.SERVED_FEATURES if not c.endswith("_idx")])) \
                  .groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                 F.count_if(F.col("split") == "test").alias("test_rows"))
    out = _one_row(counts, metrics)
    return version, out.select(F.lit(str(version)).alias("model_version"), "train_rows", "test_rows",
                               "roc_auc", "accuracy", "weighted_precision", "weighted_recall")


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row results side by side (an equi-join on a constant key)."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), on="_k").drop("_k")


def train_denial_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the seven-feature boosted trees, evaluate on the holdout, register as champion."""
    return _train_on(spark, source_dir, stored_gold_features(spark, source_dir))


def _train_on(spark: SparkSession, source_dir: str, feats: DataFrame) -> DataFrame:
    version, result = _train_served(spark, source_dir, feats)
    result = result.checkpoint(eager=True)
    root = registry_dir(spark, source_dir)
    result.withColumn("model_name", F.lit(MODEL_NAME)).write.mode("append").parquet(f"{root}/metrics")
    return result


def served_model(spark: SparkSession, source_dir: str, feats: DataFrame | None = None) -> tuple[PipelineModel, str]:
    """The champion model (else version 1); when none is registered, one is trained first, on ``feats`` if given."""
    root = registry_dir(spark, source_dir)
    version = registry.champion_version(spark, root)
    if version is None:
        _train_on(spark, source_dir, stored_gold_features(spark, source_dir) if feats is None else feats)
        version = registry.champion_version(spark, root)
    return registry.load(spark, root, version), registry.model_path(root, version)


def saved_model(spark: SparkSession, source_dir: str, version: int) -> tuple[PipelineModel, str]:
    """One saved model version, champion or not."""
    root = registry_dir(spark, source_dir)
    return registry.load(spark, root, version), registry.model_path(root, version)


def score_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denial probability (4 places) and HIGH/LOW label for every gold claim."""
    feats = stored_gold_features(spark, source_dir)
    model, _ = served_model(spark, source_dir, feats)
    return M.score_claims(feats, model).select("claim_id", *M.risk_columns())


def explain_scored(spark: SparkSession, scored: DataFrame, model: PipelineModel, model_path: str) -> DataFrame:
    """Add per-feature contributions and the two top reasons to scored rows that carry their features."""
    contrib = shap.feature_contributions(spark, scored, list(M.SERVED_FEATURES), model, model_path, keep=["probability_raw"])
    reasons = F.array(*[F.lit(r) for r in REASONS])
    ranked = F.array_sort(F.transform(
        F.col("contributions"), lambda v, i: F.struct((-F.abs(v)).alias("k"), i.alias("i"))))
    top = F.when(F.col("contributions").isNotNull(), ranked)
    return (contrib.withColumn("_top", top)
            .withColumn("reason_1", F.element_at(reasons, F.col("_top")[0]["i"] + 1))
            .withColumn("reason_2", F.element_at(reasons, F.col("_top")[1]["i"] + 1))
            .drop("_top"))


def explained(spark: SparkSession, source_dir: str, high_only: bool = False) -> DataFrame:
    """Scores, Shapley contributions and top reasons of every claim, or of the high-risk ones, under the champion model."""
    feats = stored_gold_features(spark, source_dir)
    model, path = served_model(spark, source_dir, feats)
    scored = M.score_claims(feats, model, keep_features=True)
    if high_only:  # stored, since a filter by score would run the model twice for each claim
        scored = stored(scored, source_dir, "scored").filter("probability_raw >= 0.5")
    return explain_scored(spark, scored, model, path)


def feature_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact tree Shapley value per claim and feature, with the bias, for every scorable claim."""
    return explained(spark, source_dir).filter(F.col("contributions").isNotNull()) \
        .select("claim_id", "contributions", "bias")


def explain_all_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and explain every claim and replace the gold_claim_explanations table."""
    out = explained(spark, source_dir).select("claim_id", *M.risk_columns(rounded=False), "reason_1", "reason_2")
    return publish(out, source_dir, "gold_claim_explanations")


def reason_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-risk claims per ordered pair of top reasons: the distinct policy searches to run."""
    return (explained(spark, source_dir, high_only=True)
            .groupBy("reason_1", "reason_2").agg(F.count(F.lit(1)).alias("claims"))
            .withColumn("query_text", F.concat_ws(". ", "reason_1", "reason_2"))
            .select("reason_1", "reason_2", "query_text", "claims"))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The served features by normalised split-gain importance, rank 1 highest."""
    model, _ = served_model(spark, source_dir)
    rows = [(f, imp, i) for i, (f, imp) in enumerate(M.feature_importance(model))]
    df = spark.createDataFrame(rows, "feature string, importance double, position int")
    w = Window.orderBy(F.desc("importance"), "position")
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def evaluate_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout metrics of the served model from its unrounded scores on the test split."""
    feats = stored_gold_features(spark, source_dir)
    model, _ = served_model(spark, source_dir, feats)
    test = M.holdout_split(feats).filter(F.col("split") == "test")
    return M.evaluate_scores(M.score_claims(test, model))


def high_risk_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of claims scored high in each claim month next to the holdout share, to spot drift of the model."""
    feats = stored_gold_features(spark, source_dir)
    model, _ = served_model(spark, source_dir, feats)
    return M.high_risk_share_by_month(M.score_claims(feats, model, keep=["date"]))


def _baseline(spark: SparkSession, source_dir: str, frame: DataFrame) -> DataFrame:
    train = frame.filter(F.col("split") == "train")
    test = frame.filter(F.col("split") == "test")
    # Kept in the run folder and loaded back: a freshly fitted model holds its
    # training summary, and with it the session, which tasks cannot carry.
    path = f"{run_dir(spark, source_dir, 'baseline-model')}/model"
    M.fit_logistic(train).write().overwrite().save(path)
    model = PipelineModel.load(path)
    valid = M.valid_features(M.BASELINE_FEATURES)
    preds = model.transform(test.filter(valid)).select(
        "claim_id", F.col("denial_flag"),
        F.element_at(vector_to_array("probability"), 2).alias("probability_raw"))
    metrics = M.evaluate_scores(preds).drop("n")
    counts = frame.filter(valid).groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                               F.count_if(F.col("split") == "test").alias("test_rows"))
    return _one_row(counts, metrics)


def train_baseline_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic baseline on all eleven features with holdout metrics; leaky by construction."""
    _, frame = _prepared(stored_gold_features(spark, source_dir))
    return _baseline(spark, source_dir, frame).select(
        F.lit(BASELINE_NAME).alias("model_name"), "train_rows", "test_rows", "roc_auc", "accuracy",
        "weighted_precision", "weighted_recall", F.lit(True).alias("leaky"))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per training run (baseline and served model) on the same split, appended to the run history."""
    feats = stored_gold_features(spark, source_dir)
    _, frame = _prepared(feats)
    base = _baseline(spark, source_dir, frame).select(
        F.lit(BASELINE_NAME).alias("model_name"), F.lit(M.params_json(M.LOGISTIC_PARAMS)).alias("params"),
        F.lit(len(M.BASELINE_FEATURES)).alias("n_features"), F.lit(True).alias("leaky"),
        "roc_auc", "accuracy", "weighted_precision", "weighted_recall")
    model, _ = served_model(spark, source_dir, feats)
    served = M.evaluate_scores(M.score_claims(frame.filter(F.col("split") == "test"), model)).select(
        F.lit(MODEL_NAME).alias("model_name"), F.lit(M.params_json(M.GBT_PARAMS)).alias("params"),
        F.lit(len(M.SERVED_FEATURES)).alias("n_features"), F.lit(False).alias("leaky"),
        "roc_auc", "accuracy", "weighted_precision", "weighted_recall")
    runs = base.unionByName(served).checkpoint(eager=True)
    runs.withColumn("recorded_at", F.current_timestamp()).write.mode("append") \
        .parquet(f"{registry_dir(spark, source_dir)}/run_history")
    return runs


def backtest_denial_model(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """Holdout metrics of a model for each year, trained on all earlier years; nothing is registered.

    Vocabularies come from the earlier years too. The metrics are null where
    the training or the tested claims hold only one label.
    """
    numbers = [c for c in M.SERVED_FEATURES if not c.endswith("_idx")]
    rows = M.fill_counts(M.labelled(gold_features(spark, source_dir))).filter(F.col("date").isNotNull() & M.valid_features(numbers))
    rows = stored(M.pipeline_input(rows.withColumn("year", F.year("date")), "year"), source_dir, "backtest")
    years = rows.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), F.min(M.LABEL).alias("low"), F.max(M.LABEL).alias("high"))
    years = sorted(years.collect(), key=lambda r: r["year"])
    out = []
    for i, tested in enumerate(years[1:], 1):
        before = years[:i]
        metrics = [None] * 4
        if min(r["low"] for r in before) < max(r["high"] for r in before) and tested["low"] < tested["high"]:
            train = rows.filter(F.col("year") < tested["year"])
            model = M.fit_boosted_trees(train, M.vocabulary_labels(M.category_vocabulary(train)), params)
            scored = M.score_claims(rows.filter(F.col("year") == tested["year"]), model)
            found = M.evaluate_scores(scored).first()
            metrics = [found[m] for m in ("roc_auc", "accuracy", "weighted_precision", "weighted_recall")]
        out.append((tested["year"], sum(r["rows"] for r in before), tested["rows"], *metrics))
    return spark.createDataFrame(out, "test_year int, train_rows bigint, test_rows bigint, roc_auc double, accuracy double, "
                                      "weighted_precision double, weighted_recall double")


def tune_denial_model(spark: SparkSession, source_dir: str, settings: Sequence[tuple[int, int]] = TREE_SETTINGS) -> DataFrame:
    """Compare ``settings`` (trees, depth) by three-fold cross-validation and save the best as a candidate version.

    Folds depend on the claim alone, and vocabularies come from the folds
    trained on. A test counts only if the rows trained on and those tested
    both hold both labels; without any such test no setting is best and
    nothing is saved. Ties go to fewer trees, then to less depth. The
    champion stays.
    """
    numbers = [c for c in M.SERVED_FEATURES if not c.endswith("_idx")]
    rows = M.holdout_split(M.fill_counts(M.labelled(gold_features(spark, source_dir)))).filter(M.valid_features(numbers))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "claim_id"), F.lit(FOLDS)).cast("int")
    rows = stored(M.pipeline_input(rows.withColumn("fold", fold), "split", "fold"), source_dir, "tuning")
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    labels = {r["fold"]: set(r["labels"]) for r in train.groupBy("fold").agg(F.collect_set(M.LABEL).alias("labels")).collect()}

    def fitted(part: DataFrame, trees: int, depth: int) -> PipelineModel:
        vocabulary = M.vocabulary_labels(M.category_vocabulary(part))
        return M.fit_boosted_trees(part, vocabulary, {"maxIter": trees, "maxDepth": depth})

    def area(tested: int, trees: int, depth: int) -> float:
        model = fitted(train.filter(F.col("fold") != tested), trees, depth)
        return M.evaluate_scores(M.score_claims(train.filter(F.col("fold") == tested), model)).first()["roc_auc"]

    counted = [f for f in labels if len(labels[f]) == 2 and len(set().union(*(labels[o] for o in labels if o != f))) == 2]
    # The longest runs come first, so that none of them is left to the end.
    runs = [(f, trees, depth) for trees, depth in sorted(settings, reverse=True) for f in counted]
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        areas = list(pool.map(inheritable_thread_target(spark)(lambda run: area(*run)), runs))
    means = {s: sum(a for a, run in zip(areas, runs) if run[1:] == s) / len(counted) if counted else None for s in map(tuple, settings)}
    best = min(means, key=lambda s: (-means[s], *s)) if counted else None
    version = holdout = None
    if best:
        model = fitted(train, *best)
        params = dict(M.GBT_PARAMS, maxIter=best[0], maxDepth=best[1])
        version = str(registry.register(spark, registry_dir(spark, source_dir), model, MODEL_NAME, M.params_json(params), champion=False))
        holdout = M.evaluate_scores(M.score_claims(test, model)).first()["roc_auc"]
        holdout = None if math.isnan(holdout) else holdout
    found = [(*s, mean, s == best, *((version, holdout) if s == best else (None, None))) for s, mean in means.items()]
    return spark.createDataFrame(found, "trees int, depth int, mean_roc_auc double, best boolean, candidate_version string, "
                                        "holdout_roc_auc double")
