"""Denial-risk models: category vocabulary, training frame, split, training,
scoring and holdout metrics, all on Spark MLlib.

The served model is one ``PipelineModel``: a ``StringIndexerModel`` that
carries the category vocabulary (alphabetical, unseen and null values sharing
one extra index), a cast that makes the indexes plain numbers, a
``VectorAssembler`` and a ``GBTClassificationModel``. Saving the pipeline
saves the vocabulary with the trees.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.columns import risk_label
from claimspark.operators.common import running_total

CATEGORY_COLUMNS = ("specialty", "category", "location")
# The seven features of the served model, in vector order.
SERVED_FEATURES = ("billed_amount", "billed_vs_avg_cost", "high_cost_flag", "severity_score",
                   "specialty_idx", "category_idx", "location_idx")
# The eleven features of the logistic baseline, in vector order.
BASELINE_FEATURES = ("billed_amount", "billed_vs_avg_cost", "high_cost_flag", "provider_claim_count",
                     "provider_risk_score", "diagnosis_count", "claim_frequency", "severity_score",
                     "specialty_idx", "category_idx", "location_idx")
ZERO_FILLED = ("diagnosis_count", "provider_risk_score", "billed_vs_avg_cost", "claim_frequency")
LABEL = "denial_flag"
SPLIT_SEED = 42
TEST_SHARE = 0.30
GBT_PARAMS = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1, "lossType": "logistic"}
# Amounts with a value for almost every claim, and how many values the trees tell apart.
AMOUNTS = ("billed_amount", "billed_vs_avg_cost")
AMOUNT_VALUES = 32
# Rows that one task learns from, so that small tables don't pay for many tasks at every level of every tree.
ROWS_A_TASK = 1 << 16
LOGISTIC_PARAMS = {"maxIter": 100}


def labelled(features: DataFrame) -> DataFrame:
    return features.filter(F.col(LABEL).isNotNull())


def category_vocabulary(features: DataFrame) -> DataFrame:
    """Distinct specialty, category and location values of labelled claims, indexed alphabetically.

    Only distinct values are ranked, so the window sees at most a few
    thousand rows per column however many claims there are.
    """
    rows = labelled(features)
    parts = [rows.select(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    distinct = values.filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def vocabulary_labels(vocab: DataFrame) -> list[list[str]]:
    """The vocabulary as label lists in index order, one per category column (model-sized)."""
    rows = vocab.collect()
    out = []
    for c in CATEGORY_COLUMNS:
        entries = sorted((r["idx"], r["value"]) for r in rows if r["column_name"] == c)
        out.append([v for _, v in entries])
    return out


def encoder_stages(labels: Sequence[Sequence[str]]) -> list:
    """Stages mapping category text to alphabetical indexes; unseen and null share index len(labels).

    One indexer per column: a multi-column indexer would give unseen values
    the length of the longest vocabulary instead of the column's own.
    """
    indexers = [StringIndexerModel.from_labels(list(x), inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep")
                for c, x in zip(CATEGORY_COLUMNS, labels)]
    casts = ", ".join(f"CAST(_{c}_ix AS INT) AS {c}_idx" for c in CATEGORY_COLUMNS)
    drop = SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")
    return [*indexers, drop]


def fill_counts(rows: DataFrame) -> DataFrame:
    """Zero for missing counts, risk scores and cost ratios."""
    return rows.fillna(0, subset=["diagnosis_count", "claim_frequency"]) \
               .fillna(0.0, subset=["provider_risk_score", "billed_vs_avg_cost"])


def training_frame(features: DataFrame, labels: Sequence[Sequence[str]]) -> DataFrame:
    """Labelled gold claims with four counts zero-filled and category indexes added.

    The indexes come from the same encoder stages the served model uses,
    built from the vocabulary labels, so training and scoring agree.
    """
    rows = fill_counts(labelled(features))
    for stage in encoder_stages(labels):
        rows = stage.transform(rows)
    return rows.drop(*[f"_{c}_ix" for c in CATEGORY_COLUMNS])


def holdout_split(df: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
                  key: str = "claim_id") -> DataFrame:
    """Add ``split`` ('train' or 'test') as a seeded hash of the key.

    The assignment depends only on the key and seed, never on partitioning
    or row order, so a claim lands in the same split on every run.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000))
    return df.withColumn("split", F.when(bucket < F.lit(int(test_share * 1_000_000)), F.lit("test"))
                                   .otherwise(F.lit("train")))


def valid_features(cols: Sequence[str]) -> Column:
    """True when every listed feature is non-null and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def weighted_rows(rows: DataFrame) -> DataFrame:
    """All training claims as one row for each combination of features and label, with its number of claims as ``weight``.

    Each amount moves to the nearest of 32 of its quantiles. Trees split half
    way between two values, so a claim's own amount falls on the same side of
    every split as the value it was learnt with.
    """
    shares = [(i + 0.5) / AMOUNT_VALUES for i in range(AMOUNT_VALUES)]
    for c, found in zip(AMOUNTS, rows.approxQuantile(list(AMOUNTS), shares, 0.001)):
        values = sorted(set(found))
        nearest = F
        for low, high in pairwise(values):
            nearest = nearest.when(F.col(c) <= (low + high) / 2, low)
        rows = rows.withColumn(c, nearest.otherwise(values[-1]) if len(values) > 1 else F.lit(values[0]))
    return rows.groupBy([c for c in rows.columns if c != "claim_id"]).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def training_rows(rows: DataFrame) -> DataFrame:
    """The rows on few partitions.

    Training runs a job for every level of every tree, and each task sends
    statistics of all splits. So the rows are dealt over as few partitions as
    keep their tasks short, and no more than run at once.
    """
    parts = -(-rows.count() // ROWS_A_TASK)
    return rows.repartition(max(1, min(parts, rows.sparkSession.sparkContext.defaultParallelism)), *rows.columns)


def fit_boosted_trees(train: DataFrame, labels: Sequence[Sequence[str]], params: dict | None = None,
                      seed: int = SPLIT_SEED) -> PipelineModel:
    """Fit the served pipeline on all rows, which carry the raw category columns and the label."""
    p = dict(GBT_PARAMS, **(params or {}))
    # Twice as many bins as values, so that there is a split between any two.
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxBins=2 * AMOUNT_VALUES, seed=seed, **p)
    assembler = VectorAssembler(inputCols=list(SERVED_FEATURES), outputCol="features", handleInvalid="keep")
    pipeline = Pipeline(stages=[*encoder_stages(labels), assembler, gbt])
    rows = pipeline_input(train).filter(valid_features([c for c in SERVED_FEATURES if not c.endswith("_idx")]))
    weighted = weighted_rows(rows).checkpoint(eager=True)
    return pipeline.fit(training_rows(weighted).withColumn("label", F.col(LABEL).cast("double")))


def fit_logistic(train: DataFrame, params: dict | None = None) -> PipelineModel:
    """Fit the logistic baseline on the eleven features of the training frame."""
    p = dict(LOGISTIC_PARAMS, **(params or {}))
    lr = LogisticRegression(featuresCol="features", labelCol="label", **p)
    assembler = VectorAssembler(inputCols=list(BASELINE_FEATURES), outputCol="features", handleInvalid="skip")
    rows = train.filter(valid_features(BASELINE_FEATURES)).withColumn("label", F.col(LABEL).cast("double"))
    return Pipeline(stages=[assembler, lr]).fit(rows)


def pipeline_input(features: DataFrame, *keep: str) -> DataFrame:
    """The columns the served pipeline reads: key, raw categories, numeric features and label; and those to ``keep``."""
    cols = ["claim_id", *keep, *CATEGORY_COLUMNS, *[c for c in SERVED_FEATURES if not c.endswith("_idx")]]
    if LABEL in features.columns:
        cols.append(LABEL)
    return features.select(*cols)


def score_claims(features: DataFrame, model: PipelineModel, keep_features: bool = False,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Denial probability and label for every claim, with the columns to ``keep``; no claim is dropped.

    Rows with a null or NaN feature keep a null score. A claim's score
    depends only on its own row and the model.
    """
    scored = model.transform(pipeline_input(features, *keep))
    ok = valid_features(SERVED_FEATURES)
    prob = F.when(ok, vector_to_array("probability")[1])
    out = scored.withColumn("probability_raw", prob)
    cols = ["claim_id", "probability_raw", *keep]
    if keep_features:
        cols += list(SERVED_FEATURES)
    if LABEL in features.columns:
        cols.append(LABEL)
    return out.select(*cols)


def risk_columns(prob: str = "probability_raw", rounded: bool = True) -> list[Column]:
    """risk_score (rounded to 4 places unless ``rounded`` is False), risk_label and prediction."""
    label = risk_label(prob)
    score = F.round(F.col(prob), 4) if rounded else F.col(prob)
    return [score.alias("risk_score"), label.alias("risk_label"),
            F.when(label == "HIGH", F.lit("DENIED")).when(label == "LOW", F.lit("APPROVED")).alias("prediction")]


def score_counts(rows: DataFrame) -> DataFrame:
    """The rows, positives and negatives of each distinct ``score`` of rows with a 0/1 ``label``, stored.

    Rows without a score are left out after the counts are stored: a filter
    before them would run the model a second time for each row.
    """
    return rows.groupBy("score").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("pos"),
                                     F.count_if(F.col("label") == 0).alias("neg")).checkpoint(eager=True).filter(F.col("score").isNotNull())


def exact_auc(rows: DataFrame) -> float:
    """Exact ROC-AUC of ``score`` against a 0/1 ``label``; tied scores count half."""
    return _area(score_counts(rows))


def _area(per_score: DataFrame) -> float:
    """The area under the curve of :func:`score_counts`.

    A skew-safe running sum over the distinct scores gives the negatives at
    or below each score, so nothing is ordered in one task.
    """
    ranked = running_total(per_score, "neg", "score")
    agg = ranked.agg(F.sum(F.col("pos") * (F.col("_cum") - F.col("neg") * 0.5)).alias("wins"),
                     F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not agg["p"] or not agg["n"]:
        return float("nan")
    return float(agg["wins"]) / (float(agg["p"]) * float(agg["n"]))


def evaluate_scores(scored: DataFrame, score: str = "probability_raw", label: str = LABEL) -> DataFrame:
    """Exact ROC-AUC (ties count half), accuracy and support-weighted precision and recall.

    Claims are scored once: all metrics come from the stored counts of each
    distinct score.
    """
    per_score = score_counts(scored.filter(F.col(label).isNotNull())
                             .select(F.col(score).alias("score"), F.col(label).cast("double").alias("label")))
    auc = _area(per_score)
    high = F.col("score") >= 0.5

    def total(count: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(count))), F.lit(0))

    c = per_score.agg(total("rows", F.lit(True)).alias("n"), total("pos", high).alias("tp"), total("neg", high).alias("fp"),
                      total("neg", ~high).alias("tn"), total("pos", ~high).alias("fn"))
    n, tp, fp, tn, fn = (F.col(x).cast("double") for x in ("n", "tp", "fp", "tn", "fn"))
    prec1 = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    prec0 = F.coalesce(F.try_divide(tn, tn + fn), F.lit(0.0))
    rec1 = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    rec0 = F.coalesce(F.try_divide(tn, tn + fp), F.lit(0.0))
    w1 = F.try_divide(tp + fn, n)
    w0 = F.try_divide(tn + fp, n)
    return c.select(
        F.col("n").cast("bigint").alias("n"),
        F.lit(float(auc)).alias("roc_auc"),
        F.try_divide(tp + tn, n).alias("accuracy"),
        (w1 * prec1 + w0 * prec0).alias("weighted_precision"),
        (w1 * rec1 + w0 * rec0).alias("weighted_recall"),
    )


def high_risk_share_by_month(scored: DataFrame) -> DataFrame:
    """Scored and high-risk claims of each month, beside the high-risk share of the labelled test claims.

    ``scored`` holds probabilities, labels and dates. Undated claims belong
    to no month, but count in the test share. Shares of nothing are null.
    """
    is_scored = F.col("probability_raw").isNotNull()
    is_high = risk_label("probability_raw") == "HIGH"
    tested = F.col(LABEL).isNotNull() & (F.col("split") == "test")
    months = holdout_split(scored).groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count_if(is_scored).alias("scored"), F.count_if(is_high).alias("high"),
        F.count_if(is_scored & tested).alias("tested"), F.count_if(is_high & tested).alias("tested_high"))
    everything = Window.partitionBy(F.lit(0))  # one row for each month
    holdout = F.try_divide(F.sum("tested_high").over(everything).cast("double"), F.sum("tested").over(everything))
    return months.withColumn("holdout_share", holdout).filter(F.col("month").isNotNull()).select(
        "month", "scored", "high", F.try_divide(F.col("high").cast("double"), F.col("scored")).alias("high_share"), "holdout_share")


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """The served features with the boosted model's normalised importance."""
    gbt = model.stages[-1]
    imp = gbt.featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(SERVED_FEATURES)]


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
