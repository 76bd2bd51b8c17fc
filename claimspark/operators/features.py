"""Gold tables: claims joined to their dimensions, and per-claim features.

Group features (per provider, diagnosis and patient) are aggregated first and
joined back by key. Aggregating before the join keeps a partial aggregate per
map task, so the provider that holds a tenth of all claims costs one row per
task rather than one task holding all its claims; adaptive execution splits
that provider's skewed partition on the claim side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.columns import cost_ratio, high_cost_flag, severity_score
from claimspark.operators.cleaning import CODE_ROWS_BOUND, UNKNOWN_TEXT
from claimspark.operators.common import broadcast_if_small

GOLD_BASE_COLUMNS = (
    "claim_id", "patient_id", "provider_id", "diagnosis_code", "procedure_code", "billed_amount",
    "date", "denial_flag", "doctor_name", "specialty", "location", "category", "severity",
    "average_cost", "expected_cost",
)
GOLD_FEATURE_COLUMNS = GOLD_BASE_COLUMNS + (
    "billed_vs_avg_cost", "high_cost_flag", "provider_claim_count", "provider_risk_score",
    "diagnosis_count", "claim_frequency", "severity_score",
)


def cost_benchmarks(costs: DataFrame) -> DataFrame:
    """Mean average cost and mean expected cost per procedure code."""
    return costs.groupBy("procedure_code").agg(
        F.avg("average_cost").alias("average_cost"),
        F.avg("expected_cost").alias("expected_cost"),
    )


def cost_benchmarks_by_region(costs_by_region: DataFrame) -> DataFrame:
    """Cross-region benchmark over one cost row per (procedure, region)."""
    return costs_by_region.groupBy("procedure_code").agg(
        F.avg("average_cost").alias("average_cost"),
        F.avg("expected_cost").alias("expected_cost"),
        F.count(F.lit(1)).alias("n_regions"),
    )


def _with_dimensions(claims: DataFrame, providers: DataFrame, diagnosis: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Each claim with all columns of its provider, diagnosis and cost benchmark.

    Unmatched text becomes 'Unknown' and unmatched costs 0.0.
    """
    joined = (claims.join(providers, on="provider_id", how="left")
                    .join(diagnosis, on="diagnosis_code", how="left")
                    .join(benchmarks, on="procedure_code", how="left"))
    fills = {c: F.coalesce(F.col(c), F.lit(UNKNOWN_TEXT))
             for c in ("doctor_name", "specialty", "location", "category", "severity")}
    fills.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("average_cost", "expected_cost")})
    return joined.withColumns(fills)


def gold_claim_base(claims: DataFrame, providers: DataFrame, diagnosis: DataFrame,
                    benchmarks: DataFrame) -> DataFrame:
    """Left-join each silver claim to its provider, diagnosis and cost benchmark.

    Unmatched text becomes 'Unknown' and unmatched costs 0.0. Claim columns
    are unchanged; the dimensions have one row per key, so no claim is
    repeated.
    """
    if "_rescued_data" in claims.columns:
        claims = claims.drop("_rescued_data")
    prov = providers.select("provider_id", "doctor_name", "specialty", "location")
    diag = diagnosis.select("diagnosis_code", "category", "severity")
    cost = benchmarks.select("procedure_code", "average_cost", "expected_cost")
    return _with_dimensions(claims, prov, diag, cost).select(*GOLD_BASE_COLUMNS)


def provider_stats(base: DataFrame) -> DataFrame:
    """Claims per provider and the share denied, to 4 places.

    Unlabelled claims count in the denominator; a provider with no labelled
    claim gets a null score.
    """
    return base.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("provider_claim_count"),
        F.round(F.try_divide(F.sum("denial_flag").cast("double"), F.count(F.lit(1))), 4)
         .alias("provider_risk_score"),
    )


def diagnosis_counts(base: DataFrame) -> DataFrame:
    """Claims per diagnosis code, 'UNKNOWN' and '' included."""
    return base.groupBy("diagnosis_code").agg(F.count(F.lit(1)).alias("diagnosis_count"))


def patient_frequency(base: DataFrame) -> DataFrame:
    """Claims per patient over all time."""
    return base.groupBy("patient_id").agg(F.count(F.lit(1)).alias("claim_frequency"))


def gold_claim_features(base: DataFrame) -> DataFrame:
    """Add cost ratio, high-cost flag, provider, diagnosis and patient counts and severity score.

    Diagnosis codes are few, so their counts are computed first and broadcast;
    the claims are shuffled by provider and patient only.
    """
    by_diagnosis = broadcast_if_small(diagnosis_counts(base).checkpoint(eager=True), CODE_ROWS_BOUND)
    feats = (base
             .join(provider_stats(base), on="provider_id", how="left")
             .join(by_diagnosis, on="diagnosis_code", how="left")
             .join(patient_frequency(base), on="patient_id", how="left"))
    return _with_scores(feats)


def _with_scores(claims: DataFrame) -> DataFrame:
    return claims.withColumns({
        "billed_vs_avg_cost": cost_ratio("billed_amount", "average_cost"),
        "high_cost_flag": high_cost_flag("billed_amount", "average_cost"),
        "severity_score": severity_score("severity"),
    }).select(*GOLD_FEATURE_COLUMNS)


def features_of_silver(claims: DataFrame, providers: DataFrame, diagnosis: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """The rows of :func:`gold_claim_features`, straight from the silver tables.

    Counts of providers and diagnoses are joined to those tables first. So
    claims are shuffled once by patient, while they have few columns, and
    once by provider. ``claims`` are read several times. The other side of
    each shuffle has one row for each key and is hashed, so claims aren't sorted.
    """
    by_provider = provider_stats(claims).join(providers, on="provider_id", how="left")
    by_diagnosis = diagnosis_counts(claims).join(diagnosis, on="diagnosis_code", how="left").checkpoint(eager=True)
    counted = claims.join(patient_frequency(claims).hint("shuffle_hash"), on="patient_id", how="left")
    return _with_scores(_with_dimensions(counted, by_provider.hint("shuffle_hash"),
                                         broadcast_if_small(by_diagnosis, CODE_ROWS_BOUND), benchmarks))


def claim_trends(base: DataFrame) -> DataFrame:
    """Monthly claims, billed totals and denials per provider; undated claims left out."""
    return (base.filter(F.col("date").isNotNull())
                .groupBy(F.trunc("date", "month").alias("month"), "provider_id")
                .agg(F.count(F.lit(1)).alias("claims"),
                     F.sum("billed_amount").alias("total_billed"),
                     F.avg("billed_amount").alias("avg_billed"),
                     F.count_if(F.col("denial_flag") == 1).alias("denied")))
