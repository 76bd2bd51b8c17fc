"""Claim cleaning, gold feature and rule-check jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import cleaning, features, history, quality, rules
from claimspark.operators.common import run_time
from claimspark.operators.expectations import counts_by_expectation, not_null, write_expected
from claimspark.plans.layers import build_silver, gold_base, gold_features, publish, raw, stored


def quarantine_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw claims lacking an ID, with reason and run time; replaces the claims quarantine table."""
    q = cleaning.quarantine_claims(raw(spark, source_dir, "claim_records"))
    return publish(q, source_dir, "quarantine_claims")


def quarantine_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider, diagnosis and cost rows lacking a mandatory field, one quarantine table per entity."""
    now = run_time(spark)
    parts = []
    for spec, table in ((cleaning.PROVIDERS, "provider_records"), (cleaning.DIAGNOSIS, "diagnosis_codes"),
                        (cleaning.COSTS, "procedure_costs")):
        q = cleaning.quarantine_entity(raw(spark, source_dir, table), spec, now)
        parts.append(publish(q, source_dir, f"quarantine_{spec.name}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned claims with exact lower-median imputation; replaces the silver claims table."""
    return publish(build_silver(spark, source_dir).claims, source_dir, "silver_claims")


def silver_claims_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned claims with approximate medians for the imputation."""
    return cleaning.silver_claims(raw(spark, source_dir, "claim_records"), exact=False)


def declarative_silver_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims cleaned over all rows, without those that then lack an ID; publishes how many failed which expectation."""
    cleaned = cleaning.silver_claims(raw(spark, source_dir, "claim_records"), all_rows=True)
    kept, counts = write_expected(cleaned, not_null(*cleaning.CLAIMS.mandatory), lambda df: stored(df, source_dir, "silver-claims"))
    publish(counts_by_expectation(spark, {"claims": counts}), source_dir, "silver_claims_dropped", "declarative")
    return kept


def silver_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.silver_providers(raw(spark, source_dir, "provider_records"))


def silver_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.silver_diagnosis(raw(spark, source_dir, "diagnosis_codes"))


def silver_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.silver_costs(raw(spark, source_dir, "procedure_costs"))


def cost_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.cost_benchmarks(cleaning.silver_costs(raw(spark, source_dir, "procedure_costs")))


def cost_benchmarks_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    costs = cleaning.silver_costs(raw(spark, source_dir, "procedure_costs"), by_region=True)
    return features.cost_benchmarks_by_region(costs)


def gold_claim_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims joined to providers, diagnosis and cost benchmarks; replaces gold_claim_base."""
    return publish(gold_base(spark, source_dir), source_dir, "gold_claim_base")


def gold_claim_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold base plus cost, provider, diagnosis, patient and severity features; replaces gold_claim_features."""
    return publish(gold_features(spark, source_dir), source_dir, "gold_claim_features")


def provider_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.provider_stats(gold_base(spark, source_dir))


def diagnosis_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.diagnosis_counts(gold_base(spark, source_dir))


def patient_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.patient_frequency(gold_base(spark, source_dir))


def claim_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.claim_trends(gold_base(spark, source_dir))


def rule_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.check_rules(gold_features(spark, source_dir)).select("claim_id", "failures", "n_failures")


def rule_failure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.rule_failure_counts(rules.check_rules(gold_features(spark, source_dir)))


def claim_precheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which claims fail pre-submission checks and why."""
    return rules.claim_precheck(gold_features(spark, source_dir))


def expectation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.expectation_counts({
        "claims": raw(spark, source_dir, "claim_records"),
        "providers": raw(spark, source_dir, "provider_records"),
        "diagnosis": raw(spark, source_dir, "diagnosis_codes"),
        "costs": raw(spark, source_dir, "procedure_costs"),
    })


def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.stage_counts([
        (cleaning.CLAIMS, raw(spark, source_dir, "claim_records")),
        (cleaning.PROVIDERS, raw(spark, source_dir, "provider_records")),
        (cleaning.DIAGNOSIS, raw(spark, source_dir, "diagnosis_codes")),
        (cleaning.COSTS, raw(spark, source_dir, "procedure_costs")),
    ])


def code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    claims = raw(spark, source_dir, "claim_records")
    return quality.code_collisions([
        ("diagnosis_codes.diagnosis_code", raw(spark, source_dir, "diagnosis_codes"), "diagnosis_code"),
        ("procedure_costs.procedure_code", raw(spark, source_dir, "procedure_costs"), "procedure_code"),
        ("claim_records.diagnosis_code", claims, "diagnosis_code"),
        ("claim_records.procedure_code", claims, "procedure_code"),
    ])


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_audit(raw(spark, source_dir, "claim_records"))


def profile_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_table(raw(spark, source_dir, "claim_records"), key="claim_id",
                                 numeric={"billed_amount": "amount", "denial_flag": "number"})


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = build_silver(spark, source_dir)
    return quality.orphan_references(silver.claims, [
        ("provider", "provider_id", silver.providers),
        ("diagnosis", "diagnosis_code", silver.diagnosis),
        ("procedure", "procedure_code", silver.costs),
    ])


def historical_claim_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gold claim's provider, procedure and patient history from the days before it."""
    return history.earlier_days(stored(gold_base(spark, source_dir), source_dir, "gold-base"))


def resubmission_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule failures and amount of the first and the last submission of claims sent more than once."""
    return history.resubmission_outcomes(raw(spark, source_dir, "claim_records"))


def billing_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims billed far outside what is usual for their procedure."""
    return quality.billing_outliers(stored(gold_base(spark, source_dir), source_dir, "gold-base"))
