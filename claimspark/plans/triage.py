"""Claim triage jobs: screen every claim, answer logged requests, export results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import model as M
from claimspark.operators import policy, registry, requests, rules, triage
from claimspark.plans import models
from claimspark.plans.layers import gold_base, gold_features, publish, raw, stored, stored_gold_features
from claimspark.plans.retrieval import policy_hits
from claimspark.session import run_dir
from claimspark.sources.landed import csv_options, restore_empty


def triage_frame(spark: SparkSession, source_dir: str, feats: DataFrame, version: int | None = None) -> DataFrame:
    """Triage results for every claim of ``feats``, by the champion or the model ``version``; only high-risk claims are explained."""
    checked = rules.check_rules(feats)
    failed = triage.rule_fail_results(checked.filter(F.col("n_failures") > 0))
    model, path = models.served_model(spark, source_dir, feats) if version is None else models.saved_model(spark, source_dir, version)
    scored = stored(M.score_claims(checked.filter(F.col("n_failures") == 0), model, keep_features=True), source_dir, "scored")
    low = triage.low_risk_results(scored.filter(F.col("probability_raw") < 0.5))
    explained = models.explain_scored(spark, scored.filter(F.col("probability_raw") >= 0.5), model, path)
    high = triage.high_risk_results(policy.attach_policy(explained, policy_hits(spark, source_dir)))
    return triage.with_recommendations(failed.unionByName(low).unionByName(high))


def triage_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Triage results for every gold claim."""
    return triage_frame(spark, source_dir, stored_gold_features(spark, source_dir))


def claim_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Screen every gold claim and replace the triage result table."""
    return publish(triage_results(spark, source_dir), source_dir, "claim_triage_results")


def claim_triage_by_version(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Screen every gold claim with the model version of this ``name``, to compare it with the champion.

    An unknown name is an error. Neither the champion nor the published
    triage results change.
    """
    version = registry.named_version(spark, models.registry_dir(spark, source_dir), name)
    results = triage_frame(spark, source_dir, stored_gold_features(spark, source_dir), version)
    return results.select(F.lit(name).alias("model_version"), *triage.RESULT_COLUMNS)


def remediation_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's flagged claims, numbered by the money at risk."""
    feats = stored_gold_features(spark, source_dir)
    return triage.remediation_worklist(triage_frame(spark, source_dir, feats), feats)


def recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return triage_results(spark, source_dir).select("claim_id", "ai_recommendation")


def generated_recommendations(spark: SparkSession, source_dir: str, generator: triage.Generator) -> DataFrame:
    """The full triage's recommendations, with notes by the caller's text generator for all flagged claims."""
    return triage.generated_recommendations(stored(triage_results(spark, source_dir), source_dir, "triage"), generator)


def remediation_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    return triage.remediation_prompts(triage_results(spark, source_dir))


def provider_risk_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider: claims failing rules, scoring high and scoring low in the full triage."""
    feats = stored_gold_features(spark, source_dir)
    results = triage_frame(spark, source_dir, feats)
    joined = results.select("claim_id", "status").join(feats.select("claim_id", "provider_id"), on="claim_id")
    agg = joined.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("status") == "rule_fail").alias("rule_fail"),
        F.count_if(F.col("status") == "high").alias("high"),
        F.count_if(F.col("status") == "low").alias("low"))
    return agg.withColumn("high_share", F.try_divide(F.col("high").cast("double"), F.col("high") + F.col("low")))


def export_results_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write triage results as JSON lines (nulls and arrays kept) and return them read back."""
    out = run_dir(spark, source_dir, "export-json")
    triage_results(spark, source_dir).write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return spark.read.schema(triage.RESULT_SCHEMA).json(out)


def export_results_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the nine display columns as quoted CSV and return them read back."""
    out = run_dir(spark, source_dir, "export-csv")
    triage.export_csv_frame(triage_results(spark, source_dir)).write.mode("overwrite") \
        .option("header", "true").option("quoteAll", "true").option("escape", '"').csv(out)
    back = spark.read.options(**csv_options(rescue=False)).csv(out)
    return restore_empty(back, back.columns)


def requested_claim_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.requested_claim_ids(raw(spark, source_dir, "api_requests"))


def request_id_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests whose uploaded file has no claim_id column or no IDs, with the error."""
    return requests.request_errors(raw(spark, source_dir, "api_requests"))


def resolve_requested_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = requests.requested_claim_ids(raw(spark, source_dir, "api_requests"))
    return requests.resolve_requested(ids, gold_features(spark, source_dir))


def triage_requests_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    feats = stored_gold_features(spark, source_dir)
    results = triage_frame(spark, source_dir, feats)
    ids = requests.requested_claim_ids(raw(spark, source_dir, "api_requests"))
    return requests.answer_requests(ids, feats.select("claim_id"), results)


def triage_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Triage rows for each distinct claim ID of every logged request."""
    return triage_requests_frame(spark, source_dir)


def result_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return triage.result_summary(triage_requests_frame(spark, source_dir))


def audit_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Security audit rows for every received request; appended to the audit event table."""
    events = requests.audit_requests(raw(spark, source_dir, "api_requests"))
    return requests.append_audit(events, source_dir, "requests")


def audit_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Security audit rows for every finished request with outcome counts; appended to the audit table."""
    reqs = raw(spark, source_dir, "api_requests")
    summary = triage.result_summary(triage_requests_frame(spark, source_dir))
    events = requests.audit_responses(reqs, summary)
    return requests.append_audit(events, source_dir, "responses")


def request_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.request_identities(raw(spark, source_dir, "api_requests"))


def claim_review_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who screened each claim through the service, when and how often."""
    return requests.claim_review_trail(raw(spark, source_dir, "api_requests"), gold_base(spark, source_dir))
