"""Every triage outcome carries the fields it promises, on the smallest table folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from claimspark.plans import claims, models, triage


@pytest.fixture(scope="module")
def results(spark, sf001):
    return triage.claim_triage(spark, sf001).cache()


def test_one_row_per_gold_claim(spark, sf001, results):
    gold = claims.gold_claim_features(spark, sf001)
    assert results.count() == gold.count()
    assert results.select("claim_id").distinct().count() == gold.count()


def test_scores_match_score_claims(spark, sf001, results):
    scores = {r["claim_id"]: r["risk_score"] for r in models.score_claims(spark, sf001).collect()}
    for r in results.filter(F.col("status") != "rule_fail").collect():
        assert r["risk_score"] == scores[r["claim_id"]]


def test_prompts_cover_failed_and_high(spark, sf001, results):
    prompts = {r["claim_id"]: r for r in triage.remediation_prompts(spark, sf001).collect()}
    for r in results.collect():
        if r["status"] == "low":
            assert r["claim_id"] not in prompts
            continue
        p = prompts[r["claim_id"]]
        assert r["claim_id"] in p["prompt"]
        if r["status"] == "rule_fail":
            assert p["kind"] == "rule_fail"
            assert all(f"- {m}" in p["prompt"].split("\n") for m in r["rule_failures"])
        else:
            assert p["kind"] == "high_risk" and r["policy_text"] in p["prompt"]


def test_summary_law(spark, sf001):
    for r in triage.result_summary(spark, sf001).collect():
        assert r["total"] == r["high"] + r["medium"] + r["low"] + r["rule_failed"]
        assert r["medium"] == 0


def test_json_export_round_trip(spark, sf001, results):
    back = triage.export_results_json(spark, sf001)
    from tests.compare import rows_of
    assert rows_of(back) == rows_of(results)
