"""The claim cleaning, gold and rule jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from claimspark.plans import claims, claims_sql
from tests.compare import assert_same, duck

CASES = [
    ("silver_claims", claims.silver_claims, claims_sql.SILVER_CLAIMS_SQL),
    ("silver_providers", claims.silver_providers, claims_sql.SILVER_PROVIDERS_SQL),
    ("silver_diagnosis", claims.silver_diagnosis, claims_sql.SILVER_DIAGNOSIS_SQL),
    ("silver_costs", claims.silver_costs, claims_sql.SILVER_COSTS_SQL),
    ("cost_benchmarks", claims.cost_benchmarks, claims_sql.COST_BENCHMARKS_SQL),
    ("cost_benchmarks_by_region", claims.cost_benchmarks_by_region, claims_sql.COST_BENCHMARKS_BY_REGION_SQL),
    ("gold_claim_base", claims.gold_claim_base, claims_sql.GOLD_CLAIM_BASE_SQL),
    ("gold_claim_features", claims.gold_claim_features, claims_sql.GOLD_CLAIM_FEATURES_SQL),
    ("provider_stats", claims.provider_stats, claims_sql.PROVIDER_STATS_SQL),
    ("diagnosis_counts", claims.diagnosis_counts, claims_sql.DIAGNOSIS_COUNTS_SQL),
    ("patient_frequency", claims.patient_frequency, claims_sql.PATIENT_FREQUENCY_SQL),
    ("rule_failures", claims.rule_failures, claims_sql.RULE_FAILURES_SQL),
    ("rule_failure_counts", claims.rule_failure_counts, claims_sql.RULE_FAILURE_COUNTS_SQL),
    ("claim_precheck", claims.claim_precheck, claims_sql.CLAIM_PRECHECK_SQL),
    ("claim_trends", claims.claim_trends, claims_sql.CLAIM_TRENDS_SQL),
    ("orphan_references", claims.orphan_references, claims_sql.ORPHAN_REFERENCES_SQL),
    ("billing_outliers", claims.billing_outliers, claims_sql.BILLING_OUTLIERS_SQL),
    ("null_audit", claims.null_audit, claims_sql.NULL_AUDIT_SQL),
    ("expectation_counts", claims.expectation_counts, claims_sql.EXPECTATION_COUNTS_SQL),
    ("code_collisions", claims.code_collisions, claims_sql.CODE_COLLISIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_precheck_matches_sql_sf001(spark, sf01):
    assert_same(claims.claim_precheck(spark, sf01), duck(sf01), claims_sql.CLAIM_PRECHECK_SQL)
