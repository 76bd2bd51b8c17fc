"""Group features of gold claims, and how the claims are moved for them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from claimspark.operators.features import cost_benchmarks, features_of_silver, gold_claim_base, gold_claim_features
from claimspark.plans.layers import build_silver


def test_claims_are_not_shuffled_by_diagnosis(spark):
    rows = [(f"c{i}", f"p{i % 9}", f"d{i % 4}", "UNKNOWN" if i % 3 else f"A{i % 5}", i % 2) for i in range(90)] + [("none", "p1", "d1", None, None)]
    base = spark.createDataFrame(rows, "claim_id string, patient_id string, provider_id string, diagnosis_code string, denial_flag int") \
        .withColumns({"procedure_code": F.lit("X"), "billed_amount": F.lit(10.0), "date": F.lit("2024-01-02").cast("date"),
                      "doctor_name": F.lit("N"), "specialty": F.lit("S"), "location": F.lit("L"), "category": F.lit("C"),
                      "severity": F.lit("High"), "average_cost": F.lit(4.0), "expected_cost": F.lit(5.0)})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        features = gold_claim_features(base)
        plan = features._jdf.queryExecution().executedPlan().toString()
        found = {r["claim_id"]: (r["diagnosis_count"], r["claim_frequency"], r["provider_claim_count"]) for r in features.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 2
    patients, providers, codes = (Counter(r[i] for r in rows) for i in (1, 2, 3))
    assert found == {r[0]: (codes[r[3]] if r[3] else None, patients[r[1]], providers[r[2]]) for r in rows}


def test_claims_are_shuffled_unsorted_by_patient_and_provider_only(spark, odd_dir):
    silver = build_silver(spark, odd_dir)
    tables = (silver.claims.checkpoint(), silver.providers, silver.diagnosis, cost_benchmarks(silver.costs))
    found = features_of_silver(*tables)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2
    want = gold_claim_features(gold_claim_base(*tables))
    assert found.columns == want.columns
    assert Counter(map(str, found.collect())) == Counter(map(str, want.collect()))
