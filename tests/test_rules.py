"""How claims that pass all rules are told from the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimspark.operators.rules import check_rules


def test_failures_are_counted_without_their_messages(spark):
    rows = [("ok", "p", "d", "A00", "X1", 5.0, 1.0, 1.0, 2.5), ("none", None, "", None, None, None, None, None, None), ("nan", "p", "d", "A00", "UNKNOWN", float("nan"), 1.0, 1.0, 2.5)]
    claims = spark.createDataFrame(rows, "claim_id string, patient_id string, provider_id string, diagnosis_code string, procedure_code string, "
                                         "billed_amount double, average_cost double, expected_cost double, billed_vs_avg_cost double") \
        .withColumn("date", F.when(F.col("claim_id") != "none", F.lit("2024-01-02").cast("date")))
    checked = check_rules(claims)
    assert {r["claim_id"]: (r["n_failures"], len(r["failures"])) for r in checked.collect()} == {"ok": (0, 0), "none": (9, 9), "nan": (2, 2)}
    passing = checked.filter("n_failures = 0").select("claim_id")
    assert "is missing" not in passing._jdf.queryExecution().optimizedPlan().toString()
    assert [r[0] for r in passing.collect()] == ["ok"]
