"""The nine pre-submission rules, evaluated as one array expression per claim."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _missing_text(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def _not_positive(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) <= F.lit(0))




def claim_rules() -> list[tuple[int, Column, str]]:
    """The nine rules as (number, condition that fails the claim, message), in output order."""
    return [
        (1, _missing_text("patient_id"), "patient_id is missing"),
        (2, _missing_text("provider_id"), "provider_id is missing"),
        (3, _missing_text("diagnosis_code"), "diagnosis_code is missing"),
        (4, F.col("procedure_code").isNull() | (F.col("procedure_code") == F.lit("UNKNOWN")),
         "procedure_code is missing or UNKNOWN"),
        (5, _not_positive("billed_amount"), "billed_amount must be greater than 0"),
        (6, _not_positive("average_cost"), "average_cost is 0 or missing"),
        (7, _not_positive("expected_cost"), "expected_cost is 0 or missing"),
        (8, _not_positive("billed_vs_avg_cost"), "billed_vs_avg_cost is invalid"),
        (9, F.col("date").isNull(), "date is missing"),
    ]


def rule_failures_column(rules: Sequence[tuple[int, Column, str]] | None = None) -> Column:
    """Messages of the failed rules, in rule order; empty when all pass."""
    rules = rules if rules is not None else claim_rules()
    return F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for _, cond, msg in rules]))


def check_rules(features: DataFrame, rules: Sequence[tuple[int, Column, str]] | None = None) -> DataFrame:
    """Add ``failures`` (messages in rule order) and ``n_failures`` to each claim."""
    rules = rules if rules is not None else claim_rules()
    # Counted without the messages, which most jobs need for few claims only.
    count = sum((F.when(cond, 1).otherwise(0) for _, cond, _ in rules), F.lit(0))
    return features.withColumns({"failures": rule_failures_column(rules), "n_failures": count})


def rule_failure_counts(failures: DataFrame) -> DataFrame:
    """Claims failing each rule (1 to 9) and any rule (0), with the total on every row.

    One pass with a conditional count per rule; the nine counts are then
    unpivoted into rows.
    """
    rules = claim_rules()
    aggs = [F.count(F.lit(1)).alias("total_claims"),
            F.count_if(F.col("n_failures") > 0).alias("r0")]
    aggs += [F.count_if(F.array_contains("failures", msg)).alias(f"r{num}") for num, _, msg in rules]
    counts = failures.agg(*aggs)
    entries = [F.struct(F.lit(0).alias("rule"), F.lit("any").alias("message"), F.col("r0").alias("failing_claims"))]
    entries += [F.struct(F.lit(num).alias("rule"), F.lit(msg).alias("message"), F.col(f"r{num}").alias("failing_claims"))
                for num, _, msg in rules]
    return (counts.select(F.explode(F.array(*entries)).alias("e"), "total_claims")
                  .select("e.rule", "e.message", "e.failing_claims", "total_claims"))


def claim_precheck(features: DataFrame) -> DataFrame:
    """Per claim: cost ratio, provider risk score, pass/rule_fail status and the failure messages."""
    checked = features.withColumn("rule_failures", rule_failures_column())
    return checked.select(
        "claim_id", "billed_vs_avg_cost", "provider_risk_score",
        F.when(F.size("rule_failures") > 0, F.lit("rule_fail")).otherwise(F.lit("pass")).alias("status"),
        "rule_failures",
    )
