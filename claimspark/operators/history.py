"""What happened before: a claim's history up to the day before it, and its earlier submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.columns import normalize_code, parse_amount, parse_iso_date, trim_id
from claimspark.operators.common import sort_key
from claimspark.operators.rules import claim_rules, rule_failures_column

# The rules that a submission can be tested on before it is joined to any other table.
SUBMISSION_RULES = (1, 2, 3, 4, 5, 9)


def _before(base: DataFrame, key: str, totals: dict[str, Column]) -> DataFrame:
    """Running ``totals`` of each ``key`` over the days before each day on which it has claims.

    Claims are added up by day first, so the running sum sees one row for
    each day of a key, however many claims a provider has.
    """
    days = base.groupBy(key, "date").agg(*[total.alias(name) for name, total in totals.items()])
    earlier = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(key, "date", *[F.sum(name).over(earlier).alias(name) for name in totals])


def earlier_days(base: DataFrame) -> DataFrame:
    """History of each gold claim from claims dated strictly before it.

    Claims of the same day, and those without a date, are in no history. A
    claim without a date has none, so all its values are null.
    """
    dated = base.filter(F.col("date").isNotNull())
    count = F.count(F.lit(1))
    providers = _before(dated, "provider_id", {"n_provider": count, "denied": F.sum("denial_flag")})
    procedures = _before(dated, "procedure_code", {"billed": F.sum("billed_amount"), "n_billed": F.count("billed_amount")})
    patients = _before(dated, "patient_id", {"n_patient": count})
    joined = (base.select("claim_id", "provider_id", "procedure_code", "patient_id", "date")
              .join(providers, ["provider_id", "date"], "left")
              .join(procedures, ["procedure_code", "date"], "left")
              .join(patients, ["patient_id", "date"], "left"))

    def counted(name: str) -> Column:
        return F.when(F.col("date").isNotNull(), F.coalesce(name, F.lit(0)).cast("bigint"))

    return joined.select(
        "claim_id", counted("n_provider").alias("provider_prior_claims"),
        F.round(F.try_divide(F.col("denied").cast("double"), F.col("n_provider")), 4).alias("provider_prior_risk_score"),
        F.try_divide("billed", "n_billed").alias("procedure_prior_avg_billed"),
        counted("n_patient").alias("patient_prior_claims"))


def resubmission_outcomes(raw: DataFrame) -> DataFrame:
    """First and last submission of every claim that was sent more than once.

    A submission is all rows of a trimmed claim_id that landed at the same
    time; the smallest by its other columns as landed (nulls last) stands for
    it. Amounts aren't imputed and no missing value is filled, so a
    submission fails the rules on what it lacks.
    """
    columns = ["patient_id", "provider_id", "diagnosis_code", "procedure_code", "billed_amount", "date"]
    rows = raw.filter(F.col("claim_id").isNotNull()).withColumn("claim_id", trim_id("claim_id"))
    sent = rows.groupBy("claim_id", "landed_at").agg(F.min(sort_key(columns)).alias("row"))
    read = {"patient_id": trim_id, "provider_id": trim_id, "diagnosis_code": normalize_code, "procedure_code": normalize_code,
            "billed_amount": parse_amount, "date": parse_iso_date}
    cleaned = sent.select("claim_id", "landed_at", *[read[c](F.col("row")[f"v{i}"]).alias(c) for i, c in enumerate(columns)])
    rules = [rule for rule in claim_rules() if rule[0] in SUBMISSION_RULES]
    outcome = F.struct("landed_at", F.col("billed_amount").alias("amount"), rule_failures_column(rules).alias("failures"))
    ends = cleaned.groupBy("claim_id").agg(F.count(F.lit(1)).alias("submissions"), F.min(outcome).alias("first"),
                                           F.max(outcome).alias("last")).filter("submissions > 1")
    return ends.select("claim_id", "submissions", *[F.col(f"{end}.{field}").alias(f"{end}_{field}")
                                                    for field in ("landed_at", "amount", "failures") for end in ("first", "last")])
