"""Silver cleaning of the four claim entities, and their quarantine tables.

Each entity has a small spec (mandatory columns, dedup key, survivor order)
and one function that runs the chain: drop rows missing mandatory fields,
fill defaults, keep one row per key, then cast and normalise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.columns import normalize_code, parse_amount, parse_iso_date, title_case, trim_id
from claimspark.operators.common import (
    approx_median,
    broadcast_if_small,
    keep_first,
    lower_median,
    quarantine_rows,
    require_not_null,
)

UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_TEXT = "Unknown"
# Distinct procedure or diagnosis codes for which every task can hold a value each (some 60 MB).
CODE_ROWS_BOUND = 1_000_000


@dataclass(frozen=True)
class EntitySpec:
    """An entity's mandatory columns; ``clean_key`` turns the first of them into its key."""

    name: str
    mandatory: tuple[str, ...]
    clean_key: Callable[[str], Column]

    def key(self) -> Column:
        return self.clean_key(self.mandatory[0])


CLAIMS = EntitySpec("claims", ("claim_id", "patient_id", "provider_id"), trim_id)
PROVIDERS = EntitySpec("providers", ("provider_id", "doctor_name", "specialty"), trim_id)
DIAGNOSIS = EntitySpec("diagnosis", ("diagnosis_code", "category", "severity"), normalize_code)
COSTS = EntitySpec("costs", ("procedure_code", "average_cost", "expected_cost"), normalize_code)
ENTITIES = (CLAIMS, PROVIDERS, DIAGNOSIS, COSTS)

CLAIM_COLUMNS = ("claim_id", "patient_id", "provider_id", "diagnosis_code", "procedure_code",
                 "billed_amount", "date", "denial_flag")
PROVIDER_COLUMNS = ("provider_id", "doctor_name", "specialty", "location")
DIAGNOSIS_COLUMNS = ("diagnosis_code", "category", "severity")
COST_COLUMNS = ("procedure_code", "average_cost", "expected_cost", "region")


def quarantine_claims(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Raw claim rows lacking claim_id, patient_id or provider_id, all columns kept."""
    return quarantine_rows(raw, CLAIMS.mandatory, now)


def quarantine_entity(raw: DataFrame, spec: EntitySpec, now: Column | None = None) -> DataFrame:
    """Quarantined rows of a dimension as ``(entity, record JSON, reason, time)``.

    ``record`` keeps the row's original column names and values, nulls
    written as JSON null, so the three dimensions share one schema.
    """
    rec = F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"})
    q = quarantine_rows(raw, spec.mandatory, now)
    return q.select(F.lit(spec.name).alias("entity"), rec.alias("record"),
                    "quarantine_reason", "quarantine_timestamp")


def _fill_amounts(df: DataFrame, exact: bool) -> DataFrame:
    """Fill null amounts with the procedure's lower median, then the overall one.

    Medians count every row given (repeats included) and group by the raw
    procedure code; null codes never match a group. Exact medians come from
    one pass that counts the rows of each code and amount. The overall median
    is that of the amounts after the group fill: the known amounts plus each
    code's median counted once per missing amount of that code. It is a
    single value, fetched as a scalar.
    """
    with_amount = df.withColumn("_amount", parse_amount("billed_amount")).drop("billed_amount")
    if exact:
        counts = with_amount.groupBy("procedure_code", "_amount").agg(F.count(F.lit(1)).alias("_w")).checkpoint(eager=True)
        by_code = lower_median(counts, "_amount", ["procedure_code"], weight="_w")
    else:
        by_code = approx_median(with_amount, "_amount", ["procedure_code"])
    # One row per distinct raw procedure code, computed once. Joined by a broadcast, since a shuffle
    # of the claims by code would give one task all claims of a common code.
    by_code = by_code.withColumnRenamed("median", "_code_median").checkpoint(eager=True)
    filled = (with_amount.join(broadcast_if_small(by_code, CODE_ROWS_BOUND), on="procedure_code", how="left")
              .withColumn("_amount", F.coalesce("_amount", "_code_median")).drop("_code_median"))
    if exact:
        after = counts.join(by_code, on="procedure_code", how="left").select(F.coalesce("_amount", "_code_median").alias("_amount"), "_w")
        overall = lower_median(after, "_amount", weight="_w").first()
    else:
        overall = approx_median(filled, "_amount").first()
    overall_value = overall["median"] if overall is not None else None
    return filled.withColumn("_amount", F.coalesce(F.col("_amount"), F.lit(overall_value).cast("double")))


def _claim_survivors(df: DataFrame) -> DataFrame:
    """One row per trimmed claim_id: the latest landed file, then the smallest
    by the other columns in order (ascending, nulls last) on filled values."""
    order = [F.desc_nulls_last("landed_at"), *(F.asc_nulls_last(c) for c in (
        "patient_id", "provider_id", "diagnosis_code", "procedure_code", "_amount", "date", "denial_flag", "source_file", "claim_id"))]
    # Claim IDs begin alike, so rows are sorted by a hash first: most of them then compare by one number. Each task
    # keeps one row of an ID before the shuffle, however often the ID occurs.
    same_claim = Window.partitionBy(F.xxhash64("_key"), "_key").orderBy(*order)
    return (df.withColumn("_key", trim_id("claim_id")).withColumn("_place", F.row_number().over(same_claim))
              .filter("_place = 1").drop("_key", "_place"))


def _claim_output(df: DataFrame) -> DataFrame:
    return df.select(
        trim_id("claim_id").alias("claim_id"),
        trim_id("patient_id").alias("patient_id"),
        trim_id("provider_id").alias("provider_id"),
        normalize_code("diagnosis_code").alias("diagnosis_code"),
        normalize_code("procedure_code").alias("procedure_code"),
        F.col("_amount").alias("billed_amount"),
        parse_iso_date("date").alias("date"),
        F.col("denial_flag").cast("int").alias("denial_flag"),
    )


def _fill_codes(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "diagnosis_code": F.coalesce("diagnosis_code", F.lit(UNKNOWN_CODE)),
        "procedure_code": F.coalesce("procedure_code", F.lit(UNKNOWN_CODE)),
    })


def _complete(raw: DataFrame, spec: EntitySpec, all_rows: bool) -> DataFrame:
    return raw if all_rows else require_not_null(raw, spec.mandatory)


def silver_claims(raw: DataFrame, exact: bool = True, all_rows: bool = False) -> DataFrame:
    """Clean raw claims (``claim_records`` layout, with ``landed_at`` and ``source_file``).

    Drop rows missing an ID; parse amounts; fill missing amounts by
    procedure median then overall median (exact lower medians, or approximate
    with ``exact=False``); fill null codes with 'UNKNOWN'; keep one row per
    trimmed claim_id; trim IDs, normalise codes and parse the date.

    With ``all_rows``, as in all functions of this kind, rows missing a
    mandatory value aren't dropped: they count in medians and in the choice
    of one row per key, those without a key as one group. A valid claim is
    thus lost if its invalid copy survives.
    """
    kept = _complete(raw, CLAIMS, all_rows)
    filled = _fill_codes(_fill_amounts(kept, exact))
    return _claim_output(_claim_survivors(filled))


def silver_providers(raw: DataFrame, all_rows: bool = False) -> DataFrame:
    """Clean providers: drop incomplete rows, fill location, one row per trimmed ID, title-case text."""
    kept = _complete(raw, PROVIDERS, all_rows).withColumn(
        "location", F.coalesce("location", F.lit(UNKNOWN_TEXT)))
    keyed = kept.withColumn("_key", trim_id("provider_id"))
    best = keep_first(keyed, ["_key"], ["doctor_name", "specialty", "location"])
    return best.select(
        F.col("_key").alias("provider_id"),
        title_case("doctor_name").alias("doctor_name"),
        title_case("specialty").alias("specialty"),
        title_case("location").alias("location"),
    )


def silver_diagnosis(raw: DataFrame, all_rows: bool = False) -> DataFrame:
    """Clean diagnosis codes: drop incomplete rows, one row per normalised code, title-case text."""
    kept = _complete(raw, DIAGNOSIS, all_rows).withColumn("_key", normalize_code("diagnosis_code"))
    best = keep_first(kept, ["_key"], ["category", "severity"])
    return best.select(
        F.col("_key").alias("diagnosis_code"),
        title_case("category").alias("category"),
        title_case("severity").alias("severity"),
    )


def silver_costs(raw: DataFrame, by_region: bool = False, all_rows: bool = False) -> DataFrame:
    """Clean procedure costs: drop incomplete rows, fill region, normalise the code.

    By default one row per normalised code survives (the smallest by average
    cost, expected cost and region), even when a code has several regions.
    With ``by_region`` one row per code and title-cased region survives.
    """
    kept = _complete(raw, COSTS, all_rows).withColumns({
        "region": F.coalesce("region", F.lit(UNKNOWN_TEXT)),
        "_key": normalize_code("procedure_code"),
    })
    if by_region:
        kept = kept.withColumn("_region", title_case("region"))
        best = keep_first(kept, ["_key", "_region"], ["average_cost", "expected_cost", "region"])
    else:
        best = keep_first(kept, ["_key"], ["average_cost", "expected_cost", "region"])
    return best.select(
        F.col("_key").alias("procedure_code"),
        "average_cost",
        "expected_cost",
        title_case("region").alias("region"),
    )
