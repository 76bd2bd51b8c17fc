"""Privacy jobs over record accesses, patient records, role permissions and share consents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import privacy
from claimspark.plans.layers import raw, table_location


def masked_record_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return privacy.mask_by_role(raw(spark, source_dir, "record_accesses"), raw(spark, source_dir, "patient_records"),
                                raw(spark, source_dir, "role_permissions"))


def own_record_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return privacy.own_records(raw(spark, source_dir, "record_accesses"), raw(spark, source_dir, "patient_records"))


def consent_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return privacy.consent_gate(raw(spark, source_dir, "record_accesses"), raw(spark, source_dir, "share_consents"))


def disclosure_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every access, appended to the disclosure log table; returns this run's rows."""
    log = privacy.disclosure_log(raw(spark, source_dir, "record_accesses"), raw(spark, source_dir, "patient_records"),
                                 raw(spark, source_dir, "role_permissions"), raw(spark, source_dir, "share_consents"))
    path = table_location(spark, source_dir, "disclosure_log")
    run = uuid.uuid4().hex
    log.withColumn("run_id", F.lit(run)).write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.parquet(path).filter(F.col("run_id") == run).drop("run_id")


def partial_masking(spark: SparkSession, source_dir: str) -> DataFrame:
    return privacy.mask_partial(raw(spark, source_dir, "patient_records"))


def disclosure_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each patient, who has seen or received their data, which fields, when and how often."""
    permissions = raw(spark, source_dir, "role_permissions")
    log = privacy.disclosure_log(raw(spark, source_dir, "record_accesses"), raw(spark, source_dir, "patient_records"),
                                 permissions, raw(spark, source_dir, "share_consents"), "recipient")
    return privacy.disclosure_accounting(log, permissions)
