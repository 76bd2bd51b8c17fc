"""Building and publishing the claim layers from a folder of raw tables.

``publish`` replaces a table of the dataset, under a name that no other
dataset uses, and returns it read back. ``stored`` writes what a job needs
several times to a folder of its own run, so it is computed once and safe
from lost executors; nothing is reused by later jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimspark.operators import cleaning, features
from claimspark.session import dataset_dir, dataset_key, shared_dir, temporary_dir
from claimspark.sources.tables import read_table, write_table


@dataclass(frozen=True)
class SilverTables:
    claims: DataFrame
    providers: DataFrame
    diagnosis: DataFrame
    costs: DataFrame


def table_location(spark: SparkSession, source_dir: str, name: str, branch: str = "") -> str:
    return f"{dataset_dir(spark, source_dir)}/tables{branch and '_' + branch}/{name}"


def database(source_dir: str, branch: str = "") -> str:
    """The catalog database of what is published for one folder of input tables; a branch has one of its own."""
    return f"claims_{dataset_key(source_dir)}{branch and '_' + branch}"


def publish(df: DataFrame, source_dir: str, name: str, branch: str = "") -> DataFrame:
    """Replace the dataset's table ``name`` with ``df`` and return it read back."""
    path = table_location(df.sparkSession, source_dir, name, branch)
    return write_table(df, database(source_dir, branch), name, path)


def stored(df: DataFrame, source_dir: str, purpose: str) -> DataFrame:
    """``df`` written to a folder of this run and read back."""
    path = temporary_dir(df.sparkSession, source_dir, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw input table; the shared folder is resolved first, since jobs checkpoint into it."""
    shared_dir(spark)
    return read_table(spark, source_dir, name)


def build_silver(spark: SparkSession, source_dir: str, exact: bool = True) -> SilverTables:
    return SilverTables(
        claims=cleaning.silver_claims(raw(spark, source_dir, "claim_records"), exact=exact),
        providers=cleaning.silver_providers(raw(spark, source_dir, "provider_records")),
        diagnosis=cleaning.silver_diagnosis(raw(spark, source_dir, "diagnosis_codes")),
        costs=cleaning.silver_costs(raw(spark, source_dir, "procedure_costs")),
    )


def gold_base_from(silver: SilverTables) -> DataFrame:
    return features.gold_claim_base(silver.claims, silver.providers, silver.diagnosis,
                                    features.cost_benchmarks(silver.costs))


def gold_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver claims joined with their dimensions."""
    return gold_base_from(build_silver(spark, source_dir))


def gold_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gold claim with its features; silver claims are stored, since the group features read them too."""
    silver = build_silver(spark, source_dir)
    return features.features_of_silver(stored(silver.claims, source_dir, "silver-claims"), silver.providers, silver.diagnosis,
                                       features.cost_benchmarks(silver.costs))


def stored_gold_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold features for jobs that read them more than once."""
    return stored(gold_features(spark, source_dir), source_dir, "gold-features")
