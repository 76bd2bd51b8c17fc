"""Reading raw input tables and writing the layer tables a job produces.

Raw inputs are Parquet files named after the entity in one folder
(``<folder>/claim_records.parquet`` ...). Layers are written as Parquet
directories, replaced on every run, and read back so that downstream steps
start from stored data instead of re-running the upstream plan.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from claimspark.session import local_path

log = logging.getLogger(__name__)

def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def table_exists(spark: SparkSession, source_dir: str, name: str) -> bool:
    path = table_path(source_dir, name)
    lp = local_path(path)
    if lp is not None:
        return os.path.exists(lp)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_table(df: DataFrame, database: str, name: str, path: str) -> DataFrame:
    """Publish ``df`` as table ``database.name`` stored at ``path``, and return it read back.

    The database is created when missing, beside the table's folder. Reading
    the table back gives later steps a short plan rooted at stored files.
    """
    spark = df.sparkSession
    location = path.rstrip("/").rsplit("/", 1)[0] + "/_database"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    try:
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"`{database}`.`{name}`")
    except Exception:
        log.exception("publishing %s.%s at %s failed", database, name, path)
        raise
    return spark.read.parquet(path)


def published_rows(spark: SparkSession, database: str, name: str) -> int | None:
    """Rows of a published table, read by its name; None if there is none."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return None
    return spark.table(f"`{database}`.`{name}`").count()
