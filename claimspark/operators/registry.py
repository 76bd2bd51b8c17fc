"""A file-based model registry: numbered versions and a champion marker.

Layout under the registry folder::

    versions/<n>/model      the saved PipelineModel
    runs                    one row per registered version (Parquet, appended)
    champion                one row naming the champion version (Parquet, replaced)

Everything is written with Spark, so the folder can live on any file system
the cluster shares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_RUN_SCHEMA = "version int, model_name string, params string, registered_at timestamp"


def _read(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def versions(spark: SparkSession, root: str) -> list[int]:
    runs = _read(spark, f"{root}/runs")
    if runs is None:
        return []
    return sorted(r["version"] for r in runs.select("version").collect())


def register(spark: SparkSession, root: str, model: PipelineModel, model_name: str, params: str,
             champion: bool = True) -> int:
    """Save ``model`` as the next version, record it and optionally make it champion.

    Version 1 serves when no champion is named, so a candidate never gets that number.
    """
    version = max(versions(spark, root), default=0 if champion else 1) + 1
    model.write().overwrite().save(f"{root}/versions/{version}/model")
    row = [(version, model_name, params, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, _RUN_SCHEMA).write.mode("append").parquet(f"{root}/runs")
    if champion:
        spark.createDataFrame([(version,)], "version int").write.mode("overwrite").parquet(f"{root}/champion")
    return version


def champion_version(spark: SparkSession, root: str) -> int | None:
    """The champion version, else version 1 when it exists, else None."""
    champ = _read(spark, f"{root}/champion")
    if champ is not None:
        row = champ.agg(F.max("version").alias("v")).first()
        if row is not None and row["v"] is not None:
            return int(row["v"])
    return 1 if 1 in versions(spark, root) else None


def named_version(spark: SparkSession, root: str, name: str) -> int:
    """The version of exactly this name; an error if there is none."""
    found = {str(v): v for v in versions(spark, root)}
    if name not in found:
        raise ValueError(f"there is no model version {name!r}; saved versions: {', '.join(found) or 'none'}")
    return found[name]


def model_path(root: str, version: int) -> str:
    return f"{root}/versions/{version}/model"


def load(spark: SparkSession, root: str, version: int) -> PipelineModel:
    return PipelineModel.load(model_path(root, version))
