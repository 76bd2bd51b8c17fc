"""Session helpers: where jobs keep the tables and models they write.

Jobs write their layers (bronze, silver, gold), models and indexes below the
shared folder named by ``spark.checkpoint.dir``, so every executor sees them
and lineage can be cut by reading a written table back. The folder is read
from the session; only when it is unset (a local session) does the folder
default to one below the session's warehouse directory.
"""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    # Unset (a local session): keep state beside the session's warehouse,
    # which a cluster places on shared storage.
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    sc.setCheckpointDir(f"{warehouse.rstrip('/')}/claimspark_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def dataset_key(source_dir: str) -> str:
    """A short stable name for a folder of input tables."""
    norm = os.path.normpath(source_dir)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def dataset_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder under the shared directory that holds everything derived from one input folder."""
    return f"{shared_dir(spark)}/claimspark/{dataset_key(source_dir)}"


def run_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A fresh folder for one run of a job (staging, exports, stream checkpoints)."""
    return f"{dataset_dir(spark, source_dir)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


_MADE: list[tuple[SparkSession, str]] = []


def temporary_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A fresh folder for one run whose content goes when the program ends."""
    path = run_dir(spark, source_dir, purpose)
    _MADE.append((spark, path))
    return path


@atexit.register
def _remove_temporary() -> None:
    for spark, path in _MADE:
        with contextlib.suppress(Exception):  # the session may have ended before the program
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def local_path(path: str) -> str | None:
    """The local file system path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Clusters normally deploy it with ``--py-files``; when the shared folder is
    on a local file system the package is zipped there and added with
    ``addPyFile`` so that Arrow map functions can import it.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = local_path(shared_dir(spark))
    if root is None:
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = os.path.join(root, "claimspark", "pyfiles", app)
    os.makedirs(out_dir, exist_ok=True)
    target = os.path.join(out_dir, f"claimspark-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
