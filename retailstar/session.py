"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution
# (runtime broadcast of small sides, skew splitting, partition coalescing)
# and Arrow for the few Python steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "retailstar",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the context's checkpoint directory or the
    ``spark.checkpoint.dir`` setting; the job fails when neither is set,
    since intermediate tables must live on storage every executor sees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by the Python workers, once per context.

    Steps that run Python on executors (workbook decoding, pandas writers)
    need the package there. It is zipped and added with ``addPyFile``; on a
    cluster where the package is installed this is harmless.
    """
    import tempfile
    import zipfile

    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    key = (id(spark.sparkContext._jsc), package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir.rstrip(os.sep))
    target = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
