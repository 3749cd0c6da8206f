"""Session helpers: a local session for development, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quayflow") -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder: the one the cluster names in
    ``spark.checkpoint.dir``.  Only a local session without one gets a fresh
    temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="quayflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, beside the checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    path = os.path.join(root, "quayflow-work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def ensure_package_shipped(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Steps that run pandas code on executors pickle functions by reference, so
    workers must import ``quayflow``; the package is zipped and added with
    ``addPyFile``, the same as passing it to ``--py-files``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    marker = "spark.quayflow.shipped"
    if sc.getLocalProperty(marker) == "1" or getattr(sc, "_quayflow_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="quayflow-pyfiles-")
    archive = os.path.join(out_dir, "quayflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._quayflow_shipped = True
    assert importlib.util.find_spec("quayflow") is not None
