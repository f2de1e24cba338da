"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "panelrank") -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE, no UI.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized to the data (about 128 MB of shuffle output per partition).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and models.

    Uses the checkpoint folder the cluster names (``spark.checkpoint.dir`` or a
    directory already set on the context).  Only when neither is set, as in
    local tests, a fresh private folder is made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="panelrank-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work root for one job run."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with Arrow-batched Python steps pickle functions by module reference;
    when the package is not installed on the workers, a zip of it is added with
    ``addPyFile`` (the same mechanism as ``--py-files``).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    import panelrank

    pkg_dir = os.path.dirname(os.path.abspath(panelrank.__file__))
    root = work_root(spark)
    local = root.replace("file:", "", 1) if root.startswith("file:") or "://" not in root else None
    base = f"{local}/pkg-{uuid.uuid4().hex[:8]}" if local else tempfile.mkdtemp(prefix="panelrank-pkg-")
    os.makedirs(base, exist_ok=True)
    archive = shutil.make_archive(f"{base}/panelrank", "zip", os.path.dirname(pkg_dir), "panelrank")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
