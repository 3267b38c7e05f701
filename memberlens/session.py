"""Session helpers: recommended settings and the shared work folder.

Jobs never pick a scratch location on their own. Anything they write for later reading
(checkpoints, exports, stores) goes under the folder the cluster names in
``spark.checkpoint.dir``, so it survives the loss of an executor and is visible to every node.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

#: Settings every job in this package is designed for. Adaptive execution re-plans joins at
#: runtime (broadcast when a side proves small, skew-join splitting of hot member keys,
#: partition coalescing); dates are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "memberlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Raises when the setting is missing: jobs must not fall back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a private folder is enough.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="memberlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/memberlens/{name}/{uuid.uuid4().hex}"


_shipped: set[str] = set()
_shipping = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Jobs that run Python on executors (Arrow batches in ``mapInPandas``) call this first. When
    the package is already installed on the workers this only adds a small zip; it is built
    once per application on the driver and Spark distributes it to every executor. Jobs that start
    together wait for the first one, as a cluster refuses a second file of the same name.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    with _shipping:
        if sc.applicationId in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="memberlens-pyfiles-"), "memberlens.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
