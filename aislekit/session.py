"""Session settings and the shared work folder.

Jobs that write intermediate tables (registry, marts, exports) or streaming
checkpoints put them under the cluster's checkpoint folder, which must be a
shared file system on a real cluster. The folder is read from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); only a local
session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC days, adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions), ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "aislekit",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster"
                )
            root = tempfile.mkdtemp(prefix="aislekit-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder name unique to one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/aislekit-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_TO: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers (once
    per application) before a job runs Python code in tasks: the package is
    zipped from its installed location and added with ``addPyFile``."""
    with _SHIPPING:
        sc = spark.sparkContext
        app = sc.applicationId
        if app in _SHIPPED_TO:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(package_dir)
        target = os.path.join(tempfile.mkdtemp(prefix="aislekit-pkg-"), "aislekit.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(target)
        _SHIPPED_TO.add(app)
