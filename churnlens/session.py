"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or save models need a
folder every executor can reach.  That folder is the cluster's
``spark.checkpoint.dir``; it is read from the session and only chosen here
when the session runs in local mode without one (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
from threading import Lock

from pyspark.sql import SparkSession

# Settings a churnlens session wants; they are applied only where unset.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "churnlens",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, AQE and the RocksDB state store, and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting a fresh folder is created and
    registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="churnlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/churnlens/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()
_SHIPPING = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``churnlens`` importable by Python workers (once per SparkContext).

    Jobs whose tasks run Python (pandas UDFs, ``mapInPandas``) pickle
    references to this package.  When executors do not have it installed,
    a zip of the package is added with ``addPyFile``, which is what
    ``spark-submit --py-files`` does.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIPPING:          # models that are fitted at the same time both come here
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg_dir)
        archive = os.path.join(tempfile.mkdtemp(prefix="churnlens-pkg-"), "churnlens.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
        _SHIPPED.add(key)
