"""Session helpers: building a session, the shared checkpoint folder and job outputs.

Jobs that cut lineage or write tables need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; we read it from the session
and only create a private one when it is unset (local runs and tests).
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.tessera.output.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, Arrow transfer for pandas batches, no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Uses ``spark.checkpoint.dir``.  Where it is unset, a local run gets a private
    folder, which is recorded in the session so later calls agree; on a cluster
    that is an error, because executors could not reach such a folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and quarantines."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = _join(checkpoint_root(spark), "tessera-output")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job: ``<output root>/<job>/<run id>``."""
    return _join(output_root(spark), job, uuid.uuid4().hex[:12])


def _join(*parts: str) -> str:
    head, *rest = parts
    if "://" in head:
        return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
    return os.path.join(head, *rest)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python over Arrow batches pickle functions that import
    ``tessera``.  The package is zipped in memory, written into the shared
    checkpoint folder through the Hadoop filesystem API, and added with
    ``addPyFile`` so every executor receives it.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = _join(checkpoint_root(spark), "tessera-packages", f"tessera-{uuid.uuid4().hex[:8]}.zip")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    out = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(jvm_path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
