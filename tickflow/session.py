"""Session settings and shared working folders.

Jobs that cut lineage, keep streaming checkpoints or stage replay logs need a
folder every executor can reach.  On a cluster that is ``spark.checkpoint.dir``;
it is only filled in with a fresh local folder when the session has none, as in
unit tests and single-machine runs.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job in this package expects: UTC session time (event times are
# epoch milliseconds in UTC) and adaptive execution for runtime re-planning.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # RocksDB state commits write a change log instead of a full snapshot per batch
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tickflow") -> SparkSession:
    """Build (or reuse) a single-machine session with the package defaults."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on (safe to call repeatedly)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder: ``spark.checkpoint.dir`` of the session.

    A folder set with ``setCheckpointDir`` comes first.  When the session names
    none, a local run gets a new local folder, registered as the checkpoint
    directory so that later calls agree; on a cluster that is an error, as
    executors could not reach such a folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if not root:
        root = tempfile.mkdtemp(prefix="tickflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under :func:`shared_root` for one job run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the application.

    Jobs that run Python in tasks (Avro bodies, HTTP) reference this package
    from the workers.  The package's source files are zipped in memory,
    written to a new folder under :func:`shared_root` and added with
    ``addPyFile``, which Spark distributes to every executor; this happens
    once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED_TO:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{new_work_dir(spark, 'pyfiles')}/tickflow.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(target)
    stream = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED_TO.add(app)
