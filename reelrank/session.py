"""Session helpers: building a session and finding shared folders.

Jobs never create their own session; callers pass one in.  The helpers here
only read settings from the session so that a cluster's configuration
(checkpoint folder, warehouse) is respected.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.reelrank.output.dir"

# Settings the jobs are designed for: UTC calendars, adaptive execution with
# skew splitting, shuffle partitions sized by AQE toward ~128 MB, RocksDB
# state for the streaming de-duplication and upserts (state kept on disk,
# not on the executor heap).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelrank", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.reelrank.output.dir`` when set, else ``<warehouse>/reelrank``.
    Both must live on storage every executor can reach.  A warehouse that was
    left at its default lies wherever the driver was started, which may be
    read-only or out of the executors' reach; the checkpoint folder is used
    instead when there is one.  Without one, a cluster refuses that default.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = warehouse + "/reelrank"
        if is_default_warehouse(warehouse):
            checkpoints = _checkpoint_folder(spark)
            if checkpoints and not checkpoints.startswith(root):
                root = checkpoints.rstrip("/") + "/reelrank"
            elif is_machine_local(spark.sparkContext.master, warehouse):
                raise ValueError(f"set {OUTPUT_DIR_CONF} to a folder that all executors share; {warehouse} is local to the driver")
    return root.rstrip("/")


def is_default_warehouse(warehouse: str) -> bool:
    """Is ``warehouse`` the folder that Spark takes when none is set?

    It lies where Spark was started, also when the application has changed its
    working directory since.  Spark gives it as a URI, with spaces written as ``%20``.
    """
    jvm = SparkContext._jvm
    start = jvm.java.lang.System.getProperty("user.dir") if jvm else os.getcwd()
    path = "/" + warehouse.removeprefix("file:").lstrip("/")
    return os.path.join(start, "spark-warehouse") in (path, unquote(path))


def is_machine_local(master: str, warehouse: str) -> bool:
    """Is ``warehouse`` Spark's default folder on the driver's machine, while executors run on other machines?"""
    return not master.startswith("local") and is_default_warehouse(warehouse)


def _checkpoint_folder(spark: SparkSession) -> str | None:
    """The checkpoint folder as it was set, without the subfolder Spark adds for each session."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    return folder or (sc.getCheckpointDir() or "").rpartition("/")[0] or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, registering it with the context.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the configuration, else a ``_checkpoints`` folder under the output
    root (shared storage, never a machine-local temporary folder).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not folder:
        folder = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder
