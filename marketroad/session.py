"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on: zone-less timestamps are
# compared as written, adaptive execution re-plans joins and coalesces
# shuffle output, and Arrow carries pandas batches to the forecasting kernel.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketroad") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. A local-mode session that
    names none (a single machine, as in development and tests) gets a fresh
    folder of its own; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to the executors. Lineage cut with
    ``checkpoint()`` and tables written here survive the loss of executors.
    """
    ctx = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not ctx.getCheckpointDir():
            ctx.setCheckpointDir(configured)
        return configured
    current = ctx.getCheckpointDir()
    if current:
        return current
    if ctx.master.startswith("local"):
        ctx.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return ctx.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers of a local-mode session.

    Zips the package once per Spark context and registers it with
    ``addPyFile``. On a cluster the package is deployed with the application
    (``spark-submit --py-files`` or an installed wheel), so nothing is written
    to a machine-local folder there.
    """
    import shutil

    ctx = spark.sparkContext
    if id(ctx) in _SHIPPED or not ctx.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="run-"), "marketroad"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir="marketroad",
    )
    ctx.addPyFile(archive)
    _SHIPPED.add(id(ctx))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on any Hadoop file system (local,
    HDFS, object stores); empty when ``path`` does not exist."""
    fs, folder = _fs_path(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _fs_path(spark, path)
    return bool(fs.exists(target))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself earlier in the same run."""
    fs, target = _fs_path(spark, path)
    if fs.exists(target):
        fs.delete(target, True)
