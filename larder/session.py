"""Session helpers: the shared working folder and a ready-made session."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from types import ModuleType

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that jobs may write intermediate tables to.

    It is the cluster's checkpoint directory (``spark.checkpoint.dir``), which
    every executor can reach.  Only a local-mode session without one gets a
    fresh temporary folder, because there the single machine is the cluster.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def build_session(master: str | None = None, app_name: str = "larder",
                  shuffle_partitions: int | None = None,
                  advisory_partition_bytes: str = "128m") -> SparkSession:
    """A session with the settings the loads expect.

    UTC timestamps; adaptive execution with partition coalescing, skew-join
    splitting and skew splitting in rebalanced writes, aiming at
    ``advisory_partition_bytes`` per shuffle partition.  Partitioned writes
    keep up to 32 files open per task instead of sorting rows by partition.  Set
    ``shuffle_partitions`` high on a large cluster: adaptive execution only
    coalesces partitions, it never adds them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.maxConcurrentOutputFileWriters", "32")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package: ModuleType) -> None:
    """Make a Python package importable in the session's Python workers.

    Code that runs Python on executors (the feed data source) imports this
    package there.  The package's sources are zipped on the driver and added
    with ``addPyFile``, which Spark distributes to every executor; this is
    done once per session and package.
    """
    sc = spark.sparkContext
    key = (id(sc), package.__name__)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    base = os.path.dirname(root)
    archive = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{package.__name__}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, base))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

