"""Session helpers: a sensible local session and the shared work folder.

Jobs that persist intermediate state (replication state, verification
digests, streaming checkpoints) write below the folder named by the session's
``spark.checkpoint.dir``. On a cluster that setting names shared storage; it
is only filled in here when it is unset (local runs and tests).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Fallback work folders of sessions that run without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidemark", driver_memory: str = "8g",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    UTC session time zone (all ``*_ns`` arithmetic is UTC), AQE with skew-join
    splitting, RocksDB state for unbounded keyed streaming state, and no UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    # Python workers of a local session must find this package too.
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([_PACKAGE_PARENT, *paths])
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    A folder given to ``SparkContext.setCheckpointDir`` comes first, then the
    setting ``spark.checkpoint.dir``. A local session without either gets a fresh
    local folder; on a cluster, where executors would not see each other's
    files there, that is an error.
    """
    sc = spark.sparkContext
    root, chosen = spark.conf.get(CHECKPOINT_CONF, None), sc.getCheckpointDir()
    if chosen and not (root and _plain(chosen).startswith(_plain(root))):
        root = chosen
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, None) or tempfile.mkdtemp(prefix="tidemark-")
        _LOCAL_ROOTS[sc.applicationId] = root
    return root.rstrip("/")


def _plain(path: str) -> str:
    """A local path without its scheme, to compare ``file:/x`` with ``/x``."""
    return re.sub(r"^file:/*", "/", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system it lies."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(at) and system.getFileStatus(at).isFile()


def work_location(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared work folder for one job run."""
    return os.path.join(checkpoint_root(spark), "tidemark", f"{job}-{uuid.uuid4().hex[:12]}")


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value into Python tasks.

    Used by the modules whose functions run inside Python workers (the
    tagged-JSON hash, the keyed-state stream), so executors run them without
    this package installed or on their path.
    """
    import sys
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
