"""Session settings and shared scratch space.

Jobs that write intermediate folders put them below the cluster's checkpoint
folder (``spark.checkpoint.dir``), which must be on a file system every
executor can reach.  A machine-local temporary folder is only used when the
session runs in local mode and no checkpoint folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders that ``materialize`` wrote in this process, by the DataFrame that reads them.
_STORED: WeakKeyDictionary = WeakKeyDictionary()

# Settings the jobs are written for: adaptive execution (runtime coalescing,
# skew splitting, broadcast of sides proven small), UTC timestamps, and Arrow
# batches bounded in bytes so whole files never pile up in one batch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lineworks", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When none is configured and the session is local, a fresh local folder
    is made and registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF) or sc.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="lineworks-checkpoint-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/lineworks-scratch/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str):
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but computes the plan
    only once (an unpersisted reliable checkpoint runs it twice: for the
    action and again to write the checkpoint files).
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    _STORED[stored] = path
    return stored


def discard(*stored) -> None:
    """Delete the files behind results of ``materialize`` that no later step reads."""
    for df in stored:
        fs, jpath = hadoop_fs(df.sparkSession, _STORED.pop(df))
        fs.delete(jpath, True)


def hadoop_fs(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` of the JVM for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, for comparing input and output folders."""
    fs, jpath = hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, jpath = hadoop_fs(spark, path)
    fs.create(jpath, True).close()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    return path[len("file:") :] if path.startswith("file:") else path


__all__ = [
    "build_session",
    "checkpoint_root",
    "scratch_path",
    "materialize",
    "discard",
    "path_exists",
    "qualified",
    "touch",
    "local_path",
]
