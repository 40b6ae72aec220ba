"""File-system steps the table layer needs: list, test, mark and remove.

They go through Hadoop's FileSystem of the session, so the same code works on
a local folder, HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# What one task reads of a table's files. Stored sales take about ten bytes a row and
# two hundred in the memory of a task that shuffles them.
SCAN_BYTES = 32 << 20

# Folders that this process wrote, the only ones it may remove.
_own: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def base_name(path: str) -> str:
    """The last part of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def mark_own(path: str) -> str:
    """Note a folder that this process is about to write, so that it may remove it later."""
    _own.add(path)
    return path


def is_own(path: str) -> bool:
    """Whether this process wrote the folder, or one around it."""
    return any(path == own or path.startswith(f"{own}/") for own in _own)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process wrote; any other is refused."""
    if not is_own(path):
        raise PermissionError(f"{path} was not written by this run")
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Let tasks started meanwhile read ``SCAN_BYTES`` each, unless the session sets a size itself.

    A task that shuffles rows into many parts holds all it has read and spills what does not
    fit its memory, so every row would go to disk twice.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def workspace(spark: SparkSession) -> str:
    """The shared folder of the cluster for intermediate tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor
    reaches. A session in local mode without one gets a fresh folder of its
    own machine, since there all tasks share that machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared workspace."""
    return mark_own(f"{workspace(spark).rstrip('/')}/reelhouse/{label}-{uuid.uuid4().hex[:12]}")
