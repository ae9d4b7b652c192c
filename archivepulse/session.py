"""Session settings the jobs rely on, and the shared folder for durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pins the session time zone to UTC and keeps adaptive execution on.

    Week buckets and epoch values are computed zone-free, but date parsing and
    rendering of readable times follow the session zone, which must be UTC.
    Adaptive execution lets Spark coalesce small shuffles, switch joins to
    broadcast once a side's real size is known and split skewed partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private folder of its own;
    on a cluster the setting is required, since executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="archivepulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def state_root(spark: SparkSession) -> str:
    """Where jobs keep what later sessions need: the configured shared folder itself.

    A session's own checkpoint folder lies below it and is new each time.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)).rstrip("/")


# Folders handed out by fresh_location in this process.
_MADE: set[str] = set()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one job's tables."""
    path = f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _MADE.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder that fresh_location named in this process, and no other."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by this process")
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)
    _MADE.discard(path)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` ([] if it does not exist)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folder_size(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number of files and folders at and below ``path``, and their bytes."""
    fs, p = _jvm_path(spark, path)
    found = fs.getContentSummary(p)
    return int(found.getFileCount()), int(found.getDirectoryCount()), int(found.getLength())
