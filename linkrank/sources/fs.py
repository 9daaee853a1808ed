"""Small file-system helpers over Hadoop's FileSystem API.

Paths may live on any Hadoop-supported store (local, HDFS, object stores), so
listing and existence checks go through the session's Hadoop configuration
rather than the local ``os`` module.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path``, which the caller made itself, with everything in it."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Remove ``path``, which the caller makes itself, when the application ends."""
    fs, hpath = _fs_and_path(spark, path)
    fs.deleteOnExit(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly inside ``path``, sorted by name."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    files = [s.getPath() for s in fs.listStatus(hpath) if s.isFile()]
    return [p.toString() for p in sorted(files, key=lambda p: p.getName())]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a committed Spark write (a ``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage cuts and intermediate tables go under this folder so that every
    executor can read them back after a failure.  Where no folder is named, one
    in the warehouse is used, which all executors share too.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def output_folder(spark: SparkSession, name: str) -> str:
    """Where a job writes ``name`` unless told otherwise: the same folder on every run."""
    return f"{scratch_root(spark).rstrip('/')}/linkrank-output/{name}"
