"""File-system steps through Hadoop's FileSystem API, so they work on any store
Spark can write to (local disk, HDFS, object stores with a Hadoop connector)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename where the store supports it (HDFS, local); raises on failure."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (a failed staging write)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside ``folder``; none when it does not exist."""
    fs, p = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
