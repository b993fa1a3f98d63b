"""Small file-system helpers over the Hadoop FileSystem the session is configured with.

They work the same for local folders and for cluster file systems, so the jobs can
publish versions and list partitions without assuming a local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move a folder this job wrote (the parent of ``dst`` is created)."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    fs.mkdirs(hdst.getParent())
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def mark_finished(spark: SparkSession, path: str) -> None:
    """Put the marker of a finished write into a folder, as Spark does at the end of a write."""
    fs, hpath = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    fs.create(hpath, True).close()
