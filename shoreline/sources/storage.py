"""Small metadata operations on the cluster's file system, through Hadoop's FileSystem API.

Used for job state (commit records) and existence tests; table data is always read and
written by Spark itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty if it does not exist."""
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return [str(status.getPath().getName()) for status in fs.listStatus(jpath)]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, jpath = _fs_and_path(spark, pattern)
    return [str(status.getPath().toString()) for status in fs.globStatus(jpath) or []]


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a temporary name, then rename it into place.

    The rename is atomic on HDFS and local file systems, so readers see the whole file
    or none of it. An existing file at ``path`` is never overwritten.
    """
    fs, final = _fs_and_path(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {path}: it already exists or the folder is missing")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created itself earlier in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
