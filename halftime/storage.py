"""Small helpers around the shared file system: existence checks and a
fingerprint of input files, both through the Hadoop FileSystem API so they
work on any file system Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def finished(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, paths: list[str], *extra: str) -> str:
    """Short hash of the paths, their sizes and modification times."""
    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs_path(spark, path)
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        h.update(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}".encode())
    for e in extra:
        h.update(e.encode())
    return h.hexdigest()[:16]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def code_version() -> str:
    """Hash of the library sources: stored tables and models built by other
    code are never reused."""
    import os

    import halftime

    root = os.path.dirname(halftime.__file__)
    h = hashlib.sha1()
    for dirpath, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith((".py", ".sql")):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(f.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


def materialised(spark: SparkSession, base: str, build):
    """Read the finished table stored under ``base``, or build, write and read it.

    Each build writes to its own new sub-folder, so concurrent builders never
    overwrite each other and nothing is deleted; any finished copy is used.
    """
    import uuid

    for child in list_dirs(spark, base):
        if finished(spark, child):
            return spark.read.parquet(child)
    out = base.rstrip("/") + "/" + uuid.uuid4().hex
    build().write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
