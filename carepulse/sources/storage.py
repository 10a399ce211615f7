"""Folder helpers over the Hadoop file system of the session (local, HDFS, object stores).

Versioned tables are folders ``<table>/v=<n>``; a version counts as committed
once Spark's job commit has written its ``_SUCCESS`` marker, so a job lost
half-way never becomes visible.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the output of a successfully committed Spark write."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in list_dirs(spark, table_dir):
        if name.startswith("v=") and committed(spark, f"{table_dir}/{name}"):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:06d}"


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return version_path(table_dir, versions[-1]) if versions else None


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
