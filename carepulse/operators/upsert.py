"""Merge batches into current-state tables keyed by id, the latest stamp winning.

Storage is merge-on-read: each batch writes only its own latest row per key to
a delta folder of its own under ``<table>/deltas``, so a merge costs the size of
the batch, not of the table, and no delivery can replace another one. Reading takes
the latest row per key over the base snapshot and the deltas. Compaction folds
deltas into a new base snapshot ``<table>/base/v=<n>``. Because "latest
stamp wins" is associative, commutative and idempotent, any batch split, order
or replay gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.sources import storage


BATCH = "_batch"


def keep_latest(df: DataFrame, key: str, stamp: str, within: tuple[str, ...] = ()) -> DataFrame:
    """The row with the greatest ``stamp`` per ``key`` (and ``within``); rows equal in key and stamp are copies."""
    w = Window.partitionBy(*within, key).orderBy(F.col(stamp).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _deltas_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/deltas"


def _base_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/base"


def _manifest_path(table_dir: str, base_path: str) -> str:
    """Names of the deltas folded into a base snapshot, stored beside the snapshots."""
    return f"{table_dir.rstrip('/')}/manifests/{base_path.rstrip('/').rsplit('/', 1)[-1]}"


def _delta_names(spark: SparkSession, table_dir: str) -> list[str]:
    d = _deltas_dir(table_dir)
    return [n[len("batch="):] for n in storage.list_dirs(spark, d)
            if n.startswith("batch=") and storage.committed(spark, f"{d}/{n}")]


def _folded(spark: SparkSession, table_dir: str) -> tuple[str | None, set[str]]:
    """Latest committed base snapshot and the names of the deltas folded into it."""
    base = storage.latest_version_path(spark, _base_dir(table_dir))
    if base is None:
        return None, set()
    manifest = _manifest_path(table_dir, base)
    names = {r[0] for r in spark.read.text(manifest).collect()} if storage.committed(spark, manifest) else set()
    return base, names


def _read_state(spark: SparkSession, table_dir: str, schema=None) -> tuple[DataFrame | None, list[str]]:
    base, folded = _folded(spark, table_dir)
    pending = [n for n in _delta_names(spark, table_dir) if n not in folded]
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(base))
    for name in pending:
        parts.append(spark.read.parquet(f"{_deltas_dir(table_dir)}/batch={name}").drop(BATCH))
    if not parts:
        return None, pending
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, pending


def _new_delta(table_dir: str, batch_name: str) -> str:
    return f"{_deltas_dir(table_dir)}/batch={batch_name}-{uuid.uuid4().hex[:12]}"


def merge_latest(spark: SparkSession, batch: DataFrame, table_dir: str, key: str, stamp: str,
                 batch_name: str) -> None:
    """Merge one delivery. A name may come again, with the same rows or with others."""
    keep_latest(batch, key, stamp).write.parquet(_new_delta(table_dir, batch_name))


def compact(spark: SparkSession, table_dir: str, key: str, stamp: str) -> str | None:
    """Fold all pending deltas into a new base snapshot; returns its path."""
    state, pending = _read_state(spark, table_dir)
    if state is None:
        return None
    versions = storage.committed_versions(spark, _base_dir(table_dir))
    if not pending and versions:
        return storage.version_path(_base_dir(table_dir), versions[-1])
    _, folded = _folded(spark, table_dir)
    path = storage.version_path(_base_dir(table_dir), (versions[-1] + 1) if versions else 1)
    keep_latest(state, key, stamp).write.mode("overwrite").parquet(path)
    names = sorted(folded | set(pending))
    spark.createDataFrame([(n,) for n in names], "value string").coalesce(1).write.mode("overwrite") \
        .text(_manifest_path(table_dir, path))
    return path


def current_state(spark: SparkSession, table_dir: str, key: str, stamp: str) -> DataFrame:
    """The current table: latest row per key over the base snapshot and pending deltas."""
    state, _ = _read_state(spark, table_dir)
    if state is None:
        raise FileNotFoundError(f"nothing merged under {table_dir}")
    return keep_latest(state, key, stamp)


def merge_in_batches(spark: SparkSession, rows: DataFrame, table_dir: str, key: str, stamp: str,
                     batch_of) -> DataFrame:
    """Merge ``rows`` in batches named by the ``batch_of`` column expression, then write the compacted
    table and return it.

    One job writes the latest rows per key of all batches, in a folder for each batch.
    """
    latest = keep_latest(rows.withColumn(BATCH, batch_of.cast("string")), key, stamp, within=(BATCH,))
    latest.hint("rebalance", BATCH).write.partitionBy(BATCH).parquet(_new_delta(table_dir, "all"))
    return spark.read.parquet(compact(spark, table_dir, key, stamp))
