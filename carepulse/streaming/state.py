"""Per-batch folders of streaming state: ``<table>/batch=<id>``, read back with partition pruning."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carepulse.sources import storage

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on disk, rather than in the executors' memory."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace the folder of ``batch_id`` (idempotent when a batch is replayed)."""
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def _with_batch(schema: T.StructType | str) -> T.StructType:
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return T.StructType([*fields.fields, T.StructField("batch", T.LongType())])


def read_batch(spark: SparkSession, table_dir: str, schema: T.StructType | str, batch_id: int) -> DataFrame:
    """The folder of one finished batch, read without looking at any other, with a ``batch`` column."""
    return spark.read.schema(_with_batch(schema)).option("basePath", table_dir.rstrip("/")).parquet(
        batch_path(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType | str, before: int | None = None,
                 after: int = -1) -> DataFrame:
    """All committed batch folders after batch ``after`` and before batch ``before``, with a ``batch`` column."""
    full, table_dir = _with_batch(schema), table_dir.rstrip("/")
    paths = [f"{table_dir}/{name}" for name in storage.list_dirs(spark, table_dir)
             if name.startswith("batch=") and int(name[6:]) > after and (before is None or int(name[6:]) < before)
             and storage.committed(spark, f"{table_dir}/{name}")]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table_dir).parquet(*paths)
