"""Named, typed clinic tables in the session catalog, loaded with key and length checks.

Parquet tables do not enforce primary keys or text lengths, so the load applies
them: a row is rejected when its key is null, too long or already loaded
earlier in file order, or when any text value exceeds its declared limit.
Rejected rows are written with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.sources.schemas import PRIMARY_KEYS, SCHEMAS, TEXT_LIMITS
from carepulse.sources.storage import total_bytes
from carepulse.sources.tables import ROW_ORDER


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def declare_table(spark: SparkSession, name: str, location: str, database: str | None = None,
                  buckets: int | None = None) -> str:
    """CREATE TABLE IF NOT EXISTS with the declared schema, stored as parquet at ``location``.

    With ``buckets``, a table with a primary key is hash-bucketed and sorted by it,
    so aggregations on the key, and joins with tables bucketed the same way,
    read co-located files instead of shuffling.
    """
    full = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    key = PRIMARY_KEYS.get(name)
    layout = f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS" if buckets and key else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(SCHEMAS[name])}) USING parquet{layout} "
              f"LOCATION '{location}'")
    return full


def check_rows(df: DataFrame, name: str, order: str = ROW_ORDER) -> DataFrame:
    """Add ``_reject`` (reason or null): too-long text, null or too-long key, key loaded earlier."""
    limits = TEXT_LIMITS.get(name, {})
    key = PRIMARY_KEYS.get(name)
    too_long = [F.when(F.length(F.col(c)) > n, F.lit(f"{c} longer than {n}")) for c, n in limits.items()]
    reason = F.concat_ws("; ", F.array_compact(F.array(*too_long))) if too_long else F.lit("")
    if key:
        reason = F.when(F.col(key).isNull(), F.lit(f"{key} is null")).otherwise(reason)
    checked = df.withColumn("_reject", F.when(reason != "", reason))
    if key:
        # Rejected rows don't compete for their key; a hash spreads them, as many may lack one.
        spread = F.when(F.col("_reject").isNotNull(), F.xxhash64(order))
        place = F.row_number().over(Window.partitionBy(key, spread).orderBy(order))
        checked = checked.withColumn("_place", place).withColumn("_reject", F.coalesce(
            "_reject", F.when(F.col("_place") > 1, F.lit(f"{key} already loaded")))).drop("_place")
    return checked


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, database: str | None = None,
                buckets: int | None = None, bucket_bytes: int | None = None) -> DataFrame:
    """Declare each table if absent, overwrite its contents with the accepted rows, write rejects.

    ``tables`` maps a table name to its raw rows carrying the file-order column. Tables with a primary
    key get ``buckets`` buckets, or as many as ``bucket_bytes`` of stored rows each make.
    Returns rows_read, rows_loaded and rows_rejected per table.
    """
    counts = []
    for name, raw in tables.items():
        checked = check_rows(raw, name)
        staged = f"{out_dir}/staged/{name}"
        checked.drop(ROW_ORDER).write.mode("overwrite").parquet(staged)
        staged_df = spark.read.parquet(staged)
        own = total_bytes(spark, staged) // bucket_bytes + 1 if bucket_bytes else buckets
        table = declare_table(spark, name, f"{out_dir}/tables/{name}", database, own)
        accepted = staged_df.filter(F.col("_reject").isNull()).select(*SCHEMAS[name].fieldNames())
        if own and name in PRIMARY_KEYS:  # one task, and so one file, for each bucket
            accepted = accepted.repartition(own, PRIMARY_KEYS[name])
        accepted.write.mode("overwrite").insertInto(table, overwrite=True)
        staged_df.filter(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/rejected/{name}")
        total = staged_df.count()
        loaded = spark.table(table).count()
        counts.append((name, total, loaded, total - loaded))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")
