"""Load the clinic tables from a folder of parquet files with declared schemas.

``load`` keeps an explicit file-order column, ``_row_order``: a struct of the
file path and the row's position inside that file. It orders rows "files by
name, then row position" on any number of files and splits, without a global
sort or a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.schemas import SCHEMAS

ROW_ORDER = "_row_order"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, with_row_order: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if with_row_order:
        df = df.withColumn(ROW_ORDER, file_order())
    return df


def file_order() -> Column:
    """File-order key of a parquet row: (file path, row index within the file)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def keep_first(df: DataFrame, key: str | list[str], order: str = ROW_ORDER) -> DataFrame:
    """Keep the first row per key by ``order`` (keep-first deduplication).

    Planned as a hash shuffle on the key with a per-key ``row_number`` limit,
    which Spark pre-applies before the shuffle (WindowGroupLimit).
    """
    from pyspark.sql import Window

    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def loaded_under_key(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    """Raw rows as a keyed table would hold them: the first row in file order per exact key."""
    return keep_first(load(spark, data_dir, name, with_row_order=True), key).drop(ROW_ORDER)
