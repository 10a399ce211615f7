"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest. A delivery of documents is
reduced to one row for each distinct text, anti-joined to the index by sort-merge without moving
the index, and what is new is appended. Everything runs in Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.rows import keep_rows, row_key, text_digest
from carepulse.session import saved


def deduplicate(docs: DataFrame, index_table: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row whether it stays: id, keep_id, group_size, kept, digest.

    Texts are equal when their bytes are; a null text counts as empty. Of equal texts in one delivery
    the row with the largest id stays (a null id is the smallest); a text that an earlier delivery
    brought stays with its first keeper, ``keep_id``. ``group_size`` counts the delivery's rows with
    that text. Rows that agree in id and text are one document and share its decision. Delivering the
    same rows again gives the same decisions, so a job that died half-way can simply be run again.
    An empty table gives an empty result and leaves the index as it was.
    """
    spark = docs.sparkSession
    hashed = saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    groups = saved(hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                   "digest_groups")
    _append_new(spark, groups.select("digest", "keep_id"), index_table)
    # Saved, so that the last join has one shuffle on either side and a very frequent text can be split.
    keepers = saved(groups.drop("keep_id").join(spark.table(index_table).hint("merge"), "digest"), "keepers")
    return hashed.join(keepers, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest")


def drop_duplicates(docs: DataFrame, index_table: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with their columns as they were."""
    decided = deduplicate(docs, index_table, id_col, text_col).filter("kept")
    return keep_rows(docs, decided.select(row_key(F.col(id_col), F.col("digest")).alias("key")), id_col, text_col)


def _append_new(spark: SparkSession, groups: DataFrame, index_table: str) -> None:
    """Append the digests that the index lacks; a missing index starts empty."""
    if not spark.catalog.tableExists(index_table):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema)
        spark.sql(f"CREATE TABLE {index_table} ({columns}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
                  f"INTO {spark.conf.get('spark.sql.shuffle.partitions')} BUCKETS")
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {index_table}").collect()}
    buckets = int(described["Num Buckets"])
    new = groups.join(spark.table(index_table).hint("merge"), "digest", "left_anti")
    (new.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index_table))
