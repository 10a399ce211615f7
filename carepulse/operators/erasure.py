"""Erasing people from the register and the visit tables on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.text import clean_text
from carepulse.session import saved
from carepulse.sources.tables import ROW_ORDER, load, table_path

REGISTER = "patient_records"
VISIT_TABLES = ["appointment_logs", "operational_logs", "crm_exports"]


def erased_ids(requests: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The requested clean ids (patient_id) and all others of the same people by ``crosswalk`` (patient_id, cluster_id)."""
    people = crosswalk.join(requests.select("patient_id"), "patient_id", "left_semi").select("cluster_id")
    known = crosswalk.join(people, "cluster_id", "left_semi").select("patient_id")
    return known.unionByName(requests.select("patient_id")).dropna().distinct()


def erase_patients(spark: SparkSession, data_dir: str, ids: DataFrame, out_dir: str) -> DataFrame:
    """Write the four tables without the people of ``ids`` (clean patient_id) under ``out_dir``; count what changed.

    Their rows leave the register. Rows of the other tables stay, without the patient id, so visit figures are
    as before. Ids count in any spelling that cleaning undoes. Rows keep their order, which decides about
    repeated ids.
    """
    erased = saved(ids.select(F.col("patient_id").alias("_clean"), F.lit(True).alias("_erased")), "erased_ids")
    counts = []
    for name in (REGISTER, *VISIT_TABLES):
        rows = load(spark, data_dir, name, with_row_order=True).withColumn("_clean", clean_text(F.col("patient_id")))
        marked = saved(rows.join(erased, "_clean", "left").drop("_clean"), name)
        gone, register = F.coalesce("_erased", F.lit(False)), name == REGISTER
        left = marked.filter(~gone) if register else marked.withColumn("patient_id", F.when(~gone, F.col("patient_id")))
        left.orderBy(ROW_ORDER).drop(ROW_ORDER, "_erased").write.parquet(table_path(out_dir, name))
        counts.append(marked.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
            (F.count_if(gone) if register else F.lit(0).cast("long")).alias("rows_deleted"),
            (F.lit(0).cast("long") if register else F.count_if(gone)).alias("rows_unlinked")))
    first, *others = counts
    for other in others:
        first = first.unionByName(other)
    return first
