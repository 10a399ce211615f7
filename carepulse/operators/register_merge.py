"""One register record per person, and the appointment book under the surviving ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.text import clean_text
from carepulse.operators.cleaning import PATIENT_COLUMNS, clean_patients
from carepulse.session import saved
from carepulse.sources.tables import keep_first


def merged_register(patients: DataFrame, crosswalk: DataFrame, appointments_clean: DataFrame) -> DataFrame:
    """One row per cluster of the crosswalk (patient_id, cluster_id, cluster_size).

    The values are those of the cluster's first row in file order, cleaned; ``merged_ids`` counts its clean
    ids and ``visits`` the appointments under any of them.
    """
    rows = patients.withColumn("patient_id", clean_text(F.col("patient_id"))).join(crosswalk, "patient_id")
    first = keep_first(rows.drop("patient_id").withColumnRenamed("cluster_id", "patient_id"), "patient_id")
    visits = (
        appointments_clean.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")).join(crosswalk, "patient_id")
        .groupBy(F.col("cluster_id").alias("patient_id")).agg(F.sum("n").alias("visits"))
    )
    sizes = crosswalk.select(F.col("cluster_id").alias("patient_id"), F.col("cluster_size").alias("merged_ids")).distinct()
    return (
        clean_patients(first).join(sizes, "patient_id").join(visits, "patient_id", "left")
        .select("patient_id", "merged_ids", *PATIENT_COLUMNS[1:], F.coalesce("visits", F.lit(0)).alias("visits"))
    )


def rekeyed_book(appointments_clean: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The appointment book with merged patient ids replaced; other ids, known or not, stay as they are.

    The merged ids are saved by themselves: few as they mostly are, the book then needs no shuffle to meet them.
    """
    moved = saved(crosswalk.filter("patient_id <> cluster_id").select("patient_id", "cluster_id"), "merged_ids")
    return appointments_clean.join(moved, "patient_id", "left").withColumn(
        "patient_id", F.coalesce("cluster_id", "patient_id")).select(*appointments_clean.columns)
