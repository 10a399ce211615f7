"""Versions of each CRM visit record with the time span in which they held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import spread

VALUES = ["patient_id", "specialty", "appointment_date", "status", "revenue"]


def crm_record_history(crm: DataFrame) -> DataFrame:
    """One row per version: its values, valid_from, valid_to (null for the last) and number of exports.

    A version starts wherever a value differs from the export before; a return to earlier values is a
    new version. Exports that change nothing extend the running one. Every step works by appointment, so all
    share one shuffle, whose tasks stay small however many exports there are.
    """
    exports = Window.partitionBy("appointment_id").orderBy("exported_at", *VALUES)
    values = F.struct(*VALUES)
    starts = spread(crm, "appointment_id").select("appointment_id", "exported_at", *VALUES,
                        (~values.eqNullSafe(F.lag(values).over(exports))).cast("int").alias("starts"))
    versions = (
        starts.withColumn("version", F.sum("starts").over(exports))
        .groupBy("appointment_id", "version", *VALUES)
        .agg(F.min("exported_at").alias("valid_from"), F.count(F.lit(1)).alias("exports"))
    )
    following = Window.partitionBy("appointment_id").orderBy("version")
    return versions.select("appointment_id", *VALUES, "valid_from",
                           F.lead("valid_from").over(following).alias("valid_to"), "exports")


# Reference SQL (DuckDB dialect).

CRM_RECORD_HISTORY_SQL = """WITH r AS (
    SELECT *, row_number() OVER o AS place, lag(exported_at) OVER o IS NULL
           OR patient_id IS DISTINCT FROM lag(patient_id) OVER o OR specialty IS DISTINCT FROM lag(specialty) OVER o
           OR appointment_date IS DISTINCT FROM lag(appointment_date) OVER o
           OR status IS DISTINCT FROM lag(status) OVER o OR revenue IS DISTINCT FROM lag(revenue) OVER o AS starts
    FROM crm_exports WINDOW o AS (PARTITION BY appointment_id ORDER BY exported_at)),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY appointment_id ORDER BY place) AS version FROM r),
g AS (SELECT appointment_id, version, any_value(patient_id) AS patient_id, any_value(specialty) AS specialty,
             any_value(appointment_date) AS appointment_date, any_value(status) AS status,
             any_value(revenue) AS revenue, min(exported_at) AS valid_from, count(*) AS exports
      FROM v GROUP BY appointment_id, version)
SELECT appointment_id, patient_id, specialty, appointment_date, status, revenue, valid_from,
       lead(valid_from) OVER (PARTITION BY appointment_id ORDER BY version) AS valid_to, exports
FROM g"""
