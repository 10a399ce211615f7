"""The changes that bring the CRM's visit records into line with the operations log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.upsert import keep_latest

COLUMNS = ["patient_id", "specialty", "appointment_date", "status", "revenue"]


def crm_correction_feed(ops: DataFrame, crm: DataFrame, tolerance: float = 1) -> DataFrame:
    """One row per logged appointment that the CRM lacks ('insert') or holds with other values ('update').

    Both sides count by their latest row. A null in the log never overwrites a CRM value, and revenues up
    to ``tolerance`` apart agree. The columns hold what the CRM should store; ``changed`` names those that
    differ. Applying the feed and running again gives no rows.
    """
    logged = keep_latest(ops, "appointment_id", "logged_at").select(
        "appointment_id", *[F.col(c).alias(f"log_{c}") for c in COLUMNS])
    held = keep_latest(crm, "appointment_id", "exported_at").select("appointment_id", *COLUMNS, F.lit(True).alias("held"))

    def differs(c: str) -> Column:
        log, own = F.col(f"log_{c}"), F.col(c)
        unequal = F.abs(log - own) > tolerance if c == "revenue" else log != own
        return log.isNotNull() & (own.isNull() | unequal)

    changed = F.concat_ws(",", *[F.when(differs(c), F.lit(c)) for c in COLUMNS])
    return (
        logged.join(held, "appointment_id", "left")
        .select("appointment_id", F.when(F.col("held"), "update").otherwise("insert").alias("action"),
                *[F.coalesce(f"log_{c}", c).alias(c) for c in COLUMNS],
                F.when(F.col("held"), changed).alias("changed"))
        .filter("action = 'insert' OR changed <> ''")
    )


# Reference SQL (DuckDB dialect).

CRM_CORRECTION_FEED_SQL = """WITH o AS (
    SELECT * FROM operational_logs QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY logged_at DESC) = 1),
c AS (SELECT * FROM crm_exports QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY exported_at DESC) = 1),
f AS (
    SELECT o.appointment_id, CASE WHEN c.appointment_id IS NULL THEN 'insert' ELSE 'update' END AS action,
           coalesce(o.patient_id, c.patient_id) AS patient_id, coalesce(o.specialty, c.specialty) AS specialty,
           coalesce(o.appointment_date, c.appointment_date) AS appointment_date,
           coalesce(o.status, c.status) AS status, coalesce(o.revenue, c.revenue) AS revenue,
           CASE WHEN c.appointment_id IS NOT NULL THEN concat_ws(',',
               CASE WHEN o.patient_id IS NOT NULL AND o.patient_id IS DISTINCT FROM c.patient_id THEN 'patient_id' END,
               CASE WHEN o.specialty IS NOT NULL AND o.specialty IS DISTINCT FROM c.specialty THEN 'specialty' END,
               CASE WHEN o.appointment_date IS DISTINCT FROM c.appointment_date AND o.appointment_date IS NOT NULL
                    THEN 'appointment_date' END,
               CASE WHEN o.status IS NOT NULL AND o.status IS DISTINCT FROM c.status THEN 'status' END,
               CASE WHEN o.revenue IS NOT NULL AND coalesce(abs(o.revenue - c.revenue) > 1, true) THEN 'revenue' END)
           END AS changed
    FROM o LEFT JOIN c ON o.appointment_id = c.appointment_id)
SELECT * FROM f WHERE action = 'insert' OR changed <> ''"""
