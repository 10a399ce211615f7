"""Operational report tables: weekly KPIs, specialty with revenue bar, staff SLA rating,
follow-up actions and the no-show colour-scale position.

The visual rules of a spreadsheet report (data bar, colour scale, red/amber/green
fills, urgency highlight) are computed here as ordinary columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.cleaning import APPOINTMENTS_CLEAN_CTE, PATIENTS_CLEAN_CTE
from carepulse.operators.sql_reports import full_name
from carepulse.operators.summaries import WEEKLY_SUMMARY_SQL


def report_weekly_kpis(weekly: DataFrame, rows: int = 12) -> DataFrame:
    """The last ``rows`` weekly-summary rows by (year, week), oldest first (top-k, then a small sort)."""
    latest = weekly.orderBy(F.desc("year"), F.desc("week")).limit(rows)
    return latest.orderBy("year", "week")


def report_specialty(specialty: DataFrame) -> DataFrame:
    """Specialty summary in its order, plus the revenue bar scaled between lowest and highest revenue."""
    bounds = specialty.agg(F.min("total_revenue").alias("_lo"), F.max("total_revenue").alias("_hi"))
    ordered = specialty.withColumn("_pos", F.monotonically_increasing_id())
    bar = F.try_divide(
        (F.col("total_revenue") - F.col("_lo")).cast("double"), (F.col("_hi") - F.col("_lo")).cast("double")
    )
    return (
        ordered.crossJoin(F.broadcast(bounds))
        .select(
            "specialty", "total_appts", "completed", "no_shows", "no_show_rate", "total_revenue", "avg_fee",
            F.when(F.col("_hi") != F.col("_lo"), bar).alias("revenue_bar"), "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def sla_rating(pct, green: float = 90.0, amber: float = 80.0):
    """Green from ``green``, amber from ``amber``, red below; null stays null."""
    return F.when(pct >= green, F.lit("green")).when(pct >= amber, F.lit("amber")).when(pct.isNotNull(), F.lit("red"))


def report_staff_rag(staff_summary: DataFrame, green: float = 90.0, amber: float = 80.0) -> DataFrame:
    """Staff summary in its order, plus an SLA rating applied to the rounded SLA percentage."""
    return staff_summary.withColumn("sla_rating", sla_rating(F.col("avg_sla_pct"), green, amber)).orderBy(
        F.desc_nulls_last("avg_sla_pct"), "staff_id", "staff_name", "role"
    )


def report_followup_actions(appointments_clean: DataFrame, patients_clean: DataFrame, as_of="2024-12-31",
                            rows: int = 100, urgent_after_days: int = 60) -> DataFrame:
    """The ``rows`` oldest completed visits needing follow-up, with cleaned name and channel.

    The rows are chosen first, by a bounded sort in each partition, so at most ``rows`` visits meet the
    patient join. Clean patient ids are unique, so the join adds none.
    """
    due = (
        appointments_clean.filter((F.col("follow_up_needed") == "Yes") & (F.col("status") == "Completed"))
        .select("appointment_id", "patient_id", "specialty", "appointment_date")
        .orderBy("appointment_date", "appointment_id").limit(rows)
    )
    pats = patients_clean.select("patient_id", "first_name", "last_name", "preferred_channel")
    days = F.datediff(F.lit(as_of).cast("date"), F.col("appointment_date"))
    return (
        due.join(pats, "patient_id", "left")
        .select(
            "appointment_id", "patient_id",
            full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"),
            "specialty", "appointment_date", days.alias("days_since"), "preferred_channel",
            F.lit("Call / Message").alias("action"),
            (days > urgent_after_days).alias("urgent"),
        )
        .orderBy(F.desc("days_since"), F.asc("appointment_id"))
    )


def report_no_show_scale(weekly_report: DataFrame) -> DataFrame:
    """Position of each row's no-show rate on a min / median / max colour scale (0, 0.5, 1)."""
    stats = weekly_report.agg(
        F.min("no_show_rate").alias("_lo"),
        F.percentile(F.col("no_show_rate"), F.lit(0.5)).alias("_mid"),
        F.max("no_show_rate").alias("_hi"),
    )
    x, lo, mid, hi = F.col("no_show_rate"), F.col("_lo"), F.col("_mid"), F.col("_hi")
    low_part = F.when(mid == lo, F.lit(0.5)).otherwise(F.lit(0.5) * (x - lo) / (mid - lo))
    high_part = F.when(hi == mid, F.lit(0.5)).otherwise(F.lit(0.5) + F.lit(0.5) * (x - mid) / (hi - mid))
    pos = F.when(x.isNull(), F.lit(None).cast("double")).when(x <= mid, low_part).otherwise(high_part)
    return (
        weekly_report.crossJoin(F.broadcast(stats))
        .select("year", "week", "no_show_rate", pos.cast("double").alias("scale_pos"))
        .orderBy("year", "week")
    )


# Reference SQL (DuckDB dialect).

REPORT_WEEKLY_KPIS_SQL = f"""SELECT * FROM (
    SELECT * FROM ({WEEKLY_SUMMARY_SQL}) ORDER BY year DESC, week DESC LIMIT 12
) ORDER BY year, week"""

REPORT_FOLLOWUP_ACTIONS_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}, {PATIENTS_CLEAN_CTE}
SELECT a.appointment_id, a.patient_id, p.first_name || ' ' || p.last_name AS patient_name, a.specialty,
       a.appointment_date, CAST(DATE '2024-12-31' - a.appointment_date AS INTEGER) AS days_since,
       p.preferred_channel, 'Call / Message' AS action,
       CAST(DATE '2024-12-31' - a.appointment_date AS INTEGER) > 60 AS urgent
FROM appointments_clean a LEFT JOIN patients_clean p ON a.patient_id = p.patient_id
WHERE a.follow_up_needed = 'Yes' AND a.status = 'Completed'
ORDER BY days_since DESC, a.appointment_id LIMIT 100"""
