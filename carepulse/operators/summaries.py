"""KPI summaries over cleaned tables: weekly, specialty, staff, quality snapshot, row counts.

All are single hash aggregations (partial aggregation before the shuffle), so a
hot group key costs one partial row per task, not one task holding the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.rounding import half_even_scaled, ratio_half_even
from carepulse.operators.cleaning import APPOINTMENTS_CLEAN_CTE, STAFF_CLEAN_CTE


def _pct(part: str, whole: str):
    """``part / whole * 100`` in double precision, rounded to one decimal (ties to even on that double)."""
    return half_even_scaled((F.col(part) / F.col(whole)) * 100)


def _cents(c):
    return (F.col(c) * 100).cast("long")


def weekly_summary(appointments_clean: DataFrame) -> DataFrame:
    """KPIs per (calendar year, Monday-to-Sunday week label); a week spanning New Year gives two rows."""
    g = (
        appointments_clean.filter(F.col("year").isNotNull() & F.col("week").isNotNull())
        .groupBy("year", "week")
        .agg(
            F.count(F.lit(1)).alias("total_appts"),
            F.sum("is_completed").cast("long").alias("completed"),
            F.sum("is_no_show").cast("long").alias("no_shows"),
            F.sum("revenue").alias("_revenue"),
            F.sum("lead_days").alias("_lead_sum"),
            F.count("lead_days").alias("_lead_n"),
        )
    )
    return g.select(
        "year",
        "week",
        "total_appts",
        "completed",
        "no_shows",
        F.coalesce(F.bround(F.col("_revenue"), 0).cast("long"), F.lit(0).cast("long")).alias("revenue_aed"),
        (ratio_half_even(F.col("_lead_sum") * 10, F.col("_lead_n")) / 10).alias("avg_lead_days"),
        _pct("no_shows", "total_appts").alias("no_show_rate"),
        _pct("completed", "total_appts").alias("completion_rate"),
    ).orderBy("year", "week")


def specialty_summary(appointments_clean: DataFrame) -> DataFrame:
    """KPIs per exact specialty (null dropped), by unrounded revenue descending."""
    g = (
        appointments_clean.filter(F.col("specialty").isNotNull())
        .groupBy("specialty")
        .agg(
            F.count(F.lit(1)).alias("total_appts"),
            F.sum("is_completed").cast("long").alias("completed"),
            F.sum("is_no_show").cast("long").alias("no_shows"),
            F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(18,2)")).alias("_revenue"),
            F.sum(_cents("consultation_fee")).alias("_fee_cents"),
            F.count("consultation_fee").alias("_fee_n"),
        )
    )
    return g.select(
        "specialty",
        "total_appts",
        "completed",
        "no_shows",
        F.bround(F.col("_revenue"), 0).cast("long").alias("total_revenue"),
        ratio_half_even(F.col("_fee_cents"), F.col("_fee_n") * 100).alias("avg_fee"),
        _pct("no_shows", "total_appts").alias("no_show_rate"),
        "_revenue",
    ).orderBy(F.desc("_revenue"), F.asc("specialty")).drop("_revenue")


def staff_summary(staff_clean: DataFrame) -> DataFrame:
    """Per (staff_id, staff_name, role): sums and means of the already rounded percentages.

    Means are taken over integer tenths, so they do not depend on summation order.
    """
    def tenths(c):
        return F.rint(F.col(c) * 10).cast("long")

    g = staff_clean.groupBy("staff_id", "staff_name", "role").agg(
        F.coalesce(F.sum("appointments_handled"), F.lit(0)).cast("long").alias("total_appts_handled"),
        F.sum(tenths("sla_met_pct")).alias("_sla_t"),
        F.count("sla_met_pct").alias("_sla_n"),
        F.coalesce(F.sum("escalations"), F.lit(0)).cast("long").alias("total_escalations"),
        F.sum(tenths("followup_pct")).alias("_fu_t"),
        F.count("followup_pct").alias("_fu_n"),
        F.sum(tenths("avg_handle_time_min")).alias("_ht_t"),
        F.count("avg_handle_time_min").alias("_ht_n"),
    )
    return g.select(
        "staff_id",
        "staff_name",
        "role",
        "total_appts_handled",
        (ratio_half_even(F.col("_sla_t"), F.col("_sla_n")) / 10).alias("avg_sla_pct"),
        "total_escalations",
        (ratio_half_even(F.col("_fu_t"), F.col("_fu_n")) / 10).alias("avg_followup_pct"),
        (ratio_half_even(F.col("_ht_t"), F.col("_ht_n")) / 10).alias("avg_handle_min"),
    ).orderBy(F.desc_nulls_last("avg_sla_pct"), "staff_id", "staff_name", "role")


def quality_snapshot(appointments_clean: DataFrame) -> DataFrame:
    """One row: appointment count, no-show share, total revenue, first and last date."""
    return appointments_clean.agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.avg("is_no_show").cast("double").alias("no_show_rate"),
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.min("appointment_date").alias("first_date"),
        F.max("appointment_date").alias("last_date"),
    )


def table_row_counts(counts: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows loaded and rows left after cleaning, per input table.

    ``counts`` maps a table name to (raw rows, cleaned rows); each pair is reduced
    to one aggregate row and the rows are unioned, so nothing is collected.
    """
    parts = []
    for name, (raw, cleaned) in counts.items():
        loaded = raw.agg(F.count(F.lit(1)).alias("rows_loaded"))
        kept = cleaned.agg(F.count(F.lit(1)).alias("rows_cleaned"))
        parts.append(loaded.crossJoin(kept).select(F.lit(name).alias("table_name"), "rows_loaded", "rows_cleaned"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rows_dropped", F.col("rows_loaded") - F.col("rows_cleaned"))


# Reference SQL (DuckDB dialect).

WEEKLY_SUMMARY_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}
SELECT year, week, count(*) AS total_appts, sum(is_completed) AS completed, sum(is_no_show) AS no_shows,
       CAST(coalesce(round_even(CAST(sum(revenue) AS DOUBLE), 0), 0) AS BIGINT) AS revenue_aed,
       round_even(CAST(10 * sum(lead_days) AS DOUBLE) / count(lead_days), 0) / 10 AS avg_lead_days,
       round_even(CAST(sum(is_no_show) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS no_show_rate,
       round_even(CAST(sum(is_completed) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS completion_rate
FROM appointments_clean GROUP BY year, week ORDER BY year, week"""

SPECIALTY_SUMMARY_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}
SELECT specialty, count(*) AS total_appts, sum(is_completed) AS completed, sum(is_no_show) AS no_shows,
       CAST(round_even(CAST(coalesce(sum(revenue), 0) AS DOUBLE), 0) AS BIGINT) AS total_revenue,
       CAST(round_even(CAST(sum(consultation_fee) AS DOUBLE) / count(consultation_fee), 0) AS BIGINT) AS avg_fee,
       round_even(CAST(sum(is_no_show) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS no_show_rate
FROM appointments_clean WHERE specialty IS NOT NULL
GROUP BY specialty ORDER BY coalesce(sum(revenue), 0) DESC, specialty"""

STAFF_SUMMARY_SQL = f"""WITH {STAFF_CLEAN_CTE}
SELECT staff_id, staff_name, role,
       CAST(coalesce(sum(appointments_handled), 0) AS BIGINT) AS total_appts_handled,
       round_even(CAST(sum(round(sla_met_pct * 10)) AS DOUBLE) / count(sla_met_pct), 0) / 10 AS avg_sla_pct,
       CAST(coalesce(sum(escalations), 0) AS BIGINT) AS total_escalations,
       round_even(CAST(sum(round(followup_pct * 10)) AS DOUBLE) / count(followup_pct), 0) / 10 AS avg_followup_pct,
       round_even(CAST(sum(avg_handle_time_min * 10) AS DOUBLE) / count(avg_handle_time_min), 0) / 10 AS avg_handle_min
FROM staff_clean GROUP BY staff_id, staff_name, role
ORDER BY avg_sla_pct DESC NULLS LAST, staff_id, staff_name, role"""

QUALITY_SNAPSHOT_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}
SELECT count(*) AS total_appointments, avg(is_no_show) AS no_show_rate,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
       min(appointment_date) AS first_date, max(appointment_date) AS last_date
FROM appointments_clean"""
