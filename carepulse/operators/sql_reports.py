"""The seven relational reports over raw tables as a keyed database would hold them.

Inputs are the raw rows deduplicated on their primary key (first row in file
order), values untouched. Null group keys are kept and ratios round half up on
the exact ratio, using integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.buckets import lead_bucket_open
from carepulse.functions.calendar import iso_year_week
from carepulse.functions.rounding import ratio_half_up
from carepulse.operators.cleaning import KEYED_APPOINTMENTS_CTE, KEYED_PATIENTS_CTE


def _status_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_appts"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_if(F.col("status") == "No-Show").alias("no_shows"),
        F.count("status").alias("_with_status"),
    ]


def _no_show_pct() -> Column:
    """100 * no_shows / rows with a status, half up to one decimal; null without statuses."""
    return (ratio_half_up(F.col("no_shows") * 1000, F.col("_with_status")) / 10).alias("no_show_rate_pct")


def _whole_half_up(total: Column) -> Column:
    return F.round(total, 0).cast("long")


def sql_weekly_kpis(appointments: DataFrame, weeks: int = 12) -> DataFrame:
    """Latest ``weeks`` ISO weeks, newest first; ``week_start`` is the earliest visit of the week."""
    g = appointments.groupBy(iso_year_week(F.col("appointment_date")).alias("year_week")).agg(
        F.min("appointment_date").alias("week_start"),
        *_status_counts(),
        F.sum("revenue").alias("_revenue"),
    )
    return g.select(
        "year_week", "week_start", "total_appts", "completed", "no_shows", _no_show_pct(),
        _whole_half_up(F.col("_revenue")).alias("revenue_aed"),
    ).orderBy(F.desc("year_week")).limit(weeks)


def sql_specialty_performance(appointments: DataFrame) -> DataFrame:
    """KPIs per exact specialty, null included, by whole-number revenue descending."""
    g = appointments.groupBy("specialty").agg(
        *_status_counts(),
        F.sum("revenue").alias("_revenue"),
        F.sum((F.col("consultation_fee") * 100).cast("long")).alias("_fee_cents"),
        F.count("consultation_fee").alias("_fee_n"),
    )
    return g.select(
        "specialty", "total_appts", "completed", "no_shows", _no_show_pct(),
        _whole_half_up(F.col("_revenue")).alias("total_revenue_aed"),
        ratio_half_up(F.col("_fee_cents"), F.col("_fee_n") * 100).alias("avg_fee_aed"),
    ).orderBy(F.desc_nulls_last("total_revenue_aed"), F.asc_nulls_last("specialty"))


def sql_staff_league(staff: DataFrame, top: int = 10) -> DataFrame:
    """Top staff by the exact mean raw SLA rate, percentages rounded once, half up."""
    keys = ["staff_id", "staff_name", "role"]

    def units(c):
        return (F.col(c) * 10000).cast("long")

    g = staff.groupBy(*keys).agg(
        F.sum("appointments_handled").cast("long").alias("total_handled"),
        F.sum(units("sla_met_rate")).alias("_sla_u"),
        F.count("sla_met_rate").alias("_sla_n"),
        F.sum("escalations").cast("long").alias("total_escalations"),
        F.sum(units("followup_rate")).alias("_fu_u"),
        F.count("followup_rate").alias("_fu_n"),
    )
    return g.select(
        *keys, "total_handled",
        (ratio_half_up(F.col("_sla_u"), F.col("_sla_n") * 10) / 10).alias("avg_sla_pct"),
        "total_escalations",
        (ratio_half_up(F.col("_fu_u"), F.col("_fu_n") * 10) / 10).alias("avg_followup_pct"),
    ).orderBy(F.desc_nulls_last("avg_sla_pct"), *[F.asc(k) for k in keys]).limit(top)


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; null if either part is null."""
    return F.concat(first, F.lit(" "), last)


def sql_followup_gaps(appointments: DataFrame, patients: DataFrame, as_of="2024-12-31", top: int = 50) -> DataFrame:
    """The ``top`` oldest completed visits needing follow-up with no reminder, registered patients only.

    Only a patient's own ``top`` oldest gaps can be in the result, so no more reach the join, however many
    visits an id has.
    """
    own = Window.partitionBy("patient_id").orderBy("appointment_date", "appointment_id")
    gaps = appointments.filter(
        (F.col("follow_up_needed") == "Yes") & (F.col("status") == "Completed") & (F.col("reminder_sent") == "No")
        & F.col("patient_id").isNotNull()
    ).withColumn("_place", F.row_number().over(own)).filter(F.col("_place") <= top)
    pats = patients.select("patient_id", "first_name", "last_name", "preferred_channel")
    return (
        gaps.join(pats, "patient_id", "inner")
        .select(
            "appointment_id", "patient_id",
            full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"),
            "preferred_channel", "specialty", "appointment_date",
            F.datediff(F.lit(as_of).cast("date"), F.col("appointment_date")).alias("days_since"),
        )
        .orderBy(F.desc("days_since"), F.asc("appointment_id"))
        .limit(top)
    )


def sql_no_show_by_lead(appointments: DataFrame) -> DataFrame:
    """No-show rate per open-ended lead bucket of the raw lead days (every value falls in a bucket)."""
    g = appointments.groupBy(lead_bucket_open(F.col("lead_days")).alias("lead_bucket")).agg(*_status_counts())
    return g.select("lead_bucket", "total_appts", "no_shows", _no_show_pct()).orderBy(
        F.desc_nulls_last("no_show_rate_pct"), F.asc("lead_bucket")
    )


def sql_monthly_revenue(appointments: DataFrame) -> DataFrame:
    """Monthly visit count and whole-number revenue (as entered), in calendar order."""
    d = F.col("appointment_date")
    g = appointments.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("total_appts"),
        F.sum("revenue").alias("_revenue"),
    )
    period = F.concat(
        F.date_format(F.make_date(F.col("year"), F.col("month"), F.lit(1)), "MMM"), F.lit(" "),
        F.col("year").cast("string"),
    )
    return g.select(
        "year", "month", period.alias("period"), "total_appts",
        _whole_half_up(F.col("_revenue")).alias("revenue_aed"),
    ).orderBy("year", "month")


def sql_repeat_no_shows(appointments: DataFrame, min_no_shows: int = 2) -> DataFrame:
    """Patients (null id as its own group) with at least ``min_no_shows`` no-shows, most first."""
    return (
        appointments.filter(F.col("status") == "No-Show")
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("total_noshows"), F.max("appointment_date").alias("last_noshow_date"))
        .filter(F.col("total_noshows") >= min_no_shows)
        .orderBy(F.desc("total_noshows"), F.asc_nulls_last("patient_id"))
    )


# Reference SQL (DuckDB dialect). Half-up percentages use the exact integer form
# floor((2000 * k + n) / (2 * n)) / 10.

def _pct_sql(k: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN floor((2000 * {k} + {n}) / (2 * {n})) / 10 END"


SQL_WEEKLY_KPIS_SQL = f"""WITH {KEYED_APPOINTMENTS_CTE}
SELECT CAST(isoyear(appointment_date) * 100 + week(appointment_date) AS INTEGER) AS year_week,
       min(appointment_date) AS week_start, count(*) AS total_appts,
       sum(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END) AS completed, sum(CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END) AS no_shows,
       {_pct_sql("sum(CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END)", "count(status)")} AS no_show_rate_pct,
       CAST(round(sum(revenue), 0) AS BIGINT) AS revenue_aed
FROM keyed_appointments GROUP BY 1 ORDER BY year_week DESC LIMIT 12"""

SQL_SPECIALTY_PERFORMANCE_SQL = f"""WITH {KEYED_APPOINTMENTS_CTE}
SELECT specialty, count(*) AS total_appts, sum(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END) AS completed,
       sum(CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END) AS no_shows,
       {_pct_sql("sum(CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END)", "count(status)")} AS no_show_rate_pct,
       CAST(round(sum(revenue), 0) AS BIGINT) AS total_revenue_aed,
       CAST(CASE WHEN count(consultation_fee) > 0 THEN floor((2 * CAST(sum(consultation_fee * 100) AS BIGINT)
            + 100 * count(consultation_fee)) / (200 * count(consultation_fee))) END AS BIGINT) AS avg_fee_aed
FROM keyed_appointments GROUP BY specialty
ORDER BY total_revenue_aed DESC NULLS LAST, specialty NULLS LAST"""

SQL_STAFF_LEAGUE_SQL = """WITH g AS (
    SELECT staff_id, staff_name, role, CAST(sum(appointments_handled) AS BIGINT) AS total_handled,
           CAST(sum(sla_met_rate * 10000) AS BIGINT) AS s, count(sla_met_rate) AS n,
           CAST(sum(escalations) AS BIGINT) AS total_escalations,
           CAST(sum(followup_rate * 10000) AS BIGINT) AS fs, count(followup_rate) AS fn
    FROM staff_performance GROUP BY staff_id, staff_name, role
)
SELECT staff_id, staff_name, role, total_handled,
       CASE WHEN n > 0 THEN floor((2 * s + 10 * n) / (20 * n)) / 10 END AS avg_sla_pct,
       total_escalations,
       CASE WHEN fn > 0 THEN floor((2 * fs + 10 * fn) / (20 * fn)) / 10 END AS avg_followup_pct
FROM g ORDER BY avg_sla_pct DESC NULLS LAST, staff_id, staff_name, role LIMIT 10"""

SQL_FOLLOWUP_GAPS_SQL = f"""WITH {KEYED_APPOINTMENTS_CTE}, {KEYED_PATIENTS_CTE}
SELECT a.appointment_id, a.patient_id, p.first_name || ' ' || p.last_name AS patient_name,
       p.preferred_channel, a.specialty, a.appointment_date,
       CAST(DATE '2024-12-31' - a.appointment_date AS INTEGER) AS days_since
FROM keyed_appointments a JOIN keyed_patients p ON a.patient_id = p.patient_id
WHERE a.follow_up_needed = 'Yes' AND a.status = 'Completed' AND a.reminder_sent = 'No'
ORDER BY days_since DESC, a.appointment_id LIMIT 50"""

SQL_NO_SHOW_BY_LEAD_SQL = f"""WITH {KEYED_APPOINTMENTS_CTE}
SELECT CASE WHEN lead_days <= 3 THEN 'Same-week' WHEN lead_days <= 7 THEN '1 week'
            WHEN lead_days <= 14 THEN '2 weeks' WHEN lead_days <= 30 THEN '1 month'
            ELSE '30+ days' END AS lead_bucket,
       count(*) AS total_appts, sum(CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END) AS no_shows,
       {_pct_sql("sum(CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END)", "count(status)")} AS no_show_rate_pct
FROM keyed_appointments GROUP BY 1 ORDER BY no_show_rate_pct DESC NULLS LAST, lead_bucket"""

SQL_MONTHLY_REVENUE_SQL = f"""WITH {KEYED_APPOINTMENTS_CTE}
SELECT CAST(year(appointment_date) AS INTEGER) AS year, CAST(month(appointment_date) AS INTEGER) AS month,
       strftime(min(appointment_date), '%b %Y') AS period, count(*) AS total_appts,
       CAST(round(sum(revenue), 0) AS BIGINT) AS revenue_aed
FROM keyed_appointments GROUP BY 1, 2 ORDER BY year, month"""

SQL_REPEAT_NO_SHOWS_SQL = f"""WITH {KEYED_APPOINTMENTS_CTE}
SELECT patient_id, count(*) AS total_noshows, max(appointment_date) AS last_noshow_date
FROM keyed_appointments WHERE status = 'No-Show' GROUP BY patient_id HAVING count(*) >= 2
ORDER BY total_noshows DESC, patient_id NULLS LAST"""
