"""Cleaning of the patient register, the appointment book and weekly staff figures.

Inputs carry the file-order column ``_row_order`` (see
:func:`carepulse.sources.tables.load`) so that keep-first deduplication picks the
row that was read first, on any number of files and partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.buckets import clip, lead_bucket_binned
from carepulse.functions.calendar import week_label
from carepulse.functions.rounding import half_even_scaled
from carepulse.functions.text import clean_text
from carepulse.sources.schemas import MONEY
from carepulse.sources.tables import ROW_ORDER, keep_first

PATIENT_COLUMNS = [
    "patient_id", "first_name", "last_name", "dob", "age", "gender",
    "insurance", "preferred_channel", "registration_date", "active",
]
APPOINTMENT_COLUMNS = [
    "appointment_id", "patient_id", "specialty", "appointment_date", "booking_date", "lead_days",
    "status", "consultation_fee", "revenue", "follow_up_needed", "channel_used", "reminder_sent",
]
APPOINTMENT_ADDED = [
    "month", "month_name", "year", "week", "quarter", "day_of_week",
    "is_no_show", "is_completed", "lead_bucket",
]


def _text_columns(df: DataFrame, columns: list[str]) -> list[str]:
    kinds = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in columns if isinstance(kinds[c], T.StringType)]


def clean_patients(patients: DataFrame, age_range: tuple[int, int] = (0, 110)) -> DataFrame:
    """Trim and title-case every text column (the id too), keep the first row per clean id, clip age.

    The id is normalised before deduplication, so `` p1`` and ``P1`` are one patient.
    """
    text_cols = [c for c in _text_columns(patients, PATIENT_COLUMNS) if c != "patient_id"]
    # Only the key must be clean before the deduplication shuffle; the other text
    # columns are cleaned after it, in parallel and only for the rows kept.
    keyed = patients.withColumn("patient_id", clean_text(F.col("patient_id")))
    first = keep_first(keyed, "patient_id")
    lo, hi = age_range
    return first.withColumns(
        {**{c: clean_text(F.col(c)) for c in text_cols}, "age": clip(F.col("age"), lo, hi)}
    ).select(*PATIENT_COLUMNS)


def flag(c, value: str):
    """1 where ``c`` equals ``value`` exactly, else 0 (null gives 0)."""
    return F.when(c == value, F.lit(1)).otherwise(F.lit(0))


def clean_appointments(appointments: DataFrame) -> DataFrame:
    """Keep the first row per exact appointment id, clip lead days at 0, recompute revenue,
    and add calendar, week, flag and lead-bucket columns. Text is kept as entered."""
    first = keep_first(appointments, "appointment_id")
    d = F.col("appointment_date")
    lead = clip(F.col("lead_days"), 0)
    status = F.col("status")
    return first.withColumns(
        {
            "lead_days": lead,
            "revenue": F.when(status == "Completed", F.col("consultation_fee"))
            .otherwise(F.lit(0).cast(MONEY))
            .cast(MONEY),
        }
    ).select(
        *APPOINTMENT_COLUMNS,
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.year(d).alias("year"),
        week_label(d).alias("week"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        flag(status, "No-Show").alias("is_no_show"),
        flag(status, "Completed").alias("is_completed"),
        lead_bucket_binned(F.col("lead_days")).alias("lead_bucket"),
    )


def clean_staff(staff: DataFrame) -> DataFrame:
    """Keep every row; add month, month name and year of ``week_start`` and SLA and
    follow-up percentages rounded to one decimal (ties to even on the scaled double)."""
    w = F.col("week_start")
    cols = [c for c in staff.columns if c != ROW_ORDER]
    return staff.select(
        *cols,
        F.month(w).alias("month"),
        F.date_format(w, "MMM").alias("month_name"),
        F.year(w).alias("year"),
        half_even_scaled(F.col("sla_met_rate").cast("double") * 100).alias("sla_met_pct"),
        half_even_scaled(F.col("followup_rate").cast("double") * 100).alias("followup_pct"),
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names; file order is the scan order of each view. Queries in other modules build on
# these common table expressions.

_TRIM = r"regexp_replace({c}, '^[\s\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+|[\s\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+$', '', 'g')"


def _title_sql(c: str) -> str:
    trimmed = _TRIM.format(c=c)
    return (f"array_to_string(list_transform(regexp_extract_all({trimmed}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


KEYED_APPOINTMENTS_CTE = """keyed_appointments AS (
    SELECT * EXCLUDE (_pos) FROM (SELECT *, row_number() OVER () AS _pos FROM appointment_logs)
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY _pos) = 1
)"""

KEYED_PATIENTS_CTE = """keyed_patients AS (
    SELECT * EXCLUDE (_pos) FROM (SELECT *, row_number() OVER () AS _pos FROM patient_records)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _pos) = 1
)"""

APPOINTMENTS_CLEAN_CTE = KEYED_APPOINTMENTS_CTE + """,
clipped AS (
    SELECT * REPLACE (CASE WHEN lead_days < 0 THEN 0 ELSE lead_days END AS lead_days) FROM keyed_appointments
),
appointments_clean AS (
    SELECT appointment_id, patient_id, specialty, appointment_date, booking_date, lead_days, status,
           consultation_fee,
           CAST(CASE WHEN status = 'Completed' THEN consultation_fee ELSE 0 END AS DECIMAL(8,2)) AS revenue,
           follow_up_needed, channel_used, reminder_sent,
           CAST(month(appointment_date) AS INTEGER) AS month,
           strftime(appointment_date, '%b') AS month_name,
           CAST(year(appointment_date) AS INTEGER) AS year,
           strftime(CAST(date_trunc('week', appointment_date) AS DATE), '%Y-%m-%d') || '/' ||
             strftime(CAST(date_trunc('week', appointment_date) AS DATE) + 6, '%Y-%m-%d') AS week,
           CAST(quarter(appointment_date) AS INTEGER) AS quarter,
           strftime(appointment_date, '%A') AS day_of_week,
           CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END AS is_no_show,
           CASE WHEN status = 'Completed' THEN 1 ELSE 0 END AS is_completed,
           CASE WHEN lead_days > 0 AND lead_days <= 3 THEN 'Same-week'
                WHEN lead_days > 3 AND lead_days <= 7 THEN '1 week'
                WHEN lead_days > 7 AND lead_days <= 14 THEN '2 weeks'
                WHEN lead_days > 14 AND lead_days <= 30 THEN '1 month'
                WHEN lead_days > 30 AND lead_days <= 999 THEN '30+ days' END AS lead_bucket
    FROM clipped
)"""

CLEAN_APPOINTMENTS_SQL = f"WITH {APPOINTMENTS_CLEAN_CTE} SELECT * FROM appointments_clean"

PATIENTS_CLEAN_CTE = f"""titled_patients AS (
    SELECT {_title_sql('patient_id')} AS patient_id, {_title_sql('first_name')} AS first_name,
           {_title_sql('last_name')} AS last_name, dob, age, {_title_sql('gender')} AS gender,
           {_title_sql('insurance')} AS insurance, {_title_sql('preferred_channel')} AS preferred_channel,
           registration_date, {_title_sql('active')} AS active,
           row_number() OVER () AS _pos
    FROM patient_records
),
patients_clean AS (
    SELECT * EXCLUDE (_pos) REPLACE (
        CAST(CASE WHEN age < 0 THEN 0 WHEN age > 110 THEN 110 ELSE age END AS INTEGER) AS age)
    FROM titled_patients
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _pos) = 1
)"""

CLEAN_PATIENTS_SQL = f"WITH {PATIENTS_CLEAN_CTE} SELECT * FROM patients_clean"

STAFF_CLEAN_CTE = """staff_clean AS (
    SELECT *, CAST(month(week_start) AS INTEGER) AS month, strftime(week_start, '%b') AS month_name,
           CAST(year(week_start) AS INTEGER) AS year,
           round_even(CAST(sla_met_rate AS DOUBLE) * 100 * 10, 0) / 10 AS sla_met_pct,
           round_even(CAST(followup_rate AS DOUBLE) * 100 * 10, 0) / 10 AS followup_pct
    FROM staff_performance
)"""

CLEAN_STAFF_SQL = f"WITH {STAFF_CLEAN_CTE} SELECT * FROM staff_clean"
