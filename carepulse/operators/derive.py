"""Deterministic derivations checked against entered values: age, lead days, fees,
follow-up rates, no-show risk and the staff-week spine."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.calendar import monday
from carepulse.functions.rounding import ratio_half_even
from carepulse.session import saved
from carepulse.sources.schemas import RATE


def _matches(a, b):
    """True if equal, false if different, null if either is null."""
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean")).otherwise(a == b)


def derive_age(patients: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Age in whole 365-day blocks from dob to ``as_of`` (birthdays ignored), against the entered age."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("dob"))
    derived = F.floor(days / F.lit(365)).cast("int")
    return patients.select(
        "patient_id", "dob", "age", derived.alias("derived_age"),
        _matches(F.col("age"), derived).alias("age_matches"),
    )


def derive_lead_days(appointments: DataFrame) -> DataFrame:
    """Days from booking to visit (negative if booked after), against the entered lead days."""
    derived = F.datediff(F.col("appointment_date"), F.col("booking_date"))
    return appointments.select(
        "appointment_id", "appointment_date", "booking_date", "lead_days",
        derived.alias("derived_lead_days"), _matches(F.col("lead_days"), derived).alias("lead_matches"),
    )


def apply_fee_schedule(appointments_clean: DataFrame, fee_schedule: DataFrame,
                       max_broadcast_rows: int = 100_000) -> DataFrame:
    """List price of each visit by exact specialty, and whether the charged fee matches it.

    A join on specialty has only a handful of keys, so a shuffle join would put
    each specialty's visits in one task. The schedule (one row per specialty) is
    therefore broadcast once its row count is checked to be at most
    ``max_broadcast_rows``; beyond that it falls back to a plain join, which
    adaptive execution splits by skew.
    """
    fees = fee_schedule.select("specialty", F.col("consultation_fee").alias("list_fee"))
    if fees.count() <= max_broadcast_rows:
        fees = F.broadcast(fees)
    return appointments_clean.join(fees, "specialty", "left").select(
        "appointment_id", "specialty", "consultation_fee", "list_fee",
        _matches(F.col("consultation_fee"), F.col("list_fee")).alias("fee_matches"),
    )


def derive_followup_rate(staff: DataFrame) -> DataFrame:
    """completed / due rounded to four decimals, ties to even on the exact ratio; null if due is 0."""
    ten_thousandths = ratio_half_even(F.col("followups_completed").cast("long") * 10000, F.col("followups_due"))
    derived = (ten_thousandths.cast("decimal(20,0)") * F.lit(Decimal("0.0001"))).try_cast(RATE)
    return staff.select(
        "staff_id", "week_start", "followups_due", "followups_completed", "followup_rate",
        derived.alias("derived_rate"), _matches(F.col("followup_rate"), derived).alias("rate_matches"),
    )


def flag_no_show_risk(appointments_clean: DataFrame, patients_clean: DataFrame, min_lead_days: int = 18) -> DataFrame:
    """At risk: booked more than ``min_lead_days`` ahead by a patient whose cleaned insurance is exactly No.

    The patients are saved first, so that the join has a plain shuffle on either side and adaptive
    execution can split a patient with very many visits.
    """
    ins = saved(patients_clean.select("patient_id", "insurance"), "patient_insurance")
    risk = F.coalesce((F.col("lead_days") > min_lead_days) & (F.col("insurance") == "No"), F.lit(False))
    return appointments_clean.join(ins, "patient_id", "left").select(
        "appointment_id", "patient_id", "lead_days", "insurance", risk.alias("no_show_risk")
    )


def staff_week_spine(staff: DataFrame) -> DataFrame:
    """Every Monday from each staff member's first to last reported week, with reports per week.

    Reports are counted per (staff, Monday) first; the spine is generated from
    each member's first and last Monday and left-joined to those counts.
    """
    counts = staff.groupBy("staff_id", monday(F.col("week_start")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows_reported")
    )
    spine = counts.groupBy("staff_id").agg(F.min("week_start").alias("_first"), F.max("week_start").alias("_last"))
    weeks = spine.select(
        "staff_id", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    return weeks.join(counts, ["staff_id", "week_start"], "left").select(
        "staff_id", "week_start", F.coalesce(F.col("rows_reported"), F.lit(0)).cast("long").alias("rows_reported")
    )


# Reference SQL (DuckDB dialect).

DERIVE_LEAD_DAYS_SQL = """SELECT appointment_id, appointment_date, booking_date, lead_days,
       CAST(appointment_date - booking_date AS INTEGER) AS derived_lead_days,
       lead_days = CAST(appointment_date - booking_date AS INTEGER) AS lead_matches
FROM appointment_logs"""

DERIVE_AGE_SQL = """SELECT patient_id, dob, age, CAST(floor((DATE '2024-12-31' - dob) / 365) AS INTEGER) AS derived_age,
       age = CAST(floor((DATE '2024-12-31' - dob) / 365) AS INTEGER) AS age_matches
FROM patient_records"""
