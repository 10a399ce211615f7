"""How patients fare over their visits: no-shows by first month, missed visits made up, returns for follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.cleaning import APPOINTMENTS_CLEAN_CTE

MISSED = ["No-Show", "Cancelled", "Rescheduled"]


def monthly_cohort_no_show(appointments_clean: DataFrame) -> DataFrame:
    """No-show share by month of a patient's first visit, over all visits of these patients."""
    patients = appointments_clean.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.min("appointment_date").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("is_no_show").alias("missed"))
    return patients.groupBy(F.date_format("first", "yyyy-MM").alias("cohort")).agg(
        F.count(F.lit(1)).alias("patients"), F.sum("n").alias("total_appts"),
        F.sum("missed").cast("long").alias("no_shows"),
    ).withColumn("no_show_share", F.col("no_shows") / F.col("total_appts"))


def missed_visit_recovery(appointments_clean: DataFrame, within_days: int = 30) -> DataFrame:
    """Per specialty and status: missed visits, and those followed by a completed one in the same specialty.

    The completed visit must be 1 to ``within_days`` days later. Visits are first counted by patient,
    specialty and day, so a window holds at most one row for each day, however busy the patient.
    """
    patient = ["patient_id", "specialty"]
    status = F.col("status")
    days = (
        appointments_clean.filter(F.col("patient_id").isNotNull() & F.col("specialty").isNotNull())
        .groupBy(*patient, "appointment_date")
        .agg(F.max(F.when(status == "Completed", F.col("appointment_date"))).alias("completed"),
             F.array(*[F.struct(F.lit(s).alias("status"), F.count_if(status == s).alias("n")) for s in MISSED])
             .alias("missed"))
    )
    later = Window.partitionBy(*patient).orderBy(F.unix_date("appointment_date")).rangeBetween(1, within_days)
    waits = days.withColumn("wait", F.datediff(F.min("completed").over(later), "appointment_date"))
    recovered = F.sum(F.when(F.col("wait").isNotNull(), F.col("m.n")).otherwise(0))
    return (
        waits.select("specialty", "wait", F.explode("missed").alias("m")).filter("m.n > 0")
        .groupBy("specialty", F.col("m.status").alias("status"))
        .agg(F.sum("m.n").alias("missed"), recovered.alias("recovered"),
             (recovered / F.sum("m.n")).alias("recovered_share"),
             F.try_divide(F.sum(F.col("wait") * F.col("m.n")), recovered).alias("mean_days"))
    )


def followup_return_curve(appointments_clean: DataFrame) -> DataFrame:
    """Share of completed visits needing follow-up after which the patient came back, by days since, with and without reminder.

    A case returns on the patient's next completed visit in the same specialty on a later date. Cases without
    one count as at risk up to the last date of the table (Kaplan-Meier). Visits are first counted by patient,
    specialty and day, so a window holds a few rows for each day, however busy the patient.
    """
    patient = ["patient_id", "specialty"]
    known = appointments_clean.filter(F.col("patient_id").isNotNull() & F.col("specialty").isNotNull())
    last = known.agg(F.max("appointment_date").alias("last_date"))
    days = known.filter(F.col("status") == "Completed").groupBy(*patient, "appointment_date", "reminder_sent").agg(
        F.count_if(F.col("follow_up_needed") == "Yes").alias("cases"))
    later = Window.partitionBy(*patient).orderBy(F.unix_date("appointment_date")).rangeBetween(1, Window.unboundedFollowing)
    waits = days.withColumn("next", F.min("appointment_date").over(later)).filter("cases > 0").crossJoin(F.broadcast(last))
    by_day = waits.groupBy("reminder_sent", F.datediff(F.coalesce("next", "last_date"), "appointment_date").alias("day")).agg(
        F.sum("cases").alias("cases"), F.sum(F.when(F.col("next").isNotNull(), F.col("cases")).otherwise(0)).alias("returned"))
    group = Window.partitionBy("reminder_sent")  # a row for each day at most
    at_risk = F.sum("cases").over(group.orderBy(F.desc("day")))
    still_open = F.product(1 - F.col("returned") / F.col("at_risk")).over(group.orderBy("day"))
    return by_day.withColumn("at_risk", at_risk).filter("returned > 0").select(
        "reminder_sent", "day", "at_risk", "returned", (1 - still_open).alias("returned_share"))


# Reference SQL (DuckDB dialect).

MONTHLY_COHORT_NO_SHOW_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE},
r AS (SELECT *, strftime(min(appointment_date) OVER (PARTITION BY patient_id), '%Y-%m') AS cohort
      FROM appointments_clean WHERE patient_id IS NOT NULL)
SELECT cohort, count(DISTINCT patient_id) AS patients, count(*) AS total_appts, sum(is_no_show) AS no_shows,
       CAST(sum(is_no_show) AS DOUBLE) / count(*) AS no_show_share
FROM r GROUP BY cohort"""

MISSED_VISIT_RECOVERY_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE},
m AS (SELECT a.appointment_id, a.specialty, a.status, min(c.appointment_date) - a.appointment_date AS wait
      FROM appointments_clean a LEFT JOIN
           (SELECT DISTINCT patient_id, specialty, appointment_date FROM appointments_clean WHERE status = 'Completed') c
        ON c.patient_id = a.patient_id AND c.specialty = a.specialty
       AND c.appointment_date BETWEEN a.appointment_date + 1 AND a.appointment_date + 30
      WHERE a.patient_id IS NOT NULL AND a.specialty IS NOT NULL
        AND a.status IN ('No-Show', 'Cancelled', 'Rescheduled')
      GROUP BY a.appointment_id, a.specialty, a.status, a.appointment_date)
SELECT specialty, status, count(*) AS missed, count(wait) AS recovered,
       CAST(count(wait) AS DOUBLE) / count(*) AS recovered_share, avg(wait) AS mean_days
FROM m GROUP BY specialty, status"""

FOLLOWUP_RETURN_CURVE_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE},
k AS (SELECT * FROM appointments_clean WHERE patient_id IS NOT NULL AND specialty IS NOT NULL),
done AS (SELECT DISTINCT patient_id, specialty, appointment_date AS later FROM k WHERE status = 'Completed'),
c AS (SELECT k.appointment_id, k.reminder_sent, min(later) IS NOT NULL AS back,
             coalesce(min(later), (SELECT max(appointment_date) FROM k)) - k.appointment_date AS t
      FROM k LEFT JOIN done d ON d.patient_id = k.patient_id AND d.specialty = k.specialty AND later > k.appointment_date
      WHERE status = 'Completed' AND follow_up_needed = 'Yes' GROUP BY k.appointment_id, k.reminder_sent, k.appointment_date),
d AS (SELECT reminder_sent, t AS day, count(*) AS returned FROM c WHERE back GROUP BY ALL),
r AS (SELECT d.reminder_sent, d.day, d.returned, count(*) AS at_risk FROM d JOIN c
      ON c.reminder_sent IS NOT DISTINCT FROM d.reminder_sent AND c.t >= d.day GROUP BY ALL)
SELECT reminder_sent, day, at_risk, returned, 1 - product(1 - CAST(returned AS DOUBLE) / at_risk) OVER (
       PARTITION BY reminder_sent ORDER BY day) AS returned_share FROM r"""
