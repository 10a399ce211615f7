"""Operational analytics over cleaned and raw clinic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import monday, utc_date
from carepulse.operators.cleaning import APPOINTMENTS_CLEAN_CTE, KEYED_APPOINTMENTS_CTE, PATIENTS_CLEAN_CTE

MONEY_TOTAL = "decimal(18,2)"


def _money_sum(c: str):
    """Exact sum of non-null money values; 0.00 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TOTAL)


def patient_visit_history(appointments_clean: DataFrame, patients_clean: DataFrame) -> DataFrame:
    """Per patient id seen in appointments: visits by outcome, first/last visit, revenue, registered flag.

    Visits are aggregated per patient first (partial aggregation absorbs a hot
    placeholder id), so the registration lookup joins one row per patient.
    """
    s = F.col("status")
    per_patient = (
        appointments_clean.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(s == "Completed").alias("completed"),
            F.count_if(s == "No-Show").alias("no_shows"),
            F.count_if(s == "Cancelled").alias("cancelled"),
            F.min("appointment_date").alias("first_visit"),
            F.max("appointment_date").alias("last_visit"),
            _money_sum("revenue").alias("revenue"),
        )
    )
    registered = patients_clean.select("patient_id", F.lit(True).alias("_reg"))
    return per_patient.join(registered, "patient_id", "left").select(
        *per_patient.columns, F.coalesce(F.col("_reg"), F.lit(False)).alias("registered")
    )


def _share(no_shows: str, total: str):
    return (F.col(no_shows) / F.col(total)).cast("double")


def channel_reminder_no_show(appointments_clean: DataFrame) -> DataFrame:
    """No-show share per (channel used, reminder sent); null is its own value in either column."""
    return (
        appointments_clean.groupBy("channel_used", "reminder_sent")
        .agg(F.count(F.lit(1)).alias("total_appts"), F.sum("is_no_show").cast("long").alias("no_shows"))
        .withColumn("no_show_share", _share("no_shows", "total_appts"))
    )


def crm_sync_lag(crm: DataFrame) -> DataFrame:
    """Per UTC export day: rows exported, rows more than a day after the visit, max and mean lag."""
    lag = F.datediff(utc_date(F.col("exported_at")), F.col("appointment_date"))
    return (
        crm.select(utc_date(F.col("exported_at")).alias("export_date"), lag.alias("lag_days"))
        .groupBy("export_date")
        .agg(
            F.count(F.lit(1)).alias("exported_rows"),
            F.count_if(F.col("lag_days") > 1).alias("lagging_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.avg("lag_days").cast("double").alias("mean_lag_days"),
        )
    )


def staff_rolling_sla(staff: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean weekly SLA rate per staff member over this and the previous ``weeks - 1`` calendar weeks.

    Weekly means are aggregated first, so the window runs over one row per
    (staff, Monday), ordered by day number with a range frame; missing weeks are
    simply absent from the frame.
    """
    weekly = (
        staff.filter(F.col("sla_met_rate").isNotNull())
        .groupBy("staff_id", monday(F.col("week_start")).alias("week_start"))
        .agg((F.sum("sla_met_rate").cast("double") / F.count("sla_met_rate")).alias("weekly_sla"))
    )
    frame = (
        Window.partitionBy("staff_id")
        .orderBy(F.unix_date(F.col("week_start")))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return weekly.select(
        "staff_id", "week_start", "weekly_sla",
        F.avg("weekly_sla").over(frame).alias("rolling_sla"),
        F.count(F.lit(1)).over(frame).cast("int").alias("weeks_in_window"),
    )


def cohort_retention(patients_clean: DataFrame, appointments_clean: DataFrame) -> DataFrame:
    """Per registration month: patients and the share with at least one completed visit."""
    completed_ids = (
        appointments_clean.filter((F.col("status") == "Completed") & F.col("patient_id").isNotNull())
        .select("patient_id").distinct().withColumn("_active", F.lit(1))
    )
    return (
        patients_clean.filter(F.col("registration_date").isNotNull())
        .select("patient_id", F.date_format("registration_date", "yyyy-MM").alias("cohort"))
        .join(completed_ids, "patient_id", "left")
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("patients"), F.count("_active").alias("active_patients"))
        .withColumn("retention", (F.col("active_patients") / F.col("patients")).cast("double"))
    )


def _join_runs(parts: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per ``keys`` with the no-show runs of its parts, put together in ``order``.

    n: visits; head and tail: no-shows that they start and end with; best: longest run; ended: the first
    date on which a run reached that length. Parts of one row share a date or are whole days.
    """
    def join(s, part):
        run = F.greatest(s["tail"] + part["head"], part["best"])
        return F.struct(
            (s["n"] + part["n"]).alias("n"),
            F.when(s["head"] == s["n"], s["n"] + part["head"]).otherwise(s["head"]).alias("head"),
            F.when(part["tail"] == part["n"], s["tail"] + part["n"]).otherwise(part["tail"]).alias("tail"),
            F.greatest(s["best"], run).alias("best"),
            F.when(run > s["best"], part["day"]).otherwise(s["ended"]).alias("ended"),
        )

    counts = ["n", "head", "tail", "best"]
    none = F.struct(*[F.lit(0).cast("long").alias(c) for c in counts], F.lit(None).cast("date").alias("ended"))
    part = F.struct(F.col(order).alias("place"), F.col("appointment_date").alias("day"), *counts)
    runs = F.aggregate(F.sort_array(F.collect_list(part)), none, join)
    return parts.groupBy(*keys).agg(runs.alias("runs")).select(*keys, "runs.*")


def no_show_streaks(appointments_clean: DataFrame, min_streak: int = 3, id_prefix: int = 7) -> DataFrame:
    """Patients with a run of at least ``min_streak`` consecutive no-shows, longest run and its end date.

    Visits are ordered per patient by (date, id). Runs are joined in three levels, so that no task holds
    a large share of one patient's visits: the visits of a day whose ids share their first ``id_prefix``
    characters, then the parts of a day, then a patient's days, one row each.
    """
    no_show = (F.col("status") == "No-Show").cast("long")
    visits = appointments_clean.filter(F.col("patient_id").isNotNull() & F.col("status").isNotNull()).select(
        "patient_id", "appointment_date", "appointment_id", F.substring("appointment_id", 1, id_prefix).alias("prefix"),
        F.lit(1).cast("long").alias("n"), *[no_show.alias(c) for c in ("head", "tail", "best")],
    )
    parts = _join_runs(visits, ["patient_id", "appointment_date", "prefix"], "appointment_id")
    days = _join_runs(parts, ["patient_id", "appointment_date"], "prefix")
    return _join_runs(days, ["patient_id"], "appointment_date").filter(F.col("best") >= min_streak).select(
        "patient_id", F.col("best").cast("int").alias("longest_streak"), F.col("ended").alias("streak_end"))


AGE_BANDS = [(17, "0-17"), (34, "18-34"), (49, "35-49"), (64, "50-64")]


def age_band(age):
    out = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        out = out.when(age <= upper, F.lit(label))
    return out.otherwise(F.lit("65+"))


def patient_age_band_no_show(appointments_clean: DataFrame, patients_clean: DataFrame) -> DataFrame:
    """No-show share by age band and gender of registered patients (inner join on patient id).

    Appointments are first reduced to one row per patient (hash aggregation with
    map-side combining), so the join sees one row per patient however many
    visits a hot id has.
    """
    pats = patients_clean.select("patient_id", age_band(F.col("age")).alias("age_band"), "gender")
    per_patient = appointments_clean.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_no_show").alias("_ns")
    )
    return (
        per_patient.join(pats, "patient_id", "inner")
        .groupBy("age_band", "gender")
        .agg(F.sum("_n").cast("long").alias("total_appts"), F.sum("_ns").cast("long").alias("no_shows"))
        .withColumn("no_show_share", _share("no_shows", "total_appts"))
    )


def revenue_leakage(appointments: DataFrame) -> DataFrame:
    """Per specialty: visits whose entered revenue differs from the recognised revenue, with both totals."""
    recognised = F.when(F.col("status") == "Completed", F.col("consultation_fee")).otherwise(F.lit(0).cast("decimal(8,2)"))
    return (
        appointments.withColumn("recognised", recognised)
        .filter(~F.col("revenue").eqNullSafe(F.col("recognised")))
        .groupBy("specialty")
        .agg(
            F.count(F.lit(1)).alias("leaking_rows"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("entered_total"),
            F.sum("recognised").cast(MONEY_TOTAL).alias("recognised_total"),
        )
    )


def staff_sla_anomalies(staff: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Staff-weeks whose SLA rate is more than ``sigmas`` population deviations from the member's mean."""
    rated = staff.filter(F.col("sla_met_rate").isNotNull())
    stats = rated.groupBy("staff_id").agg(
        F.avg(F.col("sla_met_rate").cast("double")).alias("staff_mean"),
        F.stddev_pop(F.col("sla_met_rate").cast("double")).alias("_sd"),
    )
    x = F.col("sla_met_rate").cast("double")
    return (
        rated.select("staff_id", "week_start", "sla_met_rate")
        .join(stats, "staff_id")
        .filter((F.col("_sd") > 0) & (F.abs(x - F.col("staff_mean")) > F.lit(sigmas) * F.col("_sd")))
        .select("staff_id", "week_start", "sla_met_rate", "staff_mean",
                ((x - F.col("staff_mean")) / F.col("_sd")).alias("z_score"))
    )


def revenue_rollup(appointments_clean: DataFrame) -> DataFrame:
    """Counts and revenue by month with quarter, year and grand-total rows, rolled up from the months."""
    periods = ["year", "quarter", "month"]
    months = appointments_clean.groupBy(*periods).agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("sum"))
    g = months.rollup(*periods).agg(
        F.grouping_id().alias("_gid"),
        F.sum("n").alias("total_appts"),
        _money_sum("sum").alias("revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("month")).when(F.col("_gid") == 1, F.lit("quarter"))
        .when(F.col("_gid") == 3, F.lit("year")).otherwise(F.lit("total"))
    )
    return g.select(level.alias("level"), "year", "quarter", "month", "total_appts", "revenue")


def specialty_weekly_kpis(appointments_clean: DataFrame) -> DataFrame:
    """Weekly volumes, outcomes, revenue and no-show share per exact specialty (Monday weeks)."""
    return (
        appointments_clean.filter(F.col("specialty").isNotNull())
        .groupBy("specialty", monday(F.col("appointment_date")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("total_appts"),
            F.sum("is_completed").cast("long").alias("completed"),
            F.sum("is_no_show").cast("long").alias("no_shows"),
            _money_sum("revenue").alias("revenue"),
        )
        .withColumn("no_show_share", _share("no_shows", "total_appts"))
    )


# Reference SQL (DuckDB dialect).

CHANNEL_REMINDER_NO_SHOW_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}
SELECT channel_used, reminder_sent, count(*) AS total_appts, sum(is_no_show) AS no_shows,
       CAST(sum(is_no_show) AS DOUBLE) / count(*) AS no_show_share
FROM appointments_clean GROUP BY 1, 2"""

CRM_SYNC_LAG_SQL = """WITH x AS (
    SELECT CAST(timezone('UTC', exported_at) AS DATE) AS export_date,
           CAST(CAST(timezone('UTC', exported_at) AS DATE) - appointment_date AS INTEGER) AS lag_days
    FROM crm_exports)
SELECT export_date, count(*) AS exported_rows, sum(CASE WHEN lag_days > 1 THEN 1 ELSE 0 END) AS lagging_rows,
       max(lag_days) AS max_lag_days, avg(lag_days) AS mean_lag_days
FROM x GROUP BY 1"""

SPECIALTY_WEEKLY_KPIS_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}
SELECT specialty, CAST(date_trunc('week', appointment_date) AS DATE) AS week_start, count(*) AS total_appts,
       sum(is_completed) AS completed, sum(is_no_show) AS no_shows,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(is_no_show) AS DOUBLE) / count(*) AS no_show_share
FROM appointments_clean WHERE specialty IS NOT NULL GROUP BY 1, 2"""

PATIENT_VISIT_HISTORY_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}, {PATIENTS_CLEAN_CTE}
SELECT a.patient_id, count(*) AS visits, sum(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END) AS completed,
       sum(CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END) AS no_shows, sum(CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END) AS cancelled,
       min(appointment_date) AS first_visit, max(appointment_date) AS last_visit,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       bool_or(p.patient_id IS NOT NULL) AS registered
FROM appointments_clean a LEFT JOIN patients_clean p ON a.patient_id = p.patient_id
WHERE a.patient_id IS NOT NULL GROUP BY a.patient_id"""

REVENUE_LEAKAGE_SQL = f"""WITH {KEYED_APPOINTMENTS_CTE},
r AS (SELECT *, CAST(CASE WHEN status = 'Completed' THEN consultation_fee ELSE 0 END AS DECIMAL(8,2)) AS recognised
      FROM keyed_appointments)
SELECT specialty, count(*) AS leaking_rows, CAST(sum(revenue) AS DECIMAL(18,2)) AS entered_total,
       CAST(sum(recognised) AS DECIMAL(18,2)) AS recognised_total
FROM r WHERE revenue IS DISTINCT FROM recognised GROUP BY specialty"""

COHORT_RETENTION_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}, {PATIENTS_CLEAN_CTE},
active AS (SELECT DISTINCT patient_id FROM appointments_clean WHERE status = 'Completed')
SELECT strftime(registration_date, '%Y-%m') AS cohort, count(*) AS patients,
       count(a.patient_id) AS active_patients, CAST(count(a.patient_id) AS DOUBLE) / count(*) AS retention
FROM patients_clean p LEFT JOIN active a ON p.patient_id = a.patient_id
WHERE registration_date IS NOT NULL GROUP BY 1"""


def staff_workload_sla(staff: DataFrame) -> DataFrame:
    """Per role: staff-weeks, mean workload and SLA, and the Pearson correlation between weekly
    appointments handled and the SLA rate (rows with both values), to see whether load hurts SLA."""
    rows = staff.filter(F.col("appointments_handled").isNotNull() & F.col("sla_met_rate").isNotNull())
    x = F.col("appointments_handled").cast("double")
    y = F.col("sla_met_rate").cast("double")
    return rows.groupBy("role").agg(
        F.count(F.lit(1)).alias("staff_weeks"),
        F.avg(x).alias("mean_handled"),
        F.avg(y).alias("mean_sla_rate"),
        F.corr(x, y).alias("handled_sla_corr"),
    )


def first_visit_no_show(appointments_clean: DataFrame) -> DataFrame:
    """No-show share on a patient's first visit day versus later days (patients with an id).

    Visits are first counted per (patient, day) with a hash aggregation; each
    patient's first day is joined back to those day rows only, so a hot
    placeholder id contributes one row per visit day, never one per visit.
    """
    days = appointments_clean.filter(F.col("patient_id").isNotNull()).groupBy("patient_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_no_show").alias("_ns")
    )
    first = days.groupBy("patient_id").agg(F.min("appointment_date").alias("_first"))
    visit = F.when(F.col("appointment_date") == F.col("_first"), F.lit("first_day")).otherwise(F.lit("later"))
    return (
        days.join(first, "patient_id")
        .groupBy(visit.alias("visit"))
        .agg(F.sum("_n").cast("long").alias("total_appts"), F.sum("_ns").cast("long").alias("no_shows"))
        .withColumn("no_show_share", _share("no_shows", "total_appts"))
    )


STAFF_WORKLOAD_SLA_SQL = """SELECT role, count(*) AS staff_weeks, avg(CAST(appointments_handled AS DOUBLE)) AS mean_handled,
       avg(CAST(sla_met_rate AS DOUBLE)) AS mean_sla_rate,
       corr(CAST(appointments_handled AS DOUBLE), CAST(sla_met_rate AS DOUBLE)) AS handled_sla_corr
FROM staff_performance WHERE appointments_handled IS NOT NULL AND sla_met_rate IS NOT NULL GROUP BY role"""

FIRST_VISIT_NO_SHOW_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE},
r AS (SELECT *, min(appointment_date) OVER (PARTITION BY patient_id) AS first_date
      FROM appointments_clean WHERE patient_id IS NOT NULL)
SELECT CASE WHEN appointment_date = first_date THEN 'first_day' ELSE 'later' END AS visit,
       count(*) AS total_appts, sum(is_no_show) AS no_shows, CAST(sum(is_no_show) AS DOUBLE) / count(*) AS no_show_share
FROM r GROUP BY 1"""

PATIENT_AGE_BAND_NO_SHOW_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}, {PATIENTS_CLEAN_CTE}
SELECT CASE WHEN p.age IS NULL THEN 'unknown' WHEN p.age <= 17 THEN '0-17' WHEN p.age <= 34 THEN '18-34'
            WHEN p.age <= 49 THEN '35-49' WHEN p.age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
       p.gender, count(*) AS total_appts, sum(a.is_no_show) AS no_shows,
       CAST(sum(a.is_no_show) AS DOUBLE) / count(*) AS no_show_share
FROM appointments_clean a JOIN patients_clean p ON a.patient_id = p.patient_id GROUP BY 1, 2"""
