"""Named queries: each takes (spark, data_dir) and returns a DataFrame over the clinic tables in data_dir.

``data_dir`` is a folder with one parquet dataset per table (``<name>.parquet``).
Queries that write state (upserts, clustering checkpoints) use a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import utc_date
from carepulse.operators import (
    analytics, approx, checks, clusters, column_profile, crm_corrections, crm_history, crm_timeline, derive,
    followup_calls, no_show_patterns, patient_paths, reconcile, register_merge, reports, restatement, sql_reports, summaries, upsert, visit_extract,
)
from carepulse.plans.inputs import appointments_clean, patients_clean, staff_clean
from carepulse.session import new_run_dir, saved
from carepulse.sources.schemas import PRIMARY_KEYS, RAW_TABLES
from carepulse.sources.tables import load, loaded_under_key

AS_OF = "2024-12-31"


def _raw(spark, data_dir, name):
    return load(spark, data_dir, name)


def _keyed_appointments(spark, data_dir):
    return loaded_under_key(spark, data_dir, "appointment_logs", "appointment_id")


def _keyed_patients(spark, data_dir):
    return loaded_under_key(spark, data_dir, "patient_records", "patient_id")


# cleaning and summaries -------------------------------------------------------------------------

def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients_clean(spark, data_dir)


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return appointments_clean(spark, data_dir)


def clean_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_clean(spark, data_dir)


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekly_summary(appointments_clean(spark, data_dir))


def specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.specialty_summary(appointments_clean(spark, data_dir))


def staff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.staff_summary(staff_clean(spark, data_dir))


def quality_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.quality_snapshot(appointments_clean(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = {name: _raw(spark, data_dir, name) for name in RAW_TABLES}
    cleaned = {
        "patient_records": patients_clean(spark, data_dir),
        "appointment_logs": appointments_clean(spark, data_dir),
    }
    return summaries.table_row_counts({n: (raw[n], cleaned.get(n, raw[n])) for n in RAW_TABLES})


# reconciliation ---------------------------------------------------------------------------------

def _aligned(spark, data_dir):
    return reconcile.align_sources(_raw(spark, data_dir, "operational_logs"), _raw(spark, data_dir, "crm_exports"))


def align_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aligned(spark, data_dir)


def recon_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.recon_missing_status(_aligned(spark, data_dir))


def recon_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.recon_status_mismatch(_aligned(spark, data_dir))


def recon_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.recon_revenue(_aligned(spark, data_dir))


def _checked_visits(spark, data_dir):
    """What the checks on visits need of the cleaned book, saved because they read it more than once."""
    return saved(appointments_clean(spark, data_dir).select(
        "appointment_id", "patient_id", "appointment_date", "specialty", "status", "follow_up_needed",
        "reminder_sent"), "checked_visits")


def recon_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.recon_schedule_conflicts(_checked_visits(spark, data_dir))


def recon_followup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.recon_followup_gaps(appointments_clean(spark, data_dir))


def issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five reconciliation checks as one log of (appointment_id, issue_type, detail)."""
    return reconcile.issue_log(
        _raw(spark, data_dir, "operational_logs"), _raw(spark, data_dir, "crm_exports"),
        _checked_visits(spark, data_dir),
    )


def recon_issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.recon_issue_breakdown(issue_log(spark, data_dir))


def two_way_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.two_way_reconcile(_raw(spark, data_dir, "operational_logs"), _raw(spark, data_dir, "crm_exports"))


def book_vs_ops_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.book_vs_ops_consistency(appointments_clean(spark, data_dir), _raw(spark, data_dir, "operational_logs"))


# relational reports over keyed raw tables -------------------------------------------------------

def sql_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_weekly_kpis(_keyed_appointments(spark, data_dir))


def sql_specialty_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_specialty_performance(_keyed_appointments(spark, data_dir))


def sql_staff_league(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_staff_league(_raw(spark, data_dir, "staff_performance"))


def sql_followup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_followup_gaps(_keyed_appointments(spark, data_dir), _keyed_patients(spark, data_dir), AS_OF)


def sql_no_show_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_no_show_by_lead(_keyed_appointments(spark, data_dir))


def sql_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_monthly_revenue(_keyed_appointments(spark, data_dir))


def sql_repeat_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_repeat_no_shows(_keyed_appointments(spark, data_dir))


# report tables ----------------------------------------------------------------------------------

def report_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_weekly_kpis(weekly_summary(spark, data_dir))


def report_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_specialty(specialty_summary(spark, data_dir))


def report_staff_rag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_staff_rag(staff_summary(spark, data_dir))


def report_followup_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_followup_actions(appointments_clean(spark, data_dir), patients_clean(spark, data_dir), AS_OF)


def report_no_show_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_no_show_scale(report_weekly_kpis(spark, data_dir))


# data checks ------------------------------------------------------------------------------------

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [checks.check_primary_key(_raw(spark, data_dir, t), k, t) for t, k in PRIMARY_KEYS.items()]
    return parts[0].unionByName(parts[1])


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_key(_raw(spark, data_dir, "appointment_logs"), _raw(spark, data_dir, "patient_records"))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ["patient_records", "appointment_logs", "staff_performance"]
    parts = [checks.check_column_types(_raw(spark, data_dir, t), t) for t in tables]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.surrogate_key(load(spark, data_dir, "staff_performance", with_row_order=True))


# derivations ------------------------------------------------------------------------------------

def derive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.derive_age(_raw(spark, data_dir, "patient_records"), AS_OF)


def derive_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.derive_lead_days(_raw(spark, data_dir, "appointment_logs"))


def apply_fee_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.apply_fee_schedule(appointments_clean(spark, data_dir), _raw(spark, data_dir, "fee_schedule"))


def derive_followup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.derive_followup_rate(_raw(spark, data_dir, "staff_performance"))


def flag_no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.flag_no_show_risk(appointments_clean(spark, data_dir), patients_clean(spark, data_dir))


def staff_week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.staff_week_spine(_raw(spark, data_dir, "staff_performance"))


# analytics --------------------------------------------------------------------------------------

def patient_visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.patient_visit_history(appointments_clean(spark, data_dir), patients_clean(spark, data_dir))


def channel_reminder_no_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.channel_reminder_no_show(appointments_clean(spark, data_dir))


def crm_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crm_sync_lag(_raw(spark, data_dir, "crm_exports"))


def staff_rolling_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.staff_rolling_sla(_raw(spark, data_dir, "staff_performance"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(patients_clean(spark, data_dir), appointments_clean(spark, data_dir))


def no_show_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.no_show_streaks(appointments_clean(spark, data_dir))


def patient_age_band_no_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.patient_age_band_no_show(appointments_clean(spark, data_dir), patients_clean(spark, data_dir))


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_leakage(_keyed_appointments(spark, data_dir))


def staff_sla_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.staff_sla_anomalies(_raw(spark, data_dir, "staff_performance"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_rollup(appointments_clean(spark, data_dir))


def specialty_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.specialty_weekly_kpis(appointments_clean(spark, data_dir))


def monthly_cohort_no_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_paths.monthly_cohort_no_show(appointments_clean(spark, data_dir))


def missed_visit_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_paths.missed_visit_recovery(appointments_clean(spark, data_dir))


def followup_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = appointments_clean(spark, data_dir).select(
        "patient_id", "specialty", "appointment_date", "status", "follow_up_needed", "reminder_sent")
    return patient_paths.followup_return_curve(saved(visits, "followup_visits"))


def no_show_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_show_patterns.no_show_drivers(appointments_clean(spark, data_dir), patients_clean(spark, data_dir))


def no_show_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_show_patterns.no_show_rate_shifts(specialty_weekly_kpis(spark, data_dir))


def crm_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table of the CRM's visit records and return it."""
    return saved(crm_history.crm_record_history(_raw(spark, data_dir, "crm_exports")), "crm_record_history")


def crm_correction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed for the CRM's visit records and return it."""
    feed = crm_corrections.crm_correction_feed(_raw(spark, data_dir, "operational_logs"), _raw(spark, data_dir, "crm_exports"))
    return saved(feed, "crm_correction_feed")


def crm_export_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm_timeline.crm_export_accuracy(_raw(spark, data_dir, "operational_logs"), _raw(spark, data_dir, "crm_exports"))


def recon_issue_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of reconciliation issues and return it."""
    history = crm_timeline.recon_issue_lifetimes(_raw(spark, data_dir, "operational_logs"), _raw(spark, data_dir, "crm_exports"))
    return saved(history, "recon_issue_lifetimes")


def weekly_kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement.weekly_kpi_restatement(_raw(spark, data_dir, "operational_logs"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile.column_profile(_raw(spark, data_dir, t), t) for t in RAW_TABLES])


def deidentified_visit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract, with tokens under a secret that is thrown away, and return it."""
    extract = visit_extract.deidentified_visit_extract(
        appointments_clean(spark, data_dir), patients_clean(spark, data_dir), secrets.token_hex(32))
    return saved(extract, "visit_extract")


def followup_call_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the call list and, apart from it, the gaps without a patient id; return the call list."""
    gaps = saved(recon_followup_gaps(spark, data_dir), "followup_gaps")
    saved(gaps.filter(F.col("patient_id").isNull()), "followup_gaps_without_patient")
    return saved(followup_calls.followup_call_assignment(gaps, _raw(spark, data_dir, "staff_performance")), "followup_calls")


# sketches ---------------------------------------------------------------------------------------

def approx_distinct_patients_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_patients_weekly(appointments_clean(spark, data_dir))


def approx_returning_patients_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_returning_patients_monthly(appointments_clean(spark, data_dir))


def approx_lead_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_lead_days_quantiles(appointments_clean(spark, data_dir))


def approx_frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_frequent_patients(appointments_clean(spark, data_dir))


# identity resolution ----------------------------------------------------------------------------

def patient_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.patient_duplicate_clusters(_raw(spark, data_dir, "patient_records"))


def patient_register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id crosswalk, the re-keyed appointment book and the merged register; return the register."""
    crosswalk = saved(patient_duplicate_clusters(spark, data_dir), "patient_id_crosswalk")
    book = saved(appointments_clean(spark, data_dir), "appointments_clean")
    saved(register_merge.rekeyed_book(book, crosswalk), "rekeyed_appointments")
    patients = load(spark, data_dir, "patient_records", with_row_order=True)
    return saved(register_merge.merged_register(patients, crosswalk, book), "merged_register")


# current-state tables ---------------------------------------------------------------------------

def crm_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CRM export into a current-state table, one batch per UTC export day."""
    crm = _raw(spark, data_dir, "crm_exports")
    batch = utc_date(F.col("exported_at"))
    return upsert.merge_in_batches(spark, crm, new_run_dir(spark, "crm_current"), "appointment_id", "exported_at",
                                   batch)


def ops_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the operations log into a current-state visit table, one batch per UTC log day."""
    ops = _raw(spark, data_dir, "operational_logs")
    batch = utc_date(F.col("logged_at"))
    return upsert.merge_in_batches(spark, ops, new_run_dir(spark, "ops_current"), "appointment_id", "logged_at",
                                   batch)


# whole jobs -------------------------------------------------------------------------------------

def clean_and_summarise(spark: SparkSession, data_dir: str) -> DataFrame:
    from carepulse.plans import jobs

    return jobs.clean_and_summarise(spark, data_dir, new_run_dir(spark, "clean"))


def reconciliation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from carepulse.plans import jobs

    return jobs.reconciliation_run(spark, data_dir, new_run_dir(spark, "reconcile"))


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    from carepulse.plans import jobs

    run = new_run_dir(spark, "publish")
    jobs.write_clean_outputs(spark, data_dir, f"{run}/clean", jobs.REPORT_INPUTS)
    return jobs.report_publish(spark, f"{run}/clean", f"{run}/published")


def summary_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from carepulse.plans import jobs

    run = new_run_dir(spark, "export")
    jobs.write_clean_outputs(spark, data_dir, f"{run}/clean", jobs.EXTRACT_INPUTS)
    return jobs.summary_extract_export(spark, f"{run}/clean", f"{run}/export")


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from carepulse.plans import jobs

    return jobs.full_run(spark, data_dir, new_run_dir(spark, "full_run"))


def catalog_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the typed register, appointment book and staff tables and load the raw rows."""
    from carepulse.sources.catalog import load_tables

    names = ["patient_records", "appointment_logs", "staff_performance"]
    tables = {n: load(spark, data_dir, n, with_row_order=True) for n in names}
    return load_tables(spark, tables, new_run_dir(spark, "catalog"), database="clinic",
                       bucket_bytes=128 << 20)


# forecasting and risk -------------------------------------------------------------------------------

def no_show_forecast_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    from carepulse.operators import forecast

    return forecast.no_show_forecast_weekly(appointments_clean(spark, data_dir))


def no_show_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from carepulse.operators import risk_model

    run = new_run_dir(spark, "risk_model")
    return risk_model.train_and_score(appointments_clean(spark, data_dir), patients_clean(spark, data_dir),
                                      f"{run}/model")


def staff_workload_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.staff_workload_sla(_raw(spark, data_dir, "staff_performance"))


def first_visit_no_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.first_visit_no_show(appointments_clean(spark, data_dir))
