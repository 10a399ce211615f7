"""Every query with reference SQL equals that SQL (DuckDB) on the scale folder and on the odd rows."""

import pytest

from carepulse.operators import (
    analytics, checks, cleaning, column_profile, crm_corrections, crm_history, crm_timeline, derive, patient_paths,
    reconcile, reports, restatement, sql_reports, summaries,
)
from carepulse.plans import queries as q
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("clean_appointments", q.clean_appointments, cleaning.CLEAN_APPOINTMENTS_SQL, False),
    ("clean_patients", q.clean_patients, cleaning.CLEAN_PATIENTS_SQL, False),
    ("clean_staff", q.clean_staff, cleaning.CLEAN_STAFF_SQL, False),
    ("weekly_summary", q.weekly_summary, summaries.WEEKLY_SUMMARY_SQL, True),
    ("specialty_summary", q.specialty_summary, summaries.SPECIALTY_SUMMARY_SQL, True),
    ("staff_summary", q.staff_summary, summaries.STAFF_SUMMARY_SQL, True),
    ("quality_snapshot", q.quality_snapshot, summaries.QUALITY_SNAPSHOT_SQL, False),
    ("sql_weekly_kpis", q.sql_weekly_kpis, sql_reports.SQL_WEEKLY_KPIS_SQL, True),
    ("sql_specialty_performance", q.sql_specialty_performance, sql_reports.SQL_SPECIALTY_PERFORMANCE_SQL, True),
    ("sql_staff_league", q.sql_staff_league, sql_reports.SQL_STAFF_LEAGUE_SQL, True),
    ("sql_followup_gaps", q.sql_followup_gaps, sql_reports.SQL_FOLLOWUP_GAPS_SQL, True),
    ("sql_no_show_by_lead", q.sql_no_show_by_lead, sql_reports.SQL_NO_SHOW_BY_LEAD_SQL, True),
    ("sql_monthly_revenue", q.sql_monthly_revenue, sql_reports.SQL_MONTHLY_REVENUE_SQL, True),
    ("sql_repeat_no_shows", q.sql_repeat_no_shows, sql_reports.SQL_REPEAT_NO_SHOWS_SQL, True),
    ("report_weekly_kpis", q.report_weekly_kpis, reports.REPORT_WEEKLY_KPIS_SQL, True),
    ("report_followup_actions", q.report_followup_actions, reports.REPORT_FOLLOWUP_ACTIONS_SQL, True),
    ("align_sources", q.align_sources, reconcile.ALIGN_SOURCES_SQL, False),
    ("recon_missing_status", q.recon_missing_status, reconcile.RECON_MISSING_STATUS_SQL, False),
    ("recon_status_mismatch", q.recon_status_mismatch, reconcile.RECON_STATUS_MISMATCH_SQL, False),
    ("recon_revenue", q.recon_revenue, reconcile.RECON_REVENUE_SQL, False),
    ("recon_schedule_conflicts", q.recon_schedule_conflicts, reconcile.RECON_SCHEDULE_CONFLICTS_SQL, False),
    ("recon_followup_gaps", q.recon_followup_gaps, reconcile.RECON_FOLLOWUP_GAPS_SQL, False),
    ("two_way_reconcile", q.two_way_reconcile, reconcile.TWO_WAY_RECONCILE_SQL, False),
    ("check_primary_key", q.check_primary_key, checks.CHECK_PRIMARY_KEY_SQL, False),
    ("check_foreign_key", q.check_foreign_key, checks.CHECK_FOREIGN_KEY_SQL, False),
    ("channel_reminder_no_show", q.channel_reminder_no_show, analytics.CHANNEL_REMINDER_NO_SHOW_SQL, False),
    ("crm_sync_lag", q.crm_sync_lag, analytics.CRM_SYNC_LAG_SQL, False),
    ("specialty_weekly_kpis", q.specialty_weekly_kpis, analytics.SPECIALTY_WEEKLY_KPIS_SQL, False),
    ("patient_visit_history", q.patient_visit_history, analytics.PATIENT_VISIT_HISTORY_SQL, False),
    ("revenue_leakage", q.revenue_leakage, analytics.REVENUE_LEAKAGE_SQL, False),
    ("cohort_retention", q.cohort_retention, analytics.COHORT_RETENTION_SQL, False),
    ("staff_workload_sla", q.staff_workload_sla, analytics.STAFF_WORKLOAD_SLA_SQL, False),
    ("patient_age_band_no_show", q.patient_age_band_no_show, analytics.PATIENT_AGE_BAND_NO_SHOW_SQL, False),
    ("first_visit_no_show", q.first_visit_no_show, analytics.FIRST_VISIT_NO_SHOW_SQL, False),
    ("derive_lead_days", q.derive_lead_days, derive.DERIVE_LEAD_DAYS_SQL, False),
    ("monthly_cohort_no_show", q.monthly_cohort_no_show, patient_paths.MONTHLY_COHORT_NO_SHOW_SQL, False),
    ("missed_visit_recovery", q.missed_visit_recovery, patient_paths.MISSED_VISIT_RECOVERY_SQL, False),
    ("crm_record_history", q.crm_record_history, crm_history.CRM_RECORD_HISTORY_SQL, False),
    ("crm_correction_feed", q.crm_correction_feed, crm_corrections.CRM_CORRECTION_FEED_SQL, False),
    ("crm_export_accuracy", q.crm_export_accuracy, crm_timeline.CRM_EXPORT_ACCURACY_SQL, False),
    ("recon_issue_lifetimes", q.recon_issue_lifetimes, crm_timeline.RECON_ISSUE_LIFETIMES_SQL, False),
    ("followup_return_curve", q.followup_return_curve, patient_paths.FOLLOWUP_RETURN_CURVE_SQL, False),
    ("weekly_kpi_restatement", q.weekly_kpi_restatement, restatement.WEEKLY_KPI_RESTATEMENT_SQL, False),
    ("raw_column_profile", q.raw_column_profile, column_profile.RAW_COLUMN_PROFILE_SQL, False),
    ("derive_age", q.derive_age, derive.DERIVE_AGE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    got = query(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert_same(got, want, ordered=ordered)
