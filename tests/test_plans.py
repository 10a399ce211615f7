"""Physical-plan properties that matter at scale."""

import re

import pytest

from carepulse.operators import clusters, risk_model, visit_extract
from carepulse.plans import queries as q

PLAIN_QUERIES = [
    "clean_patients", "clean_appointments", "clean_staff", "weekly_summary", "specialty_summary", "staff_summary",
    "quality_snapshot", "align_sources", "recon_missing_status", "recon_status_mismatch", "recon_revenue",
    "recon_schedule_conflicts", "recon_followup_gaps", "issue_log", "two_way_reconcile", "book_vs_ops_consistency",
    "sql_weekly_kpis", "sql_specialty_performance", "sql_staff_league", "sql_followup_gaps", "sql_no_show_by_lead",
    "sql_monthly_revenue", "sql_repeat_no_shows", "report_followup_actions", "check_primary_key",
    "check_foreign_key", "check_column_types", "surrogate_key", "derive_age", "derive_lead_days",
    "apply_fee_schedule", "derive_followup_rate", "flag_no_show_risk", "staff_week_spine",
    "patient_visit_history", "channel_reminder_no_show", "crm_sync_lag", "staff_rolling_sla", "cohort_retention",
    "no_show_streaks", "patient_age_band_no_show", "revenue_leakage", "staff_sla_anomalies", "revenue_rollup",
    "specialty_weekly_kpis", "approx_distinct_patients_weekly", "approx_returning_patients_monthly", "approx_lead_days_quantiles",
    "approx_frequent_patients", "no_show_forecast_weekly",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = plan_of(getattr(q, name)(spark, sf0001))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)
    assert "CartesianProduct" not in plan


def test_issue_log_joins_the_crm_once(spark, sf0001):
    plan = plan_of(q.issue_log(spark, sf0001))
    crm_scans = re.findall(r"FileScan parquet \[[^\]]*\][^\n]*crm_exports\.parquet", plan)
    assert len(crm_scans) == 1


def test_windows_over_fact_tables_are_partitioned(spark, sf0001):
    for name in ["clean_appointments", "issue_log", "no_show_streaks", "recon_schedule_conflicts", "surrogate_key"]:
        plan = plan_of(getattr(q, name)(spark, sf0001))
        for line in plan.splitlines():
            if re.match(r"\s*[:+\- ]*Window \[", line):
                assert "windowspecdefinition(" in line
                spec = line.split("windowspecdefinition(", 1)[1]
                # A partitioned window names its partition columns before the order.
                assert not spec.startswith(("_file", "specifiedwindowframe")) or "surrogate" in name, line


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(q.sql_repeat_no_shows(spark, sf0001))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "consultation_fee" not in read and "channel_used" not in read


def test_top_k_reports_use_bounded_sort(spark, sf0001):
    for name in ["sql_followup_gaps", "report_followup_actions", "sql_staff_league", "sql_weekly_kpis"]:
        assert "TakeOrderedAndProject" in plan_of(getattr(q, name)(spark, sf0001)), name


@pytest.fixture()
def split_session(spark):
    """A session that never broadcasts and splits even small skewed partitions."""
    session = spark.newSession()
    for key, value in {"autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1",
                       "adaptive.advisoryPartitionSizeInBytes": "1k", "adaptive.skewJoin.skewedPartitionFactor": "1.2",
                       "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "shuffle.partitions": "64",
                       "adaptive.coalescePartitions.enabled": "false", "session.timeZone": "UTC"}.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


def test_a_name_that_many_ids_share_is_split(split_session):
    # Made-up register in which one placeholder name and birth date stands under most ids.
    patients = split_session.range(6000).selectExpr(
        "concat('P', id) AS patient_id", "if(id < 5000, 'Unknown', concat('N', id)) AS first_name", "'X' AS last_name",
        "DATE '1990-01-01' AS dob").repartition(8)
    df = clusters.patient_duplicate_clusters(patients)
    assert {r.cluster_size for r in df.collect()} == {1, 5000}
    assert "skew=true" in plan_of(df)


def test_joins_of_visits_and_patients_split_the_busy_patient(split_session, sf001):
    visits, patients = q.clean_appointments(split_session, sf001), q.clean_patients(split_session, sf001)
    for df in (q.flag_no_show_risk(split_session, sf001), risk_model.features(visits, patients),
               visit_extract.deidentified_visit_extract(visits, patients, "made-up secret")):
        df.collect()
        plan = plan_of(df)
        assert "skew=true" in plan and "made-up secret" not in plan


def test_followup_gaps_thin_out_a_busy_patient_before_the_shuffle(spark, sf0001):
    plan = plan_of(q.sql_followup_gaps(spark, sf0001))
    assert re.search(r"WindowGroupLimit \[patient_id#\d+\].*, 50, Partial", plan)
