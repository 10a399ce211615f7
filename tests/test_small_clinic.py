"""Reports, counts and published tables of a made-up clinic of a few rows, against values written out."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest

from carepulse.operators import analytics
from carepulse.plans import jobs
from carepulse.plans import queries as q
from carepulse.sources.schemas import SCHEMAS, STAFF_PERFORMANCE


def day(month: int, number: int) -> dt.date:
    return dt.date(2024, month, number)


def visit(id_, patient, specialty, date, lead, status, fee, follow_up="No"):
    return (id_, patient, specialty, date, date, lead, status, Decimal(fee), Decimal(0), follow_up, "SMS", "No")


def staff_week(id_, week, handled, sla):
    return (id_, f"Name {id_}", "Nurse", week, handled, sla and Decimal(sla), 1, 4, 2, Decimal("0.5"), Decimal(5))


def logged(id_, status, hour):
    return (id_, "P1", "Dental", day(1, 1), status, Decimal(0), "No", "log", dt.datetime(2024, 1, 1, hour))


# All rows are made up for the test.
ROWS = {
    "patient_records": [(id_, "ana", "lee", None, 30, "Female", "Yes", "SMS", None, "Yes") for id_ in ("P1", " p1", "P2")],
    "appointment_logs": [
        visit("A1", "P1", "Cardiology", day(1, 1), 3, "Completed", 100, "Yes"),
        visit("A2", "P1", "Cardiology", day(1, 2), 5, "No-Show", 100),
        visit("A3", "P2", "Dental", day(1, 8), 4, "Completed", 40, "Yes"),
        visit("A4", "P2", "Dental", day(2, 5), 2, "Completed", 40),
        visit("A4", "P2", "Dental", day(2, 6), 2, "Completed", 40),
        visit("A5", "P3", "Skin", day(4, 1), 10, "No-Show", 70),
    ],
    "staff_performance": [
        staff_week("S1", day(1, 1), 10, "0.9"), staff_week("S1", day(1, 8), 20, "0.9"),
        staff_week("S2", day(1, 1), 10, "0.799"), staff_week("S3", day(1, 1), 10, "0.899"),
        staff_week("S4", day(1, 1), 10, None),
    ],
    "operational_logs": [logged("A1", "Completed", 8), logged("A1", "No-Show", 9), logged("A2", "Completed", 8),
                         logged("A4", "Completed", 8), logged("A9", "Completed", 8)],
    "crm_exports": [("A1", "P1", "Dental", day(1, 1), "Completed", Decimal(0), "crm", dt.datetime(2024, 1, 2))],
}


@pytest.fixture(scope="module")
def clinic(spark):
    folder = tempfile.mkdtemp(prefix="carepulse-clinic-")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


SPECIALTY_COLUMNS = ["specialty", "total_appts", "completed", "no_shows", "total_revenue", "avg_fee", "no_show_rate"]
SPECIALTIES = [("Cardiology", 2, 1, 1, 100, 100, 50.0), ("Dental", 2, 2, 0, 80, 40, 0.0), ("Skin", 1, 0, 1, 0, 70, 100.0)]
STAFF = [("S1", "Name S1", "Nurse", 30, 90.0, 2, 50.0, 5.0), ("S3", "Name S3", "Nurse", 10, 89.9, 1, 50.0, 5.0),
         ("S2", "Name S2", "Nurse", 10, 79.9, 1, 50.0, 5.0), ("S4", "Name S4", "Nurse", 10, None, 1, 50.0, 5.0)]
LOADED = {("patient_records", 3, 2), ("appointment_logs", 6, 5), ("staff_performance", 5, 5), ("crm_exports", 1, 1),
          ("operational_logs", 5, 5)}


def test_report_tables(spark, clinic):
    report = q.report_specialty(spark, clinic)
    assert rows(report.select(*SPECIALTY_COLUMNS, "revenue_bar")) == [
        (*s, bar) for s, bar in zip(SPECIALTIES, [1.0, 0.8, 0.0])]
    assert rows(q.report_staff_rag(spark, clinic)) == [
        (*s, rating) for s, rating in zip(STAFF, ["green", "amber", "red", None])]
    scale = q.report_no_show_scale(spark, clinic).collect()
    assert [r.no_show_rate for r in scale] == [50.0, 0.0, 0.0, 100.0]
    assert [r.scale_pos for r in scale] == pytest.approx([2 / 3, 0, 0, 1])


def test_counts(spark, clinic):
    assert set(rows(q.table_row_counts(spark, clinic))) == {(*t, t[1] - t[2]) for t in LOADED}
    assert set(rows(q.clean_and_summarise(spark, clinic))) == LOADED | {
        ("patients_clean", None, 2), ("appointments_clean", None, 5), ("staff_clean", None, 5),
        ("weekly_summary", None, 4), ("specialty_summary", None, 3), ("staff_summary", None, 4)}


def test_book_against_log(spark, clinic):
    assert set(rows(q.book_vs_ops_consistency(spark, clinic))) == {
        ("A2", "status_differs", "No-Show", "Completed"), ("A3", "book_only", "Completed", None),
        ("A5", "book_only", "No-Show", None), ("A9", "log_only", None, "Completed")}


def test_revenue_rollup(spark, clinic):
    assert set(rows(q.revenue_rollup(spark, clinic))) == {
        ("month", 2024, 1, 1, 3, 140), ("month", 2024, 1, 2, 1, 40), ("month", 2024, 2, 4, 1, 0),
        ("quarter", 2024, 1, None, 4, 180), ("quarter", 2024, 2, None, 1, 0),
        ("year", 2024, None, None, 5, 180), ("total", None, None, None, 5, 180)}


def test_staff_sla_anomalies(spark):
    weeks = [staff_week("S1", day(1, 1) + dt.timedelta(7 * i), 10, "0.5" if i == 4 else "0.9") for i in range(11)]
    steady = [staff_week("S2", day(1, 1), 10, "0.9"), staff_week("S2", day(1, 8), 10, None)]
    found = analytics.staff_sla_anomalies(spark.createDataFrame(weeks + steady, STAFF_PERFORMANCE)).collect()
    assert [(r.staff_id, r.week_start) for r in found] == [("S1", day(1, 29))]
    assert found[0].z_score == pytest.approx(-(10 ** 0.5))


def test_published_reports_are_replaced(spark, clinic):
    for _ in range(2):
        assert dict(rows(q.report_publish(spark, clinic))) == {
            "weekly_kpis": 4, "specialty": 3, "staff": 4, "followup_actions": 2}
        assert rows(spark.table("specialty")) == rows(q.report_specialty(spark, clinic))
        assert [r.appointment_id for r in spark.table("followup_actions").collect()] == ["A1", "A3"]


def test_extracts_are_ordered_and_published_as_text(spark, clinic):
    out = tempfile.mkdtemp(prefix="carepulse-extracts-")
    jobs.write_clean_outputs(spark, clinic, f"{out}/clean", jobs.EXTRACT_INPUTS)
    assert sorted(os.listdir(f"{out}/clean")) == [
        "appointments_clean", "specialty_summary", "staff_clean", "staff_summary", "weekly_summary"]
    counts = jobs.summary_extract_export(spark, f"{out}/clean", f"{out}/export")
    assert dict(rows(counts)) == {"weekly_kpis": 4, "specialty": 3, "staff": 4}
    assert rows(spark.table("extract_specialty"))[0] == ("Cardiology", "2", "1", "1", "100", "100", "50")
    assert [r.avg_sla_pct for r in spark.table("extract_staff").collect()] == ["90", "89.9", "79.9", ""]
    (file,) = glob.glob(f"{out}/export/extracts/staff/*.csv")
    with open(file, encoding="utf-8") as lines:
        assert [line.split(",")[0] for line in lines] == ["staff_id", "S1", "S3", "S2", "S4"]
