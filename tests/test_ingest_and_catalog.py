"""CSV ingest with quarantine and the keyed catalog load, on small hand-written rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from carepulse.sources.catalog import load_tables
from carepulse.sources.schemas import PATIENT_RECORDS


def test_catalog_load_rejects_keys_and_lengths(spark):
    folder = tempfile.mkdtemp(prefix="carepulse-cat-")
    # Made-up register rows: a repeat key, a null key, an over-long name, a key that differs only in case.
    rows = [
        ("P1", "Ana", "Lee", None, 30, "Female", "Yes", "SMS", None, "Yes"),
        ("P1", "Second", "Lee", None, 30, "Female", "Yes", "SMS", None, "Yes"),
        (None, "Nokey", "Lee", None, 30, "Female", "Yes", "SMS", None, "Yes"),
        ("P2", "X" * 51, "Lee", None, 30, "Female", "Yes", "SMS", None, "Yes"),
        ("P2", "Ok", "Lee", None, 30, "Female", "Yes", "SMS", None, "Yes"),
        ("p1", "Lower", "Lee", None, 30, "Female", "Yes", "SMS", None, "Yes"),
    ]
    df = spark.createDataFrame(rows, PATIENT_RECORDS).coalesce(1).withColumn(
        "_row_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    first = load_tables(spark, {"patient_records": df}, folder, database="carepulse_test").first()
    assert (first.rows_read, first.rows_loaded, first.rows_rejected) == (6, 3, 3)
    loaded = {r.patient_id: r.first_name for r in spark.table("carepulse_test.patient_records").collect()}
    assert loaded == {"P1": "Ana", "P2": "Ok", "p1": "Lower"}
    again = load_tables(spark, {"patient_records": df}, folder, database="carepulse_test").first()
    assert tuple(again) == tuple(first)
    assert spark.table("carepulse_test.patient_records").count() == 3
    reasons = sorted(r.reason for r in spark.read.parquet(f"{folder}/rejected/patient_records").collect())
    assert reasons == ["first_name longer than 50", "patient_id already loaded", "patient_id is null"]


def test_fee_schedule_and_risk_flags(spark, odd):
    from carepulse.plans import queries as q

    fees = {r.specialty: r.consultation_fee for r in spark.read.parquet(f"{odd}/fee_schedule.parquet").collect()}
    for r in q.apply_fee_schedule(spark, odd).collect():
        want = fees.get(r.specialty)
        assert r.list_fee == want
        assert r.fee_matches == (None if want is None or r.consultation_fee is None else r.consultation_fee == want)
    for r in q.flag_no_show_risk(spark, odd).collect():
        assert r.no_show_risk == bool(r.lead_days is not None and r.lead_days > 18 and r.insurance == "No")


def test_bucketed_catalog_tables_aggregate_without_shuffle(spark, sf0001):
    from carepulse.sources.tables import load

    folder = tempfile.mkdtemp(prefix="carepulse-cat-")
    tables = {n: load(spark, sf0001, n, with_row_order=True) for n in ["appointment_logs", "patient_records"]}
    counts = {r.table_name: r for r in load_tables(spark, tables, folder, database="carepulse_bucketed",
                                                  buckets=8).collect()}
    appts = spark.table("carepulse_bucketed.appointment_logs")
    assert appts.count() == counts["appointment_logs"].rows_loaded
    per_key = appts.groupBy("appointment_id").count()
    plan = per_key._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan
    assert per_key.filter("count > 1").count() == 0
