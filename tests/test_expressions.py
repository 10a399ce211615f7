"""Edge cases of the shared expressions and cleaning rules, on small hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carepulse.functions.buckets import lead_bucket_binned, lead_bucket_open
from carepulse.functions.calendar import iso_year_week, week_label
from carepulse.functions.rounding import exact_double_round, ratio_half_even, ratio_half_up
from carepulse.functions.text import clean_text
from carepulse.operators import cleaning, summaries
from carepulse.sources.schemas import APPOINTMENT_LOGS, PATIENT_RECORDS


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_title_case_and_trim(spark):
    raw = ["o'velan", "mara-lin", "SMS", "WhatsApp", "\tana ", " p000000396", "van dellor", None, ""]
    want = ["O'Velan", "Mara-Lin", "Sms", "Whatsapp", "Ana", "P000000396", "Van Dellor", None, ""]
    got = [r[0] for r in one_col(spark, raw, "string").select(clean_text(F.col("v"))).collect()]
    assert got == want


def test_ratio_rounding(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (-5, 2), (1, 3), (2, 3), (5, 0)], "n long, d long")
    rows = df.select(ratio_half_even(F.col("n"), F.col("d")), ratio_half_up(F.col("n"), F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [(2, 3), (4, 4), (-2, -3), (0, 0), (1, 1), (None, None)]


def test_share_rounding_uses_exact_double(spark):
    # 0.15 is stored just below 0.15, so its exact value rounds down.
    df = one_col(spark, [0.15, 0.25, 67.45], "double")
    assert [r[0] for r in df.select(exact_double_round(F.col("v"), 1)).collect()] == [0.1, 0.2, 67.5]


def test_week_label_and_iso_week(spark):
    df = one_col(spark, [dt.date(2024, 12, 31), dt.date(2025, 1, 1)], "date")
    rows = df.select(F.year("v"), week_label(F.col("v")), iso_year_week(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [
        (2024, "2024-12-30/2025-01-05", 202501), (2025, "2024-12-30/2025-01-05", 202501)
    ]


def test_lead_buckets(spark):
    leads = [0, 3, 4, 7, 8, 14, 15, 30, 31, 999, 1000, None, -2]
    df = one_col(spark, leads, "int")
    rows = df.select(lead_bucket_binned(F.col("v")), lead_bucket_open(F.col("v"))).collect()
    binned = [r[0] for r in rows]
    opened = [r[1] for r in rows]
    assert binned == [None, "Same-week", "1 week", "1 week", "2 weeks", "2 weeks", "1 month", "1 month",
                      "30+ days", "30+ days", None, None, None]
    assert opened[0] == "Same-week" and opened[-1] == "Same-week"
    assert opened[10] == "30+ days" and opened[11] == "30+ days"


def _appointments(spark, rows):
    full = []
    for r in rows:
        base = dict(appointment_id=None, patient_id="P1", specialty="ENT", appointment_date=dt.date(2024, 1, 2),
                    booking_date=None, lead_days=5, status="Completed", consultation_fee=Decimal("240.00"),
                    revenue=Decimal("0.00"), follow_up_needed="No", channel_used="SMS", reminder_sent="Yes")
        base.update(r)
        full.append(tuple(base[f.name] for f in APPOINTMENT_LOGS.fields))
    df = spark.createDataFrame(full, APPOINTMENT_LOGS)
    return df.withColumn("_row_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))


def test_no_show_rate_rounds_half_even(spark):
    rows = [dict(appointment_id=f"A{i}", status="No-Show" if i == 0 else "Completed") for i in range(16)]
    weekly = summaries.weekly_summary(cleaning.clean_appointments(_appointments(spark, rows).coalesce(1)))
    assert weekly.first()["no_show_rate"] == 6.2


def test_clean_appointments_rules(spark):
    rows = [
        dict(appointment_id="A1", lead_days=-2, status=None, revenue=Decimal("99.00")),
        dict(appointment_id="A1", lead_days=9, status="Completed"),
        dict(appointment_id="A2", lead_days=None, status="Completed", consultation_fee=None),
    ]
    out = {r["appointment_id"]: r for r in cleaning.clean_appointments(_appointments(spark, rows).coalesce(1)).collect()}
    assert out["A1"]["lead_days"] == 0 and out["A1"]["lead_bucket"] is None
    assert out["A1"]["revenue"] == Decimal("0.00") and out["A1"]["is_no_show"] == 0
    assert out["A2"]["revenue"] is None and out["A2"]["lead_bucket"] is None


def test_clean_patients_keeps_first_clean_id(spark):
    rows = [(" p1", "first", "x", None, -3, None, None, None, None, None),
            ("P1", "second", "x", None, 5, None, None, None, None, None),
            ("P2", "ana", "x", None, 111, None, None, None, None, None)]
    df = spark.createDataFrame(rows, PATIENT_RECORDS).withColumn(
        "_row_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row"))).coalesce(1)
    out = {r["patient_id"]: r for r in cleaning.clean_patients(df).collect()}
    assert out["P1"]["first_name"] == "First" and out["P1"]["age"] == 0
    assert out["P2"]["age"] == 110


@pytest.mark.parametrize("pct,rating", [(79.9, "red"), (80.0, "amber"), (89.9, "amber"), (90.0, "green"), (None, None)])
def test_sla_rating_bands(spark, pct, rating):
    from carepulse.operators.reports import sla_rating

    df = spark.createDataFrame([(pct,)], "p double")
    assert df.select(sla_rating(F.col("p"))).first()[0] == rating


def test_title_case_agrees_with_run_by_run_form(spark, odd):
    from carepulse.functions.text import strip_unicode, title_case, title_case_by_runs
    from carepulse.sources.tables import load

    pats = load(spark, odd, "patient_records")
    cols = ["patient_id", "first_name", "last_name", "gender", "insurance", "preferred_channel", "active"]
    for c in cols:
        s = strip_unicode(F.col(c))
        assert pats.filter(~title_case(s).eqNullSafe(title_case_by_runs(s))).count() == 0, c


def test_shuffle_partitions_sized_from_input(spark, sf001):
    from carepulse.session import size_shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        n = size_shuffle_partitions(spark, [f"{sf001}/appointment_logs.parquet"], target_bytes=1 << 16, minimum=1)
        assert n > 1 and spark.conf.get("spark.sql.shuffle.partitions") == str(n)
        assert size_shuffle_partitions(spark, [f"{sf001}/no-such-table"], minimum=7) == 7
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_keep_first_follows_file_name_then_row_order(spark, odd):
    import os
    import tempfile

    import pyarrow.parquet as pq

    from carepulse.plans import queries as q
    from tests.compare import assert_same

    table = pq.read_table(f"{odd}/appointment_logs.parquet")
    folder = tempfile.mkdtemp(prefix="carepulse-files-")
    os_dir = f"{folder}/appointment_logs.parquet"
    os.makedirs(os_dir)
    cuts = [0, table.num_rows // 3, 2 * table.num_rows // 3, table.num_rows]
    for i in range(3):
        # Several small row groups per file, so the scan splits within files too.
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{os_dir}/part-{i}.parquet", row_group_size=500)
    for name in ["patient_records", "staff_performance", "fee_schedule", "operational_logs", "crm_exports"]:
        os.symlink(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        split = q.clean_appointments(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same(split, q.clean_appointments(spark, odd).collect())
