"""The alert stream equals its rule on whole tables, whichever stream runs ahead and wherever it stops."""

import datetime

import pytest
from pyspark.sql import functions as F

from carepulse.session import new_run_dir
from carepulse.sources.schemas import CRM_EXPORTS, OPERATIONAL_LOGS
from carepulse.sources.tables import load
from carepulse.streaming import overdue
from tests.compare import assert_same
from tests.conftest import duck


def land(rows, stamp, folder, low, high, files):
    """So many files for the time from ``low`` to ``high``, landing in the order of their stamps."""
    edges = [low + (high - low) * k / files for k in range(files + 1)]
    for k, (start, end) in enumerate(zip(edges, edges[1:])):
        rows.filter((F.col(stamp) >= F.lit(start)) & (F.col(stamp) < F.lit(end))).coalesce(1).write.parquet(f"{folder}/{start:%Y%m%d}-{k}")


@pytest.mark.parametrize("log_files,crm_files", [(2, 2), (1, 4), (4, 1)])
def test_alerts_equal_the_rule(spark, sf0001, log_files, crm_files):
    ops, crm = load(spark, sf0001, "operational_logs"), load(spark, sf0001, "crm_exports")
    run = new_run_dir(spark, "overdue_test")
    first, middle, last = (datetime.datetime(*d) for d in ((2020, 1, 1), (2024, 1, 10), (2026, 1, 1)))
    for low, high in ((first, middle), (middle, last)):  # the stream stops in between
        land(ops, "logged_at", f"{run}/ops", low, high, log_files)
        land(crm, "exported_at", f"{run}/crm", low, high, crm_files)
        overdue.start(spark, f"{run}/ops", f"{run}/crm", f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    want = duck(sf0001).execute(overdue.CRM_OVERDUE_ALERTS_SQL).fetchall()
    assert len(want) > 20
    assert_same(overdue.alerts(spark, f"{run}/alerts").collect(), want)


def test_edges_of_the_time_allowed(spark):
    # Made-up visits around one log time; the latest export is due time and an hour for all but the last one.
    noon = datetime.datetime(2024, 3, 1, 12)
    hours = {"at once": 0, "just in time": 48, "too late": 48.001, "before": -0.001}
    ops = [(a, noon, "Completed") for a in [*hours, "no status", "never"]] + [("never", noon, "Completed"), ("open", noon + datetime.timedelta(hours=1), "Completed")]
    crm = [(a, noon + datetime.timedelta(hours=h), "Completed") for a, h in hours.items()]
    crm += [("no status", noon, None), ("other", noon + datetime.timedelta(hours=49), None)]
    run = new_run_dir(spark, "overdue_test")
    for rows, stamp, schema, folder in ((ops, "logged_at", OPERATIONAL_LOGS, "ops"), (crm, "exported_at", CRM_EXPORTS, "crm")):
        frame = spark.createDataFrame(rows, f"appointment_id string, {stamp} timestamp, status string")
        frame.select(*[(F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema]
                     ).coalesce(1).write.parquet(f"{run}/{folder}/1")
    overdue.start(spark, f"{run}/ops", f"{run}/crm", f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    found = [r.appointment_id for r in overdue.alerts(spark, f"{run}/alerts").collect()]
    assert sorted(found) == ["before", "never", "no status", "too late"]


def test_rows_are_kept_only_while_they_matter(spark):
    # Made-up visits, one a day and all answered but the last, which is logged again after its alert.
    days = [datetime.datetime(2024, 1, 1) + datetime.timedelta(days=d) for d in range(104)]
    ops = spark.createDataFrame([(f"A{d}", days[d], days[d].date()) for d in range(101)],
                                "appointment_id string, logged_at timestamp, appointment_date date")
    crm = spark.createDataFrame([(f"A{d}", days[d], "Completed") for d in range(104) if d != 100],
                                "appointment_id string, exported_at timestamp, status string")
    run = new_run_dir(spark, "overdue_test")
    crm.write.parquet(f"{run}/crm/1")
    for wave, rows in enumerate((ops, ops.filter("appointment_id = 'A100'"))):
        rows.write.parquet(f"{run}/ops/{wave}")
        overdue.start(spark, f"{run}/ops", f"{run}/crm", f"{run}/state", f"{run}/checkpoint",
                      max_files_per_trigger=100).awaitTermination()
        assert [r.appointment_id for r in overdue.alerts(spark, f"{run}/state").collect()] == ["A100"]
        waiting = spark.read.parquet(f"{run}/state/waiting/batch={wave}").collect()
        assert sorted(r.appointment_id for r in waiting) == ["A100", "A101", "A102", "A103"]
