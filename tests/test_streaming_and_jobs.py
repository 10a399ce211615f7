"""Streams equal the whole-table rule after stops and restarts; jobs write what they report."""

import glob
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carepulse.functions.calendar import utc_date
from carepulse.operators import reconcile
from carepulse.plans import jobs, queries as q
from carepulse.sources.schemas import CRM_EXPORTS
from carepulse.sources.tables import load
from carepulse.streaming import crm_reconcile, file_ingest, ops_weekly
from tests.compare import assert_same


def scratch():
    return tempfile.mkdtemp(prefix="carepulse-test-")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("late_half_first", [False, True])
def test_ops_stream_equals_batch_rule_across_restart(spark, request, folder, late_half_first):
    ops = load(spark, request.getfixturevalue(folder), "operational_logs")
    run = scratch()
    cut = ops.select(F.timestamp_micros(F.percentile_approx(F.unix_micros("logged_at"), 0.5))).first()[0]
    early = F.col("logged_at") < F.lit(cut)
    for wave, half in enumerate([~early, early] if late_half_first else [early, ~early]):
        ops.filter(half).repartition(4).write.parquet(f"{run}/landing/wave={wave}")
        for _ in range(wave + 1):  # the last start finds nothing new
            ops_weekly.start(spark, f"{run}/landing", f"{run}/state", f"{run}/ckpt", 2).awaitTermination()
            ops_weekly.start_quarantine(spark, f"{run}/landing", f"{run}/late", f"{run}/late_ckpt", 2).awaitTermination()
    assert_same(ops_weekly.result(spark, f"{run}/state").collect(), ops_weekly.weekly_kpis_batch(ops).collect())
    assert_same(ops_weekly.quarantine(spark, f"{run}/late").collect(), ops_weekly.late_rows_batch(ops).collect())


def test_ops_batch_stopped_during_its_write_is_replayed(spark, odd):
    ops = load(spark, odd, "operational_logs")
    run = scratch()
    for wave, rows in enumerate(ops.randomSplit([0.5, 0.5], seed=7)):
        rows.coalesce(1).write.parquet(f"{run}/landing/wave={wave}")
        ops_weekly.start(spark, f"{run}/landing", f"{run}/state", f"{run}/ckpt").awaitTermination()
    # As after a stop in the second batch: its commit is missing, and one of its folders is incomplete.
    os.remove(f"{run}/ckpt/commits/1")
    os.remove(f"{run}/ckpt/commits/.1.crc")
    os.remove(f"{run}/state/result/v=000001/_SUCCESS")
    ops_weekly.start(spark, f"{run}/landing", f"{run}/state", f"{run}/ckpt").awaitTermination()
    assert_same(ops_weekly.result(spark, f"{run}/state").collect(), ops_weekly.weekly_kpis_batch(ops).collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_crm_stream_reconcile_equals_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ops, crm = load(spark, data_dir, "operational_logs"), load(spark, data_dir, "crm_exports")
    run = scratch()
    ops.repartition(3).write.parquet(f"{run}/ops")
    early = utc_date(F.col("exported_at")) < F.lit("2024-01-01").cast("date")
    for wave, rows in enumerate([crm.filter(~F.coalesce(early, F.lit(False))), crm.filter(early)]):  # late rows come last
        rows.repartition(3).write.parquet(f"{run}/crm/wave={wave}")
        crm_reconcile.start(spark, f"{run}/ops", f"{run}/crm", f"{run}/state", f"{run}/ckpt",
                            max_files_per_trigger=2).awaitTermination()
    want = crm_reconcile.reconcile_tables(ops, crm).collect()
    assert_same(crm_reconcile.current_issues(spark, f"{run}/state").collect(), want)


def test_csv_file_ingest_once_across_restarts(spark, sf0001):
    crm = load(spark, sf0001, "crm_exports")
    run = scratch()
    tagged = crm.withColumn("_day", utc_date(F.col("exported_at")).cast("string"))
    opts = {"header": "true", "escape": '"', "timestampFormat": file_ingest.TIMESTAMP_FORMAT}
    tagged.filter("_day < '2024-01-01'").write.options(**opts).partitionBy("_day").csv(f"{run}/landing/a")
    file_ingest.start(spark, f"{run}/landing", f"{run}/table", f"{run}/ckpt", CRM_EXPORTS).awaitTermination()
    tagged.filter("_day >= '2024-01-01'").write.options(**opts).partitionBy("_day").csv(f"{run}/landing/b")
    file_ingest.start(spark, f"{run}/landing", f"{run}/table", f"{run}/ckpt", CRM_EXPORTS).awaitTermination()
    file_ingest.start(spark, f"{run}/landing", f"{run}/table", f"{run}/ckpt", CRM_EXPORTS).awaitTermination()
    table = spark.read.parquet(f"{run}/table")
    assert_same(table.collect(), crm.collect())


def test_full_run_and_resume(spark, sf0001):
    run = scratch()
    stamp = datetime(2025, 1, 1, 9, 30)
    first = {r.stage: (r.status, r.rows_written) for r in jobs.full_run(spark, sf0001, run, generated_at=stamp).collect()}
    assert all(s == "ok" for s, _ in first.values())
    again = {r.stage: (r.status, r.rows_written) for r in jobs.full_run(spark, sf0001, run, resume=True).collect()}
    assert again == first
    lines = open(glob.glob(f"{run}/reports/reconciliation_summary.txt/part-*")[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "=" * 60 and lines[3] == "Generated: 2025-01-01 09:30" and lines[-1] == "=" * 60
    log = spark.read.parquet(f"{run}/reports/issue_log")
    csv = spark.read.option("header", "true").option("escape", '"').csv(f"{run}/reports/reconciliation_report.csv")
    assert_same(csv.collect(), log.collect())
    assert csv.filter(F.col("detail") == reconcile.MISSING_STATUS_DETAIL).count() == \
        log.filter(F.col("issue_type") == reconcile.MISSING_STATUS).count()
    weekly = spark.read.parquet(f"{run}/clean/weekly_summary")
    assert_same(weekly.collect(), q.weekly_summary(spark, sf0001).collect(), ordered=True)


def outputs(spark, run):
    """Rows of everything that a full run leaves under ``run``, by path; the summary text names the run's folder."""
    found = {}
    for part in glob.glob(f"{run}/[!_]*/**/part-*", recursive=True):
        folder = os.path.dirname(part)
        read = spark.read.parquet if part.endswith(".parquet") else spark.read.text
        found[os.path.relpath(folder, run)] = sorted(str(r).replace(run, "") for r in read(folder).collect())
    return found


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001):
    run = scratch()
    rows = jobs.full_run(spark, sf0001, run, generated_at=datetime(2025, 1, 1)).collect()
    return rows, outputs(spark, run)


@pytest.mark.parametrize("stage,partial", [
    (1, "clean/patients_clean"), (2, "reports/issue_log"), (3, "published/tables/staff"), (4, "export/extract_tables/staff")])
def test_resume_after_a_stop_in_each_stage(spark, sf0001, uninterrupted, stage, partial):
    run, stamp = scratch(), datetime(2025, 1, 1)
    if stage > 1:
        jobs.full_run(spark, sf0001, run, generated_at=stamp, stages=jobs.STAGES[:stage - 1])
    finished = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{run}/[!_]*/**/part-*", recursive=True)}
    spark.range(5).write.parquet(f"{run}/{partial}")  # what a stopped task may have left
    rows = jobs.full_run(spark, sf0001, run, resume=True, generated_at=stamp).collect()
    assert (rows, outputs(spark, run)) == uninterrupted
    assert all(os.stat(p).st_mtime_ns == at for p, at in finished.items())


def test_resume_ignores_stages_of_an_older_run(spark, sf0001, odd, tmp_path):
    run = str(tmp_path / "run")
    jobs.full_run(spark, odd, run)
    jobs.full_run(spark, sf0001, run, stages=jobs.STAGES[:1])  # a later run that stopped after its first stage
    resumed = {r.stage: r.rows_written for r in jobs.full_run(spark, sf0001, run, resume=True).collect()}
    fresh = {r.stage: r.rows_written for r in jobs.full_run(spark, sf0001, str(tmp_path / "fresh")).collect()}
    assert resumed == fresh
    for name in ("staff_summary", "weekly_summary"):
        got, want = (jobs._clean(spark, f"{tmp_path}/{d}/clean", name) for d in ("run", "fresh"))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_failed_stage_stops_the_run(spark, sf0001):
    run = scratch()
    rows = jobs.full_run(spark, os.path.join(sf0001, "missing-folder"), run).collect()
    assert [r.status for r in rows] == ["failed", "skipped", "skipped", "skipped"]
    assert all(r.rows_written is None for r in rows)


def test_reconciling_a_log_with_itself_finds_no_mismatch(spark, odd):
    ops = load(spark, odd, "operational_logs").dropDuplicates(["appointment_id"])
    crm = ops.select("appointment_id", "status", "revenue")
    aligned = reconcile.align_sources(ops, crm)
    assert reconcile.recon_status_mismatch(aligned).count() == 0
    assert reconcile.recon_revenue(aligned).count() == 0


def test_breakdown_adds_up_and_is_partition_independent(spark, odd):
    log = q.issue_log(spark, odd)
    breakdown = q.recon_issue_breakdown(spark, odd).collect()
    assert sum(r.issue_count for r in breakdown) == log.count()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = q.recon_issue_breakdown(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == breakdown


def test_empty_issue_log_keeps_columns(spark, sf0001):
    ops = load(spark, sf0001, "operational_logs").limit(0)
    appts = q.clean_appointments(spark, sf0001).limit(0)
    log = reconcile.issue_log(ops, ops.select("appointment_id", "status", "revenue"), appts)
    assert log.columns == reconcile.ISSUE_COLUMNS and log.count() == 0
    assert reconcile.recon_issue_breakdown(log).count() == 0


def test_no_show_risk_model_quality(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = q.no_show_risk_model(spark, sf001)
    truth = q.clean_appointments(spark, sf001).select("appointment_id", F.col("is_no_show").cast("double").alias("y"))
    j = scored.join(truth, "appointment_id").cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="no_show_prob", labelCol="y").evaluate(j)
    mean_p, share = j.agg(F.avg("no_show_prob"), F.avg("y")).first()
    assert auc >= 0.62 and abs(mean_p - share) <= 0.03
    assert j.filter((F.col("no_show_prob") < 0) | (F.col("no_show_prob") > 1)).count() == 0


def test_replayed_crm_batch_replaces_its_issues(spark):
    run = scratch()
    pairs = spark.createDataFrame([("A1", (None, "Completed", None), None), ("A2", None, (None, "No-Show", None))],
                                  "appointment_id string, log struct<at: timestamp, status: string, revenue: decimal(8,2)>, "
                                  "crm struct<at: timestamp, status: string, revenue: decimal(8,2)>")
    for _ in range(2):
        crm_reconcile.IssueSink(run)(pairs, 0)
    assert [r.issue_type for r in crm_reconcile.current_issues(spark, run).collect()] == [reconcile.MISSING_STATUS]


def test_issue_table_is_the_same_with_gathered_lists(spark):
    schema = ("appointment_id string, log struct<at: timestamp, status: string, revenue: decimal(8,2)>, "
              "crm struct<at: timestamp, status: string, revenue: decimal(8,2)>")
    batches = [[("A1", None), ("A2", "Completed")], [("A1", "Completed"), ("A3", None)], [("A2", "No-Show")],
               [("A3", "Completed"), ("A2", "Completed")], [("A4", None)]]
    every_two, never = scratch(), scratch()
    for run, often in ((every_two, 2), (never, 99)):
        for batch_id, statuses in enumerate(batches):
            rows = [(a, (None, "Completed", None), s and (None, s, None)) for a, s in statuses]
            for _ in range(1 + batch_id % 2):  # some batches are replayed
                crm_reconcile.IssueSink(run, gather_every=often)(spark.createDataFrame(rows, schema), batch_id)
    found = [sorted((r.appointment_id, r.issue_type) for r in crm_reconcile.current_issues(spark, run).collect())
             for run in (every_two, never)]
    assert found == [[("A4", reconcile.MISSING_STATUS)]] * 2
