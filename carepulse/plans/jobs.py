"""Whole jobs: cleaning, reconciliation, report publishing, extract export and the staged full run.

Each job reads what the previous one wrote, writes its own outputs with
``overwrite`` (a rerun replaces, never appends) and returns a small DataFrame of
what it wrote. Row counts of written outputs are read back from the files,
which for parquet costs only footers.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators import reconcile, reports, summaries
from carepulse.plans import inputs
from carepulse.session import size_shuffle_partitions
from carepulse.sources import sinks, storage
from carepulse.sources.schemas import RAW_TABLES
from carepulse.sources.tables import load, table_path

CLEAN_OUTPUTS = ["patients_clean", "appointments_clean", "staff_clean",
                 "weekly_summary", "specialty_summary", "staff_summary"]
#: The cleaned table that each summary reads, and its function.
SUMMARIES = {
    "weekly_summary": ("appointments_clean", summaries.weekly_summary),
    "specialty_summary": ("appointments_clean", summaries.specialty_summary),
    "staff_summary": ("staff_clean", summaries.staff_summary),
    "quality_snapshot": ("appointments_clean", summaries.quality_snapshot),
}

COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
])

MARKER_SCHEMA = "stage_no int, stage string, rows_written bigint, id string, after string"
logger = logging.getLogger(__name__)


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def write_clean_outputs(spark: SparkSession, data_dir: str, out_dir: str, names: list[str]) -> None:
    """Write the named cleaned tables and summaries under ``out_dir``, with the cleaned tables they need.

    Cleaned tables are written once and the summaries read them back, so each is cleaned once.
    """
    needed = {SUMMARIES[name][0] if name in SUMMARIES else name for name in names}
    for name in sorted(needed):
        getattr(inputs, name)(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    for name in names:
        if name in SUMMARIES:
            source, summarise = SUMMARIES[name]
            # Summaries are bounded by weeks, specialties and staff: one ordered file each.
            summarise(_clean(spark, out_dir, source)).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}")


def clean_and_summarise(spark: SparkSession, data_dir: str, out_dir: str, csv_copies: bool = False) -> DataFrame:
    """Load the five raw tables, clean three, build three summaries, write six outputs and a snapshot."""
    raw = {name: load(spark, data_dir, name) for name in RAW_TABLES}
    paths = {name: f"{out_dir}/{name}" for name in CLEAN_OUTPUTS}
    write_clean_outputs(spark, data_dir, out_dir, CLEAN_OUTPUTS + ["quality_snapshot"])
    if csv_copies:
        for name in CLEAN_OUTPUTS:
            sinks.write_csv(spark.read.parquet(paths[name]), f"{out_dir}/csv/{name}",
                            single_file=name.endswith("summary"))

    rows_in = {name: raw[name].count() for name in RAW_TABLES}
    rows_out = {name: _count(spark, paths[name]) for name in CLEAN_OUTPUTS}
    cleaned_rows = {
        "patient_records": rows_out["patients_clean"],
        "appointment_logs": rows_out["appointments_clean"],
    }
    records = [(n, rows_in[n], cleaned_rows.get(n, rows_in[n])) for n in RAW_TABLES]
    records += [(n, None, rows_out[n]) for n in CLEAN_OUTPUTS]
    return spark.createDataFrame(records, COUNTS_SCHEMA)


def reconciliation_run(spark: SparkSession, data_dir: str, out_dir: str, appointments_clean: DataFrame | None = None,
                       generated_at: datetime | None = None, title: str = "Clinic Operations Reporting",
                       tolerance: float = 1) -> DataFrame:
    """Compare the CRM export with the operations log, check cleaned appointments, write the
    issue log (headered CSV) and the summary text; returns the written issue log."""
    ops = load(spark, data_dir, "operational_logs")
    crm = load(spark, data_dir, "crm_exports")
    if appointments_clean is None:
        write_clean_outputs(spark, data_dir, f"{out_dir}/clean", ["appointments_clean"])
        appointments_clean = _clean(spark, f"{out_dir}/clean", "appointments_clean")
    staged = f"{out_dir}/issue_log"
    reconcile.issue_log(ops, crm, appointments_clean, tolerance).write.mode("overwrite").parquet(staged)
    log = spark.read.parquet(staged)
    log_csv = f"{out_dir}/reconciliation_report.csv"
    sinks.write_csv(log, log_csv)
    stamp = F.lit(generated_at).cast("timestamp") if generated_at else F.date_trunc("minute", F.current_timestamp())
    lines = reconcile.recon_summary(ops, log, reconcile.recon_issue_breakdown(log), stamp, title, log_csv)
    sinks.write_lines(lines, f"{out_dir}/reconciliation_summary.txt")
    return log


def _clean(spark: SparkSession, clean_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{clean_dir}/{name}")


#: What the reports and the extracts read.
EXTRACT_INPUTS = ["weekly_summary", "specialty_summary", "staff_summary"]
REPORT_INPUTS = ["appointments_clean", "patients_clean", *EXTRACT_INPUTS]


def report_tables(spark: SparkSession, clean_dir: str, as_of: str = "2024-12-31") -> dict[str, DataFrame]:
    """The four operational report tables built from the cleaning job's outputs."""
    return {
        "weekly_kpis": reports.report_weekly_kpis(_clean(spark, clean_dir, "weekly_summary")),
        "specialty": reports.report_specialty(_clean(spark, clean_dir, "specialty_summary")),
        "staff": reports.report_staff_rag(_clean(spark, clean_dir, "staff_summary")),
        "followup_actions": reports.report_followup_actions(
            _clean(spark, clean_dir, "appointments_clean"), _clean(spark, clean_dir, "patients_clean"), as_of),
    }


def report_publish(spark: SparkSession, clean_dir: str, out_dir: str, table_prefix: str = "") -> DataFrame:
    """Publish each report as a named table, replacing any table of that name; rows per report."""
    counts = []
    for name, df in report_tables(spark, clean_dir).items():
        table = f"{table_prefix}{name}"
        sinks.publish_table(df, table, f"{out_dir}/tables/{name}")
        counts.append((name, spark.table(table).count()))
    return spark.createDataFrame(counts, "report_name string, rows bigint")


def summary_extracts(spark: SparkSession, clean_dir: str, weeks: int = 12) -> dict[str, DataFrame]:
    return {
        "weekly_kpis": reports.report_weekly_kpis(_clean(spark, clean_dir, "weekly_summary"), weeks),
        "specialty": _clean(spark, clean_dir, "specialty_summary"),
        "staff": _clean(spark, clean_dir, "staff_summary"),
    }


def summary_extract_export(spark: SparkSession, clean_dir: str, out_dir: str, table_prefix: str = "extract_") -> DataFrame:
    """Write three ordered headered CSV extracts and publish each as an all-text table."""
    counts = []
    for name, df in summary_extracts(spark, clean_dir).items():
        sinks.write_csv(df, f"{out_dir}/extracts/{name}", single_file=True)
        table = f"{table_prefix}{name}"
        sinks.publish_table(df, table, f"{out_dir}/extract_tables/{name}", text=True)
        counts.append((name, spark.table(table).count()))
    return spark.createDataFrame(counts, "extract_name string, rows bigint")


# staged full run -------------------------------------------------------------------------------

STAGES = ["clean_and_summarise", "reconciliation_run", "report_publish", "summary_extract_export"]
RUN_SCHEMA = "stage_no int, stage string, status string, rows_written bigint"


def _rows_written(spark: SparkSession, stage: str, result: DataFrame, out_dir: str) -> int:
    if stage == "clean_and_summarise":
        return int(result.filter(F.col("rows_in").isNull()).agg(F.sum("rows_out")).first()[0] or 0)
    if stage == "reconciliation_run":
        lines = spark.read.text(f"{out_dir}/reports/reconciliation_summary.txt").count()
        return result.count() + lines
    return int(result.agg(F.sum("rows")).first()[0] or 0)


def _run_stage(spark: SparkSession, stage: str, data_dir: str, out_dir: str, generated_at) -> DataFrame:
    clean_dir = f"{out_dir}/clean"
    if stage == "clean_and_summarise":
        return clean_and_summarise(spark, data_dir, clean_dir)
    if stage == "reconciliation_run":
        return reconciliation_run(spark, data_dir, f"{out_dir}/reports",
                                  appointments_clean=_clean(spark, clean_dir, "appointments_clean"),
                                  generated_at=generated_at)
    if stage == "report_publish":
        return report_publish(spark, clean_dir, f"{out_dir}/published")
    return summary_extract_export(spark, clean_dir, f"{out_dir}/export")


def _marker(out_dir: str, stage_no: int) -> str:
    return f"{out_dir}/_stages/stage={stage_no}"


def _mark(spark: SparkSession, marker: str, row: tuple) -> None:
    spark.createDataFrame([row], MARKER_SCHEMA).coalesce(1).write.mode("overwrite").json(marker)


def full_run(spark: SparkSession, data_dir: str, out_dir: str, resume: bool = False,
             generated_at: datetime | None = None, stages: list[str] | None = None,
             size_shuffles: bool = True) -> DataFrame:
    """Run the stages in order, stopping at the first failure; one row per stage.

    ``size_shuffles`` first raises the shuffle partition count to what the input size needs
    (see :func:`carepulse.session.size_shuffle_partitions`).

    Before a stage runs, its marker is overwritten as unfinished; afterwards it gets the row count, an
    id of its own and the id of the stage whose output it used. With ``resume`` a stage is skipped only
    if it finished on top of the outputs that are there now, so markers of an older run in the same
    folder never hide work. The cause of a failed stage is logged.
    """
    stages = stages or STAGES
    if size_shuffles:
        size_shuffle_partitions(spark, [table_path(data_dir, t) for t in RAW_TABLES],
                                minimum=int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows, failed, before = [], False, "start"
    for no, stage in enumerate(stages, start=1):
        marker = _marker(out_dir, no)
        if failed:
            rows.append((no, stage, "skipped", None))
            continue
        done = spark.read.schema(MARKER_SCHEMA).json(marker).first() if resume and storage.committed(spark, marker) else None
        if done and done.id and done.after == before:
            rows.append((no, stage, "ok", done.rows_written))
            before = done.id
            continue
        _mark(spark, marker, (no, stage, None, None, before))
        try:
            result = _run_stage(spark, stage, data_dir, out_dir, generated_at)
            written = _rows_written(spark, stage, result, out_dir)
        except Exception:
            logger.exception("stage %d (%s) failed", no, stage)
            failed = True
            rows.append((no, stage, "failed", None))
            continue
        own = uuid.uuid4().hex
        _mark(spark, marker, (no, stage, written, own, before))
        before = own
        rows.append((no, stage, "ok", written))
    return spark.createDataFrame(rows, RUN_SCHEMA)
