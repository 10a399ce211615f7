"""Alerts for logged visits whose status fails to reach the CRM in time, while both sides stream in.

A log row is answered by a CRM row of its appointment with a status, exported between the moment it was
logged and ``grace`` later. Each batch joins its own rows with the few that earlier batches left waiting:
a log row waits until it is answered or the CRM's clock, its latest export, is past the row's due time,
which raises an alert; a CRM row waits until the log's clock is past it, as no later log row can ask for it.
So what is kept covers the time allowed and the lead of one stream over the other, however old the log is.
Files must land in the order of their stamps; those read in one batch may be in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse.sources.schemas import CRM_EXPORTS, OPERATIONAL_LOGS
from carepulse.streaming.state import read_batch, read_batches, write_batch

GRACE_HOURS = 48
ALERTS = "appointment_id string, appointment_date date, logged_at timestamp, due_at timestamp"
#: Log rows have ``logged_at``, CRM rows ``exported_at``; ``alerted_in`` is the batch that raised a log row's alert.
WAITING = "appointment_id string, appointment_date date, logged_at timestamp, exported_at timestamp, alerted_in long"
CLOCKS = "log_clock timestamp, crm_clock timestamp"


def _due_at(grace_hours: int) -> Column:
    return F.expr(f"logged_at + INTERVAL {grace_hours} HOURS")


def unanswered(rows: DataFrame, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """Of log and CRM rows in one table: log rows without a CRM status in time, copies merged."""
    # Dealt out once for both steps, so that no task merges the copies of a whole packed file.
    log = rows.filter("logged_at IS NOT NULL").repartition("appointment_id").groupBy("appointment_id", "logged_at").agg(
        F.min("appointment_date").alias("appointment_date"), F.min("alerted_in").alias("alerted_in"))
    answers = rows.filter("exported_at IS NOT NULL AND has_status").select(
        F.col("appointment_id").alias("crm_id"), F.col("exported_at").alias("answered_at"))
    in_time = (F.col("appointment_id") == F.col("crm_id")) & F.col("answered_at").between(
        F.col("logged_at"), _due_at(grace_hours))
    return log.join(answers, in_time, "left_anti")


class AlertSink:
    """``foreachBatch`` handler: writes a batch's alerts and the rows that go on waiting under ``state_dir``.

    Waiting rows and clocks take turns in two folders, so a replayed batch still finds those of the batch before it.
    """

    def __init__(self, state_dir: str, grace_hours: int = GRACE_HOURS):
        self.state_dir = state_dir.rstrip("/")
        self.grace_hours = grace_hours

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark, turn = rows.sparkSession, batch_id % 2
        waiting, clocks = f"{self.state_dir}/waiting", f"{self.state_dir}/clocks"
        latest = rows.select(F.col("logged_at").alias("log_clock"), F.col("exported_at").alias("crm_clock"))
        if batch_id:
            latest = latest.unionByName(read_batch(spark, clocks, CLOCKS, 1 - turn).drop("batch"))
            kept = read_batch(spark, waiting, WAITING, 1 - turn).drop("batch")
            rows = rows.unionByName(kept.withColumn("has_status", F.col("exported_at").isNotNull()))
        write_batch(latest.agg(*[F.max(c).alias(c) for c in latest.columns]), clocks, turn)
        now = F.broadcast(read_batch(spark, clocks, CLOCKS, turn).drop("batch"))

        overdue = F.when(_due_at(self.grace_hours) < F.col("crm_clock"), F.lit(batch_id).cast("long"))
        # An alerted row is kept while copies of it may still come.
        log = (unanswered(rows, self.grace_hours).crossJoin(now)
               .filter("alerted_in IS NULL OR logged_at >= log_clock")
               .withColumn("alerted_in", F.coalesce("alerted_in", overdue))
               .withColumn("exported_at", F.lit(None).cast("timestamp")))
        crm = (rows.filter("exported_at IS NOT NULL AND has_status").crossJoin(now)
               .filter("log_clock IS NULL OR exported_at >= log_clock"))
        columns = ["appointment_id", "appointment_date", "logged_at", "exported_at", "alerted_in"]
        write_batch(log.select(columns).unionByName(crm.select(columns)), waiting, turn)
        raised = read_batch(spark, waiting, WAITING, turn).filter(F.col("alerted_in") == batch_id)
        write_batch(raised.select("appointment_id", "appointment_date", "logged_at", _due_at(self.grace_hours).alias("due_at")),
                    f"{self.state_dir}/alerts", batch_id)


def start(spark: SparkSession, ops_landing: str, crm_landing: str, state_dir: str, checkpoint_dir: str,
          grace_hours: int = GRACE_HOURS, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Raise alerts for Parquet files landing in stamp order, each once, across restarts too; see :func:`alerts`."""
    def landed(schema, folder: str) -> DataFrame:
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
                .option("recursiveFileLookup", "true").parquet(folder))

    log = landed(OPERATIONAL_LOGS, ops_landing).selectExpr(
        "appointment_id", "appointment_date", "logged_at", "CAST(NULL AS timestamp) AS exported_at",
        "CAST(NULL AS long) AS alerted_in", "false AS has_status")
    crm = landed(CRM_EXPORTS, crm_landing).selectExpr(
        "appointment_id", "CAST(NULL AS date) AS appointment_date", "CAST(NULL AS timestamp) AS logged_at", "exported_at",
        "CAST(NULL AS long) AS alerted_in", "status IS NOT NULL AS has_status")
    writer = (log.unionByName(crm).writeStream.foreachBatch(AlertSink(state_dir, grace_hours))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return read_batches(spark, f"{state_dir.rstrip('/')}/alerts", ALERTS).drop("batch")


# Reference SQL (DuckDB dialect).

CRM_OVERDUE_ALERTS_SQL = """SELECT DISTINCT appointment_id, appointment_date, logged_at, logged_at + INTERVAL 48 HOUR AS due_at
FROM operational_logs o
WHERE logged_at + INTERVAL 48 HOUR < (SELECT max(exported_at) FROM crm_exports)
  AND NOT EXISTS (SELECT 1 FROM crm_exports c WHERE c.appointment_id = o.appointment_id AND c.status IS NOT NULL
                  AND c.exported_at BETWEEN o.logged_at AND o.logged_at + INTERVAL 48 HOUR)"""
