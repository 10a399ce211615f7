"""Continuous reconciliation of CRM export rows against the operations log, both streamed.

A streaming aggregation keeps each appointment's earliest log row and latest CRM row in the checkpointed
state store, so a batch reads neither the log nor the CRM history. Whenever the pair changes, the
appointment's issues are written anew to ``issues/batch=b`` (an empty list clears earlier ones); the
current issue table is the latest list of each appointment. From time to time a batch also gathers these
lists in ``gathered/batch=b``, so that reading the table takes in a bounded number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse.operators import reconcile
from carepulse.operators.upsert import keep_latest
from carepulse.sources import storage
from carepulse.sources.schemas import CRM_EXPORTS, OPERATIONAL_LOGS
from carepulse.streaming.state import read_batch, read_batches, rocksdb_state, write_batch

ISSUE_LISTS = "appointment_id string, issues array<struct<issue_type: string, detail: string>>"


def reconcile_tables(ops: DataFrame, crm: DataFrame, tolerance: float = 1) -> DataFrame:
    """The issue table computed at once from a whole log and a whole CRM table."""
    latest = keep_latest(crm, "appointment_id", "exported_at").select(
        "appointment_id", F.col("status").alias("crm_status"), F.col("revenue").alias("crm_revenue"))
    visits = reconcile.first_logged(ops).select("appointment_id", "status", "revenue")
    return reconcile.crm_issues(visits.join(latest, "appointment_id", "left"), tolerance)


class IssueSink:
    """``foreachBatch`` handler: issue lists of the appointments whose (log, CRM) pair was touched."""

    def __init__(self, state_dir: str, tolerance: float = 1, gather_every: int = 50):
        self.state_dir = state_dir.rstrip("/")
        self.tolerance = tolerance
        self.gather_every = gather_every

    def __call__(self, pairs: DataFrame, batch_id: int) -> None:
        logged = pairs.filter(F.col("log").isNotNull()).select(
            "appointment_id", "log.status", "log.revenue",
            F.col("crm.status").alias("crm_status"), F.col("crm.revenue").alias("crm_revenue"))
        issues = logged.select("appointment_id", reconcile.crm_issue_list(self.tolerance).alias("issues"))
        write_batch(issues, f"{self.state_dir}/issues", batch_id)
        if (batch_id + 1) % self.gather_every == 0:
            current = _latest_lists(pairs.sparkSession, self.state_dir, before=batch_id + 1)
            write_batch(current.filter(F.size("issues") > 0).drop("batch"), f"{self.state_dir}/gathered", batch_id)


def _latest_lists(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The latest issue list of each appointment, from the last gathered lists and the batches after them."""
    state_dir = state_dir.rstrip("/")
    gathered = [int(name[6:]) for name in storage.list_dirs(spark, f"{state_dir}/gathered")
                if storage.committed(spark, f"{state_dir}/gathered/{name}")]
    last = max((b for b in gathered if before is None or b < before - 1), default=None)
    lists = read_batches(spark, f"{state_dir}/issues", ISSUE_LISTS, before, -1 if last is None else last)
    if last is not None:
        lists = lists.unionByName(read_batch(spark, f"{state_dir}/gathered", ISSUE_LISTS, last))
    return keep_latest(lists, "appointment_id", "batch")


def current_issues(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current issue table: (appointment_id, issue_type, detail)."""
    return _latest_lists(spark, state_dir).select("appointment_id", F.inline("issues"))


def start(spark: SparkSession, ops_landing: str, crm_landing: str, state_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int = 16, available_now: bool = True, tolerance: float = 1) -> StreamingQuery:
    """Reconcile CRM files against operations-log files, both Parquet and landing over time."""
    def source(schema, landing: str, stamp: str, side: str, other: str) -> DataFrame:
        rows = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing)
        )
        row = F.struct(F.col(stamp).alias("at"), "status", "revenue")
        return rows.select("appointment_id", row.alias(side), F.lit(None).cast(
            "struct<at: timestamp, status: string, revenue: decimal(8,2)>").alias(other))

    both = source(OPERATIONAL_LOGS, ops_landing, "logged_at", "log", "crm").unionByName(
        source(CRM_EXPORTS, crm_landing, "exported_at", "crm", "log"))
    pairs = both.groupBy("appointment_id").agg(F.min("log").alias("log"), F.max("crm").alias("crm"))
    writer = (pairs.writeStream.outputMode("update").foreachBatch(IssueSink(state_dir, tolerance))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with rocksdb_state(spark):
        return writer.start()
