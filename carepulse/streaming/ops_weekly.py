"""Weekly visit KPIs kept current from the operations log read as a stream.

Rule: ``week_start`` is the Monday on or before the visit; a row is late when it
was logged at or after 00:00 UTC of week_start + 21 days and goes to the
quarantine instead. Of the rest, each appointment counts once, by its earliest
logged row. The result equals this rule applied to the whole log at once,
whatever the batch sizes or file order.

A streaming aggregation keeps each appointment's earliest on-time row in the
checkpointed state store, marked with the time of the batch that brought it.
Only appointments whose earliest row came with the current batch leave the
aggregation; they are added to the weekly figures. Where such a row replaces a
later-logged one of an earlier batch, the replaced row is looked up among the
saved visits and taken off; a log read in order has none of these. Each batch
writes the whole small result anew from the version before it, so its cost is
that of the batch, and a replayed batch rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse.functions.calendar import monday, utc_date, utc_midnight
from carepulse.sources import storage
from carepulse.sources.schemas import OPERATIONAL_LOGS
from carepulse.sources.tables import keep_first
from carepulse.streaming.state import read_batch, read_batches, rocksdb_state, write_batch

LATE_AFTER_DAYS = 21

VISITS = ("appointment_id string, logged_at timestamp, week_start date, status string, revenue decimal(8,2), "
          "replaces boolean")
LATE_ROWS = ("appointment_id string, appointment_date date, week_start date, logged_at timestamp, "
             "days_after_week int")
WEEKLY_KPIS = "week_start date, total_appts long, completed long, no_shows long, revenue decimal(18,2)"


def with_lateness(ops: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    ws = monday(F.col("appointment_date"))
    return ops.withColumn("week_start", ws).withColumn(
        "_late", F.col("logged_at") >= utc_midnight(F.date_add(ws, late_after_days))
    )


def late_rows(ops: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Late rows (copies not yet merged) with days between the week's Sunday and the log day."""
    marked = with_lateness(ops, late_after_days).filter("_late")
    return marked.select(
        "appointment_id", "appointment_date", "week_start", "logged_at",
        F.datediff(utc_date(F.col("logged_at")), F.date_add(F.col("week_start"), 6)).cast("int").alias("days_after_week"),
    )


def weekly_from_visits(visits: DataFrame) -> DataFrame:
    s = F.col("status")
    return visits.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("total_appts"),
        F.count_if(s == "Completed").alias("completed"),
        F.count_if(s == "No-Show").alias("no_shows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def weekly_kpis_batch(ops: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """The same rule applied to a whole (static) log at once."""
    on_time = with_lateness(ops, late_after_days).filter(~F.col("_late"))
    return weekly_from_visits(keep_first(on_time, "appointment_id", order="logged_at"))


def late_rows_batch(ops: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    return late_rows(ops, late_after_days).dropDuplicates(["appointment_id", "logged_at"])


def earliest_visits(ops: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Of a streamed log: appointments whose earliest on-time row came with the current batch.

    ``replaces`` tells whether an earlier batch had brought a row of the appointment already.
    """
    batch_time = F.current_timestamp()  # one value for each batch, the same when it is replayed
    on_time = with_lateness(ops, late_after_days).filter(~F.col("_late")).withColumn("seen", batch_time)
    # Dealt out first: the aggregation sorts its input, and a packed file holds too many rows to sort in one task.
    kept = on_time.repartition("appointment_id").groupBy("appointment_id").agg(
        F.min(F.struct("logged_at", "week_start", "status", "revenue", "seen")).alias("visit"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    return kept.filter(F.col("visit.seen") == batch_time).select(
        "appointment_id", "visit.logged_at", "visit.week_start", "visit.status", "visit.revenue",
        ((F.col("first_seen") != batch_time) | (F.col("last_seen") != batch_time)).alias("replaces"))


class WeeklyKpiSink:
    """``foreachBatch`` handler: adds a batch's new earliest visits to the weekly result under ``state_dir``."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark, table = changed.sparkSession, f"{self.state_dir}/visits"
        write_batch(changed, table, batch_id)
        changed = read_batch(spark, table, VISITS, batch_id)
        weeks = weekly_from_visits(changed)
        if batch_id:  # a batch starts once the one before it is done
            weeks = weeks.unionByName(_version(spark, self.state_dir, batch_id - 1))
        replacing = changed.filter("replaces")
        if not replacing.isEmpty():
            earlier = read_batches(spark, table, VISITS, before=batch_id).join(
                replacing.select("appointment_id"), "appointment_id", "left_semi")
            replaced = weekly_from_visits(keep_first(earlier, "appointment_id", "logged_at"))
            weeks = weeks.unionByName(replaced.select("week_start", *[(-F.col(c)).alias(c) for c in replaced.columns[1:]]))
        added_up(weeks).write.mode("overwrite").parquet(storage.version_path(f"{self.state_dir}/result", batch_id))


def added_up(weeks: DataFrame) -> DataFrame:
    """One row for each week with visits, in one partition.

    The rows are brought together by a shuffle: coalescing would make one task hold the sums of all partitions.
    """
    totals = weeks.groupBy("week_start").agg(*[F.sum(c).alias(c) for c in weeks.columns[1:]])
    return totals.filter("total_appts > 0").withColumn("revenue", F.col("revenue").cast("decimal(18,2)")).repartition(1)


def _version(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    return spark.read.schema(WEEKLY_KPIS).parquet(storage.version_path(f"{state_dir.rstrip('/')}/result", batch_id))


def result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Weekly KPIs as of the last finished batch."""
    versions = storage.committed_versions(spark, f"{state_dir.rstrip('/')}/result")
    return _version(spark, state_dir, versions[-1]) if versions else spark.createDataFrame([], WEEKLY_KPIS)


def quarantine(spark: SparkSession, late_dir: str) -> DataFrame:
    """Late rows written so far, copies (equal id and stamp) merged."""
    return spark.read.schema(LATE_ROWS).parquet(late_dir).dropDuplicates(["appointment_id", "logged_at"])


def _landed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(OPERATIONAL_LOGS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def start(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int = 16, available_now: bool = True) -> StreamingQuery:
    """Start the weekly KPI stream over Parquet files landing in ``landing_dir``; see :func:`result`."""
    visits = earliest_visits(_landed(spark, landing_dir, max_files_per_trigger))
    writer = (visits.writeStream.outputMode("update").foreachBatch(WeeklyKpiSink(state_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with rocksdb_state(spark):
        return writer.start()


def start_quarantine(spark: SparkSession, landing_dir: str, late_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 16, available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends the late rows of the same files to ``late_dir``; see :func:`quarantine`."""
    writer = (late_rows(_landed(spark, landing_dir, max_files_per_trigger)).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(late_dir)
