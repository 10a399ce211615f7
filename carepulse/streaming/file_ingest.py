"""Exactly-once ingest of CSV export files landing in a folder, with a declared schema.

The file source records which files each micro-batch read in its checkpoint and
the parquet file sink commits each batch's files in its own log, so a file is
appended once even if the job stops mid-file and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepulse.functions.calendar import utc_date
from carepulse.sources.sinks import CSV_OPTIONS

#: Text form of timestamps in landed CSV files (microseconds, explicit offset).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def start(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, schema: T.StructType,
          max_files_per_trigger: int = 8, available_now: bool = True) -> StreamingQuery:
    """Append every CSV file under ``landing_dir`` to the parquet table at ``table_dir``."""
    source = (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .csv(landing_dir)
    )
    writer = source.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_dir)


def rows_per_export_day(table: DataFrame) -> DataFrame:
    """Rows ingested per UTC export day."""
    return table.groupBy(utc_date(F.col("exported_at")).alias("export_date")).agg(
        F.count(F.lit(1)).alias("rows_ingested")
    )
