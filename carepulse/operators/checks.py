"""Table constraints restated as data checks: primary keys, foreign keys, column limits, surrogate ids.

Parquet tables do not enforce keys or lengths, so each check returns the
offending rows instead of rejecting an insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.sources.schemas import TEXT_LIMITS
from carepulse.sources.tables import ROW_ORDER


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values (exact text) that are null or occur in more than one row, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "row_count")
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str = "patient_id",
                      child_id: str = "appointment_id") -> DataFrame:
    """Child rows (repeats kept) whose non-null key matches no parent key exactly.

    The child's distinct keys are checked against the parent first, so a hot key
    (one patient holding a large share of rows) is reduced to one row before any
    join; only the few orphan keys are then joined back to the child rows.
    """
    child_keys = child.filter(F.col(key).isNotNull()).select(key).distinct()
    orphans = child_keys.join(parent.select(key), key, "left_anti")
    return child.join(orphans, key, "left_semi").select(child_id, key)


def check_column_types(df: DataFrame, table_name: str, limits: dict[str, int] | None = None) -> DataFrame:
    """One row per (row, column) whose non-null text is longer than its declared limit (code points)."""
    limits = limits if limits is not None else TEXT_LIMITS[table_name]
    row_key = df.columns[0]
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"),
            F.length(F.col(c)).cast("int").alias("length"),
            F.lit(n).alias("limit"),
        )
        for c, n in limits.items()
    ])
    too_long = F.filter(cells, lambda s: s["length"] > s["limit"])
    return (
        df.select(F.col(row_key).cast("string").alias("row_key"), F.explode(too_long).alias("c"))
        .select(F.lit(table_name).alias("table_name"), "c.column_name", "row_key", "c.value", "c.length")
    )


def surrogate_key(df: DataFrame, order: str = ROW_ORDER, id_col: str = "id",
                  max_broadcast_files: int = 1_000_000) -> DataFrame:
    """Give every row a unique positive id that increases with file order.

    id = file rank * 2^40 + row position + 1. Only the distinct file paths (one
    row per file) are ranked; the rows themselves are never sorted or shuffled.
    The file ranks are broadcast once their count is checked (a join on a
    handful of file paths would otherwise put each file's rows in one task).
    """
    from pyspark.sql import Window

    files = df.select(F.col(f"{order}.file").alias("_file")).distinct()
    ranked = files.withColumn("_file_rank", F.row_number().over(Window.orderBy("_file")) - 1)
    if ranked.count() <= max_broadcast_files:
        ranked = F.broadcast(ranked)
    cols = [c for c in df.columns if c != order]
    out = df.withColumn("_file", F.col(f"{order}.file")).join(ranked, "_file", "left")
    ident = F.col("_file_rank").cast("long") * F.lit(1 << 40) + F.col(f"{order}.row") + 1
    return out.select(ident.alias(id_col), *cols)


# Reference SQL (DuckDB dialect).

CHECK_PRIMARY_KEY_SQL = """SELECT 'patient_records' AS table_name, patient_id AS key_value, count(*) AS row_count
FROM patient_records GROUP BY patient_id HAVING patient_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'appointment_logs', appointment_id, count(*)
FROM appointment_logs GROUP BY appointment_id HAVING appointment_id IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEY_SQL = """SELECT a.appointment_id, a.patient_id FROM appointment_logs a
WHERE a.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_records p WHERE p.patient_id = a.patient_id)"""
