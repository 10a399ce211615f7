"""Profile of the columns of a table: rows, nulls, distinct values, least and greatest value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.calendar import MICROS_PER_DAY, utc_date
from carepulse.sources.schemas import RAW_TABLES, SCHEMAS


def _as_text(value: Column, kind: T.DataType) -> Column:
    """The value as text; a timestamp in UTC without fractions, whatever the session's time zone."""
    if not isinstance(kind, T.TimestampType):
        return value.cast("string")
    second = F.floor(F.pmod(F.unix_micros(value), F.lit(MICROS_PER_DAY)) / 1_000_000)
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.when(value.isNotNull(), F.concat_ws(" ", utc_date(value).cast("string"), clock))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``; an empty table has counts of 0 and no least or greatest value.

    Distinct values are counted exactly, for all columns in one shuffle of (column, value) pairs that are
    already distinct in each task.
    """
    fields = df.schema.fields
    measures = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(f"`{f.name}`").alias("n"), F.min(f"`{f.name}`").alias("least"),
                 F.max(f"`{f.name}`").alias("greatest")).alias(f"m{i}") for i, f in enumerate(fields)])
    columns = measures.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("rows").alias("row_count"),
                 (F.col("rows") - F.col(f"m{i}.n")).alias("null_count"),
                 _as_text(F.col(f"m{i}.least"), f.dataType).alias("min_value"),
                 _as_text(F.col(f"m{i}.greatest"), f.dataType).alias("max_value"))
        for i, f in enumerate(fields)])))

    def exact(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        return (F.unix_micros(value) if isinstance(f.dataType, T.TimestampType) else value).cast("string")

    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), exact(f).alias("value")) for f in fields])))
    distinct = values.filter("value IS NOT NULL").distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"))
    return columns.join(distinct, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "min_value", "max_value")


# Reference SQL (DuckDB dialect).

def _column_sql(table: str, f: T.StructField) -> str:
    text = "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')" if isinstance(f.dataType, T.TimestampType) \
        else "CAST({} AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count, "
            f"{text.format(f'min({f.name})')} AS min_value, {text.format(f'max({f.name})')} AS max_value FROM {table}")


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(_column_sql(t, f) for t in RAW_TABLES for f in SCHEMAS[t].fields)
