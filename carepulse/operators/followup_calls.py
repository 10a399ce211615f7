"""Follow-up calls for flagged gaps, spread evenly over the staff on duty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import monday


def numbered(df: DataFrame, key: str, parts: int = 4096) -> DataFrame:
    """``df`` with ``number`` from 0 without gaps, the same on every run; ``key`` must be unique.

    Rows are numbered inside ``parts`` parts by a hash of the key, each starting where the parts before end,
    so no task sees all rows.
    """
    parted = df.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)))
    sizes = parted.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    # At most one row for each part is broadcast.
    return parted.withColumn("place", place).join(F.broadcast(starts), "part").withColumn(
        "number", F.col("start") + F.col("place")).drop("part", "place", "start")


def staff_on_duty(staff: DataFrame) -> DataFrame:
    """Distinct staff ids with figures for the latest week of the table."""
    weeks = staff.select("staff_id", monday(F.col("week_start")).alias("week"))
    latest = weeks.agg(F.max("week").alias("week"))
    return weeks.join(F.broadcast(latest), "week").select("staff_id").distinct()


def followup_call_assignment(gaps: DataFrame, staff: DataFrame) -> DataFrame:
    """One call per patient with open gaps: patient_id, open_gaps, oldest_gap, staff_id.

    The numbers of calls per staff member differ by at most one. Gaps without a patient id make no call;
    with nobody on duty, ``staff_id`` is null.
    """
    patients = gaps.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("open_gaps"), F.min("appointment_date").alias("oldest_gap"))
    callers = numbered(staff_on_duty(staff), "staff_id")
    size = callers.agg(F.count(F.lit(1)).alias("callers"))
    turns = numbered(patients, "patient_id").join(F.broadcast(size)).withColumn(
        "number", F.try_mod("number", "callers"))
    return turns.join(callers, "number", "left").select("patient_id", "open_gaps", "oldest_gap", "staff_id")
