"""Sketch-based and heavy-hitter queries for very large appointment books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import monday


def approx_distinct_patients_weekly(appointments_clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct patients per Monday week from mergeable HLL sketches.

    A ``2^lg_k``-bucket sketch has about 0.8% relative standard error at lg_k=14
    and is exact in its small-cardinality coupon modes. Sketches are built per
    partition and merged, so no distinct (week, patient) pairs are shuffled.
    """
    return (
        appointments_clean.groupBy(monday(F.col("appointment_date")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            F.hll_sketch_agg(F.col("patient_id"), lg_k).alias("_sketch"),
        )
        .select("week_start", "appointments", F.hll_sketch_estimate("_sketch").cast("long").alias("approx_patients"))
    )


def approx_returning_patients_monthly(appointments_clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per specialty and month, about how many patients were seen and how many of them in the month before as well.

    Each month's patients are summed up in a Theta sketch, and neighbouring months' sketches are intersected,
    so no (month, patient) pairs are shuffled or joined. Counts are exact up to ``2^lg_k`` patients a month; beyond
    that the standard error is about ``1 / sqrt(2^lg_k)`` of the two months' patients together. Without visits
    in the month before, nobody returns. Rows without a specialty or patient take no part.
    """
    known = appointments_clean.filter(F.col("specialty").isNotNull() & F.col("patient_id").isNotNull())
    months = known.groupBy("specialty", F.trunc("appointment_date", "month").alias("month")).agg(
        F.theta_sketch_agg("patient_id", lg_k).alias("patients"))
    earlier = F.lag(F.struct("month", "patients")).over(Window.partitionBy("specialty").orderBy("month"))
    both = F.when(F.add_months("earlier.month", 1) == F.col("month"),
                  F.theta_sketch_estimate(F.theta_intersection("patients", "earlier.patients")))
    return months.withColumn("earlier", earlier).select(
        "specialty", "month", F.theta_sketch_estimate("patients").alias("approx_patients"),
        F.coalesce(both, F.lit(0).cast("long")).alias("approx_returning"))


def approx_lead_days_quantiles(appointments_clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of clipped lead days per specialty (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("lead_days"), [0.5, 0.9, 0.99], accuracy)
    return (
        appointments_clean.filter(F.col("specialty").isNotNull() & F.col("lead_days").isNotNull())
        .groupBy("specialty")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "specialty", "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_frequent_patients(appointments_clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Patient ids holding at least ``share`` of all appointments with a non-null patient.

    Counts come from a hash aggregation with map-side combining (a hot id costs one
    partial row per task); the threshold is applied against the total, so the
    answer has no false negatives and counts are exact.
    """
    rows = appointments_clean.filter(F.col("patient_id").isNotNull())
    per_patient = rows.groupBy("patient_id").agg(F.count(F.lit(1)).alias("approx_visits"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_patient.crossJoin(F.broadcast(total))
        .filter(F.col("approx_visits") >= F.lit(share) * F.col("_n"))
        .select("patient_id", "approx_visits")
    )
