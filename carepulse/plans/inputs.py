"""Cleaned inputs built straight from a folder of raw clinic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import cleaning
from carepulse.sources.tables import load


def patients_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_patients(load(spark, data_dir, "patient_records", with_row_order=True))


def appointments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_appointments(load(spark, data_dir, "appointment_logs", with_row_order=True))


def staff_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_staff(load(spark, data_dir, "staff_performance"))
