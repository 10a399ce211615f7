"""A visit extract for outside analysts that names no patient and leaves out very small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.analytics import age_band
from carepulse.session import saved

GROUP = ["visit_month", "age_band", "gender"]
VISIT = ["specialty", "lead_bucket", "reminder_sent", "status"]


def deidentified_visit_extract(appointments_clean: DataFrame, patients_clean: DataFrame, secret: str,
                               min_patients: int = 5) -> DataFrame:
    """One row per visit of a registered patient, with a token in place of the patient.

    The token is a digest of ``secret`` and the patient id: the same for all visits of a patient under one
    secret, and of no use for finding the id without it. Visits of a month, age band and gender with fewer
    than ``min_patients`` patients are left out. The secret comes in as a table of one row, not as a literal
    that logged query plans would show.
    """
    # Saved, so that adaptive execution can split a patient with very many visits.
    patients = saved(patients_clean.select("patient_id", age_band(F.col("age")).alias("age_band"), "gender"), "patient_groups")
    visits = appointments_clean.select(
        "patient_id", F.date_format("appointment_date", "yyyy-MM").alias("visit_month"), *VISIT
    ).join(patients, "patient_id")
    # At most one row for each group, so adaptive execution can broadcast it and no group meets in one task.
    small = visits.select("patient_id", *GROUP).distinct().groupBy(*GROUP).count().filter(F.col("count") < min_patients)
    same_group = [F.col(f"v.{c}").eqNullSafe(F.col(f"s.{c}")) for c in GROUP]
    key = F.broadcast(patients_clean.sparkSession.createDataFrame([(secret,)], "secret string"))
    return visits.alias("v").join(small.alias("s"), same_group, "left_anti").crossJoin(key).select(
        F.sha2(F.concat_ws("\n", "secret", "patient_id"), 256).alias("person_token"), *GROUP, *VISIT)
