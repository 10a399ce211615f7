"""Matching registration forms without a patient id to the register, despite a slip in the name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.session import saved


def full_names(patients_clean: DataFrame) -> DataFrame:
    """(patient_id, dob, name) of the patients with a full name and a birth date; names in lower case."""
    return patients_clean.select("patient_id", "dob", F.lower(F.concat("first_name", F.lit(" "), "last_name")).alias("name")).dropna()


def _shortened(name: Column) -> Column:
    """Hashes of the name, and of the name without each one of its characters."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), F.transform(
        places, lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))))


def near_names(asked: DataFrame, people: DataFrame) -> DataFrame:
    """Each (dob, name) of ``asked`` beside the rows of ``people`` with that dob and a name at most one edit away.

    Both sides grow to a row for each character of a name, which Spark's estimate of their size leaves out.
    The join is therefore asked to sort and merge: a broadcast would gather one side on the driver.
    """
    known = people.withColumnRenamed("name", "known").withColumn("short", F.explode(_shortened(F.col("known"))))
    return (
        asked.select("dob", "name", F.explode(_shortened(F.col("name"))).alias("short")).hint("merge")
        .join(known, ["dob", "short"]).filter(F.levenshtein("name", "known", 1) >= 0).drop("short").distinct()
    )


def patient_form_match(forms: DataFrame, patients_clean: DataFrame) -> DataFrame:
    """For each form (form_id, dob, name): candidate patients, and the patient if there is only one.

    A candidate has the form's birth date and a name at most one inserted, deleted or replaced character
    away. Two such names agree once a character is left out of either, so the join is on birth date and
    shortened names; only names that meet there are compared. Equal names under one birth date count
    as one row until the end, so placeholder entries with very many ids make no pairs.
    """
    forms = saved(forms.select("form_id", "dob", "name"), "forms")
    people = full_names(patients_clean).groupBy("dob", "name").agg(
        F.count(F.lit(1)).alias("ids"), F.min("patient_id").alias("patient_id"))
    pairs = near_names(forms.select("dob", "name").dropna().distinct(), people)
    found = saved(pairs.groupBy("dob", "name").agg(F.sum("ids").alias("candidates"), F.min("patient_id").alias("patient_id")),
                  "form_candidates")
    return forms.join(found, ["dob", "name"], "left").select(
        "form_id", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("patient_id")).alias("patient_id"))
