"""Duplicate-patient clusters: connected components over shared clean ids and match keys.

Ids that share a match key (clean first name, clean last name, dob) are linked to the smallest
such id, so a key held by n ids makes n - 1 links, never all pairs. Keys held by one id make none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.text import clean_text
from carepulse.operators.components import connected_components
from carepulse.session import saved


def patient_duplicate_clusters(patients: DataFrame) -> DataFrame:
    """One row per clean id: smallest clean id of its cluster and the cluster size.

    Chains of any length end in one cluster. A row with a null name or birth date links to nothing.
    """
    keyed = saved(patients.select(
        clean_text(F.col("patient_id")).alias("patient_id"),
        F.when(
            F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("dob").isNotNull(),
            F.to_json(F.struct(
                clean_text(F.col("first_name")).alias("f"),
                clean_text(F.col("last_name")).alias("l"),
                F.col("dob").alias("d"),
            )),
        ).alias("match_key"),
    ).distinct(), "patient_keys")
    ids = keyed.select("patient_id").distinct()
    matched = keyed.filter(F.col("match_key").isNotNull())
    # Aggregates are saved before they are joined, so that a placeholder name with very many ids can be split.
    heads = saved(matched.groupBy("match_key").agg(F.min("patient_id").alias("head")), "match_key_heads")
    links = matched.join(heads, "match_key").select("patient_id", "head")

    component = connected_components(links, "patient_id", "head").withColumnRenamed("node", "patient_id")
    labels = saved(ids.join(component, "patient_id", "left").select(
        "patient_id", F.coalesce("component", "patient_id").alias("cluster_id")), "patient_clusters")
    sizes = saved(labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster_sizes")
    return labels.join(sizes, "cluster_id").select("patient_id", "cluster_id", "cluster_size")
