"""No-show risk model: logistic regression on appointment and patient attributes.

Training uses only visits before the cutoff date; visits on or after it are
scored. Features exclude the outcome columns (status, revenue, flags). The
pipeline (indexing, one-hot encoding, assembly, regression) is Spark ML, so
training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import saved, spread

CATEGORICAL = ["specialty", "channel_used", "reminder_sent", "follow_up_needed", "day_of_week",
               "gender", "insurance", "active", "lead_bucket", "walk_in"]
NUMERIC = ["lead_days", "consultation_fee_d", "age", "month"]


def features(appointments_clean: DataFrame, patients_clean: DataFrame) -> DataFrame:
    # Saved, so that adaptive execution can split a patient with very many visits.
    pats = saved(patients_clean.select("patient_id", "age", "gender", "insurance", "active"), "patient_features")
    joined = appointments_clean.join(pats, "patient_id", "left")
    return joined.select(
        "appointment_id", "appointment_date", "is_no_show",
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in CATEGORICAL if c != "walk_in"],
        F.when(F.col("patient_id") == "P000000000", "yes").otherwise("no").alias("walk_in"),
        F.col("lead_days").cast("double").alias("lead_days"),
        F.col("consultation_fee").cast("double").alias("consultation_fee_d"),
        F.col("age").cast("double").alias("age"),
        F.col("month").cast("double").alias("month"),
    )


def preparation() -> Pipeline:
    """The steps from a visit's columns to its feature vector."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC], outputCol="features")
    return Pipeline(stages=[*idx, ohe, imp, vec])


def fit(train: DataFrame) -> PipelineModel:
    """Preparation and regression, fitted on the visits of ``train`` with their ``label``.

    The regression keeps its vectors in memory, where they take many times the room of the packed columns
    on disk. The visits are dealt out by number, as the size of the files would put far too many into one task.
    """
    prepared = preparation().fit(train)
    vectors = prepared.transform(spread(train, "appointment_id")).select("features", "label")
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return PipelineModel([*prepared.stages, regression.fit(vectors)])


def train_and_score(appointments_clean: DataFrame, patients_clean: DataFrame, model_path: str,
                    cutoff: str = "2024-10-01") -> DataFrame:
    """Fit on visits before ``cutoff`` (non-null status), save the model, score the rest.

    The feature table is written once: the
    indexers, the imputer and the regression each pass over the training rows,
    and none of them should recompute the cleaning and the patient join.
    """
    data = saved(features(appointments_clean.filter(F.col("status").isNotNull()), patients_clean), "visit_features")
    before = F.col("appointment_date") < F.lit(cutoff).cast("date")
    train = data.filter(before).withColumn("label", F.col("is_no_show").cast("double"))
    model = fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(data.filter(~before))
    return scored.select("appointment_id", vector_to_array("probability")[1].cast("double").alias("no_show_prob"))
