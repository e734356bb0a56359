"""Patient segmentation by vital signs, for population health programmes."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from carestrata.models.fitting import fit_and_save
from carestrata.silver.readings import VITAL_CODES, is_vital
from carestrata.sources.workspace import cached, materialise_with_metric

VITAL_SIGNS = ("systolic", "diastolic", "pulse", "weight_index")

_PATIENTS_PER_TASK = 20_000
_MAX_TASKS = 8_192


def usual_vitals(patients: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the mean of each of the ``VITAL_SIGNS`` for registered patients who have all of them."""
    vital_readings = readings.where(
        col("loinc_code").isin([VITAL_CODES[sign] for sign in VITAL_SIGNS])
    )
    means = (
        avg(when(is_vital(sign), col("standard_value"))).alias(sign)
        for sign in VITAL_SIGNS
    )
    complete_vitals = vital_readings.groupBy("patient_id").agg(*means).dropna()
    return complete_vitals.join(patients, "patient_id", "left_semi")


def segment(vitals: DataFrame, model_path: str, segments: int = 5) -> DataFrame:
    """Assign each patient a ``segment`` by k-means on standardised vitals, and save the pipeline."""
    vitals, patient_count = materialise_with_metric(vitals, "usual-vitals", count("*"))
    if not patient_count:
        return vitals.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=list(VITAL_SIGNS), outputCol="signs"),
        StandardScaler(inputCol="signs", outputCol="features", withMean=True),
        KMeans(k=segments, seed=0, tol=1e-3, maxIter=50, predictionCol="segment"),
    ]
    # Initial centroids are sampled per partition, so partitioning and row order must be deterministic.
    num_partitions = min(math.ceil(patient_count / _PATIENTS_PER_TASK), _MAX_TASKS)
    train_df = vitals.repartition(num_partitions, "patient_id").sortWithinPartitions(
        "patient_id"
    )
    with cached(train_df):
        model = fit_and_save(Pipeline(stages=stages), train_df, model_path)
    return model.transform(vitals).select(*vitals.columns, "segment")
