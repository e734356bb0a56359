"""Inpatient length-of-stay prediction at admission, for bed planning."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    tanh,
    zeroifnull,
)

from carestrata.functions.times import timestamp_literal
from carestrata.gold.features import with_patient_at_admission
from carestrata.gold.stays import is_inpatient_stay, los_hours
from carestrata.models.fitting import DECIMALS, fit_and_save, with_features
from carestrata.operators.ranks import approximate_quantiles

log = logging.getLogger(__name__)


def admissions(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return completed inpatient stays with their admission-time features and ``los_hours``."""
    stays = with_patient_at_admission(encounters.where(is_inpatient_stay()), patients)
    admission_cols = ["encounter_id", "type_code", "age_years", "admit_ts"]
    return stays.select(*admission_cols, "discharge_ts", los_hours().alias("los_hours"))


def _with_features(stays: DataFrame) -> DataFrame:
    scaled_age = tanh((coalesce("age_years", lit(60)) - 60) / 100)
    return with_features(stays, {"age": scaled_age}, "type_code")


def predict(model: LinearRegressionModel, stays: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to admissions. Discharge data is not required."""
    hours = F.round(greatest(expm1("prediction"), lit(0.0)), DECIMALS)
    scored = model.transform(_with_features(stays))
    return scored.select(*stays.columns, hours.alias("predicted_hours"))


def evaluate(predictions: DataFrame, baseline_hours: float) -> dict[str, float | None]:
    """Return the median absolute error in hours for the model and for a constant baseline."""

    def median_absolute_error(hours: Column) -> Column:
        return approximate_quantiles(F.abs(col("los_hours") - hours), [0.5])[0]

    errors = predictions.agg(
        median_absolute_error(col("predicted_hours")).alias("median_error"),
        median_absolute_error(lit(baseline_hours)).alias("baseline_median_error"),
    )
    return errors.first().asDict()


def train_and_predict(stays: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on stays discharged before ``cutoff`` and predict those admitted on or after it.

    The label is log-transformed, so the model targets the typical stay rather than the mean and is
    less sensitive to outliers from incorrect dates. If all training stays have the same length,
    that length is the prediction.
    """
    train_df = stays.where(col("discharge_ts") < timestamp_literal(cutoff))
    scoring_df = stays.where(col("admit_ts") >= timestamp_literal(cutoff))
    label = log1p("los_hours")
    median_expr = zeroifnull(approximate_quantiles("los_hours", [0.5])[0])
    median_hours, has_variance = train_df.agg(
        median_expr, F.min(label) < F.max(label)
    ).first()
    if has_variance:
        features_df = _with_features(train_df).withColumn("label", label)
        regression = LinearRegression(regParam=0.001, solver="normal")
        predictions = predict(
            fit_and_save(regression, features_df, model_path), scoring_df
        )
    else:
        predictions = scoring_df.withColumn("predicted_hours", lit(median_hours))
    log.info("length of stay model: %s", evaluate(predictions, median_hours))
    return predictions.select("encounter_id", "los_hours", "predicted_hours")
