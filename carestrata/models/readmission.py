"""30-day inpatient readmission risk model, trained on historical discharges."""

import logging
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    tanh,
    when,
    zeroifnull,
)

from carestrata.functions.times import timestamp_literal
from carestrata.gold.readmissions import READMISSION_DAYS
from carestrata.models.fitting import DECIMALS, fit_and_save, with_features

log = logging.getLogger(__name__)

# (centre, scale) per feature: nulls are imputed with the centre, and the scale sets where tanh saturates.
_FEATURE_SCALING = {
    "age_years": (60, 60),
    "last_pulse": (80, 80),
    "last_oxygen": (96, 20),
}


def _with_features(stays: DataFrame) -> DataFrame:
    features = {
        f"log_{n}": log1p(n)
        for n in ("los_hours", "prior_encounters", "prior_inpatient")
    }
    for name, (centre, scale) in _FEATURE_SCALING.items():
        deviation = zeroifnull((col(name) - centre) / scale)
        features[f"{name}_deviation"] = tanh(deviation)
    return with_features(stays, features, "type_code")


def _with_label(stays: DataFrame) -> DataFrame:
    return stays.withColumn("label", col("readmitted").cast("double"))


def score(model: GeneralizedLinearRegressionModel, stays: DataFrame) -> DataFrame:
    """Add a predicted ``risk`` column to rows from the discharge feature mart."""
    scored = model.transform(_with_features(stays))
    return scored.select(*stays.columns, F.round("prediction", DECIMALS).alias("risk"))


def _log_loss(risk: Column) -> Column:
    likelihood = when(col("readmitted"), risk).otherwise(1 - risk)
    return avg(-F.log(greatest(likelihood, lit(10.0**-DECIMALS))))


def evaluate(scored: DataFrame, baseline_rate: float) -> dict[str, float | None]:
    """Return the model's ROC AUC and log loss, and the log loss of a constant-rate baseline."""
    has_both_classes = F.min("readmitted") != F.max("readmitted")
    losses = _log_loss(col("risk")), _log_loss(lit(baseline_rate))
    is_auc_defined, loss, baseline_loss = scored.agg(has_both_classes, *losses).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(_with_label(scored)) if is_auc_defined else None
    return {"auc": auc, "log_loss": loss, "baseline_log_loss": baseline_loss}


def train_and_score(stays: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train a logistic regression on earlier discharges and score those on or after ``cutoff``.

    Training data ends 30 days before the cutoff to avoid label leakage. Fitting by iteratively
    reweighted least squares takes about six passes over the data. If the training set doesn't
    contain both classes, all stays are scored with the smoothed training rate.
    """
    train_df = stays.where(
        col("discharge_ts") < timestamp_literal(cutoff - timedelta(READMISSION_DAYS))
    )
    scoring_df = stays.where(col("discharge_ts") >= timestamp_literal(cutoff))
    train_count, readmitted_count = train_df.agg(
        count("*"), count_if("readmitted")
    ).first()
    if 0 < readmitted_count < train_count:
        baseline_rate = readmitted_count / train_count
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=5 / train_count
        )
        model = fit_and_save(
            regression, _with_label(_with_features(train_df)), model_path
        )
        scored = score(model, scoring_df)
    else:
        baseline_rate = (readmitted_count + 0.5) / (train_count + 1)
        scored = scoring_df.withColumn("risk", lit(baseline_rate))
    log.info(
        "readmission model from %d stays: %s",
        train_count,
        evaluate(scored, baseline_rate),
    )
    return scored.select("encounter_id", "patient_id", "risk", "readmitted")
