"""Helpers for feature assembly, model fitting and persistence."""

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame

log = logging.getLogger(__name__)

# Round predictions to this many decimals to hide floating-point noise from task summation order.
DECIMALS = 6

_CATEGORY_HASH_BUCKETS = 512


def with_features(
    df: DataFrame, numeric_features: Mapping[str, Column], category_col: str
) -> DataFrame:
    """Add a ``features`` vector built from non-null numeric features and one categorical column.

    The category is hashed, which needs no fitted vocabulary and handles null and unseen values.
    """
    hasher = FeatureHasher(
        inputCols=[category_col],
        outputCol="_hashed",
        numFeatures=_CATEGORY_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "_hashed"], outputCol="features"
    )
    assembled = assembler.transform(hasher.transform(df.withColumns(numeric_features)))
    return assembled.select(*df.columns, "features")


def fit_and_save(estimator: Estimator, training: DataFrame, path: str) -> Model:
    """Fit a model, save it to a new path and return the reloaded copy.

    Scoring with the reloaded copy verifies that the saved model has everything a later job needs.
    """
    model = estimator.fit(training)
    model.save(path)
    log.info("saved the model at %s", path)
    return type(model).load(path)
