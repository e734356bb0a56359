"""Queries that train and score models on a data directory and save them to the work directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.feed import Feed
from carestrata.gold.queries import discharge_feature_mart
from carestrata.models import duplicates, forecast, readmission, segments, stay_length
from carestrata.silver.identity import persons
from carestrata.sources.schemas import PATIENT
from carestrata.sources.tables import stored
from carestrata.sources.workspace import materialise, new_work_path

SCORING_START_DATE = date(2024, 7, 1)


def readmission_risk_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the 30-day readmission risk for each discharge on or after the cutoff."""
    stays = discharge_feature_mart(spark, data_dir)
    return readmission.train_and_score(
        stays, cutoff, new_work_path(spark, "readmission-model")
    )


def length_of_stay_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the length of stay for each inpatient admission on or after the cutoff."""
    feed = Feed(spark, data_dir)
    stays = materialise(
        stay_length.admissions(feed.encounters, feed.patients), "admissions"
    )
    return stay_length.train_and_predict(
        stays, cutoff, new_work_path(spark, "stay-length-model")
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's mean vital signs and cluster the patients into five segments."""
    feed = Feed(spark, data_dir)
    vitals = segments.usual_vitals(feed.patients, feed.readings)
    return segments.segment(vitals, new_work_path(spark, "segment-model"))


def encounter_volume_forecast(
    spark: SparkSession, data_dir: str, *, origin: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast four weeks of daily encounters by facility and class from current and prior year data."""
    start = date(origin.year - 1, 1, 1)
    return forecast.forecast_daily_volumes(
        Feed(spark, data_dir).encounters, start, origin
    )


def probable_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate patient records for manual review."""
    feed = Feed(spark, data_dir)
    records = materialise(
        duplicates.profiles(feed.patients, persons(feed.landed(PATIENT))), "profiles"
    )
    pairs = duplicates.predict_duplicate_pairs(
        records, new_work_path(spark, "duplicate-model")
    )
    pairs = stored(pairs, "probable-duplicates")
    duplicates.evaluate(pairs, records)
    return pairs
