"""Clinical marts over readings in standard units."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    stddev_samp,
    try_divide,
    when,
)

from carestrata.functions.times import in_year, timestamp_literal, year_month
from carestrata.gold.demographics import with_age_band
from carestrata.operators.versions import latest_value
from carestrata.silver.readings import VITAL_CODES, is_vital

READING_ORDER = ("effective_datetime", "observation_id")

# Blood pressure is controlled when below both thresholds, in mmHg.
SYSTOLIC_LIMIT = 140
DIASTOLIC_LIMIT = 90


def compute_monthly_statistics(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each measurement by month.

    ``mean_of_patient_means`` weights patients equally, regardless of how many readings they have.
    """
    group_keys = ["year_month", "loinc_code", "standard_unit"]
    readings_with_month = readings.withColumn(
        "year_month", year_month("effective_datetime")
    )
    value = col("standard_value")
    reading_stats = readings_with_month.groupBy(*group_keys).agg(
        count("*").alias("reading_count"),
        avg(value).alias("mean_value"),
        stddev_samp(value).alias("stddev_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    patient_means = readings_with_month.groupBy(*group_keys, "patient_id").agg(
        avg(value).alias("mean")
    )
    patient_stats = patient_means.groupBy(*group_keys).agg(
        count("*").alias("patient_count"), avg("mean").alias("mean_of_patient_means")
    )
    return reading_stats.join(patient_stats, group_keys).select(
        *group_keys,
        "reading_count",
        "patient_count",
        "mean_value",
        "stddev_value",
        "min_value",
        "max_value",
        "mean_of_patient_means",
    )


def get_latest_vitals(
    patients: DataFrame, readings: DataFrame, as_of: date | datetime
) -> DataFrame:
    """Return one row per patient with the latest value of each vital sign up to ``as_of``."""
    vitals = readings.where(col("loinc_code").isin(*VITAL_CODES.values()))
    vitals_as_of = vitals.where(col("effective_datetime") <= timestamp_literal(as_of))
    latest_values = (
        latest_value("standard_value", READING_ORDER, among=is_vital(name)).alias(name)
        for name in VITAL_CODES
    )
    last_measured = F.max("effective_datetime").alias("last_measured")
    pivoted = vitals_as_of.groupBy("patient_id").agg(*latest_values, last_measured)
    return patients.select("patient_id").join(pivoted, "patient_id", "left")


def compute_bp_control_rates(
    patients: DataFrame, readings: DataFrame, year: int, as_of: date
) -> DataFrame:
    """Compute blood pressure control rates by age band and state.

    Uses each patient's last measurement in ``year``. A measurement pairs a systolic and a diastolic
    reading with the same timestamp; if either is repeated, its lowest value is used.
    """
    components = ("systolic", "diastolic")
    min_values = (
        F.min(when(is_vital(name), col("standard_value"))).alias(name)
        for name in components
    )
    is_controlled = (col("systolic") < SYSTOLIC_LIMIT) & (
        col("diastolic") < DIASTOLIC_LIMIT
    )
    latest_bp = (
        readings.where(is_vital("systolic") | is_vital("diastolic"))
        .where(in_year("effective_datetime", year))
        .groupBy("patient_id", "effective_datetime")
        .agg(*min_values)
        .dropna(subset=components)
        .groupBy("patient_id")
        .agg(max_by(is_controlled, "effective_datetime").alias("controlled"))
    )
    population = with_age_band(patients, as_of).join(latest_bp, "patient_id", "left")
    return population.groupBy("age_band", "state").agg(
        count("*").alias("patient_count"),
        count("controlled").alias("measured_count"),
        count_if("controlled").alias("controlled_count"),
        try_divide(count_if("controlled"), count("controlled")).alias("control_rate"),
    )
