"""Gold marts and metrics over a data directory's tables. Marts are written to the workspace."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carestrata.feed import Feed
from carestrata.functions.times import timestamp_literal
from carestrata.gold import (
    demographics,
    early_warning,
    encounters,
    episodes,
    features,
    outcomes,
    patients,
    readmissions,
    star,
    stays,
    vitals,
)
from carestrata.gold.refresh import IncrementalSummary
from carestrata.operators.joins import join_null_safe
from carestrata.settings import AS_OF
from carestrata.silver.flatten import versions
from carestrata.silver.history import build_scd2_history
from carestrata.silver.identity import persons
from carestrata.sources.schemas import ENCOUNTER, PATIENT
from carestrata.sources.tables import stored
from carestrata.sources.workspace import new_work_path


def _reporting_year(as_of: date) -> int:
    """Return the year of the last complete day before ``as_of``."""
    return (as_of - timedelta(1)).year


def gold_encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, mean length of stay and 30-day readmissions by month, class and facility."""
    mart = encounters.encounter_summary(Feed(spark, data_dir).encounters)
    return stored(mart, "encounter-summary", "year_month")


def gold_patient_demographics(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count patients by age band, gender and state."""
    mart = demographics.patient_demographics(Feed(spark, data_dir).patients, as_of)
    return stored(mart, "patient-demographics")


def gold_summary_incremental_refresh(
    spark: SparkSession, data_dir: str, *, increment_from: date = date(2024, 12, 1)
) -> DataFrame:
    """Refresh the encounter mart incrementally and return it with each group's previous count."""
    landed = versions(Feed(spark, data_dir).landed(ENCOUNTER), ENCOUNTER)
    is_increment = col("_ingest_timestamp") >= timestamp_literal(increment_from)
    summary = IncrementalSummary(spark, new_work_path(spark, "gold"))
    summary.apply(landed.where(~is_increment))
    previous_count = col("encounter_count").alias("previous_encounter_count")
    previous = summary.mart.read().select(
        *encounters.SUMMARY_GROUP_KEYS, previous_count
    )
    summary.apply(landed.where(is_increment))
    joined = join_null_safe(
        summary.mart.read(), previous, encounters.SUMMARY_GROUP_KEYS, "left"
    )
    return joined.fillna(0, "previous_encounter_count")


def readmission_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length of stay and flag encounters within 30 days of the previous one."""
    periods = readmissions.select_timeline_columns(Feed(spark, data_dir).encounters)
    return readmissions.with_readmission_flag(periods).drop("prior_encounter_id")


def readmission_any_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encounters within 30 days of any earlier discharge of the same patient."""
    periods = readmissions.select_timeline_columns(Feed(spark, data_dir).encounters)
    return readmissions.with_any_prior_flag(periods).drop("discharge_ts")


def followed_by_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encounters followed by a readmission within 30 days."""
    periods = readmissions.select_timeline_columns(Feed(spark, data_dir).encounters)
    return readmissions.with_return_flag(periods).drop("admit_ts")


def inpatient_readmission_rate(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the 30-day inpatient readmission rate by discharging facility and month."""
    return readmissions.compute_inpatient_rates(Feed(spark, data_dir).encounters, as_of)


def risk_adjusted_readmission(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare observed and expected inpatient readmissions for each facility."""
    feed = Feed(spark, data_dir)
    return readmissions.compute_risk_adjusted_rates(
        feed.encounters, feed.patients, as_of
    )


def post_discharge_follow_up(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarise outpatient follow-up within 7 and 30 days of discharge, by facility."""
    return readmissions.compute_follow_up_rates(Feed(spark, data_dir).encounters, as_of)


def encounter_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters and patients by month, facility and encounter type."""
    mart = encounters.summarise_by_type(Feed(spark, data_dir).encounters)
    return stored(mart, "encounter-volume", "year_month")


def encounters_by_demographics(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarise volume, length of stay and readmissions by age band, gender and class."""
    feed = Feed(spark, data_dir)
    return encounters.summarise_by_demographics(feed.encounters, feed.patients, as_of)


def organization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up encounters, patients and readmissions to every level of the ownership hierarchy."""
    feed = Feed(spark, data_dir)
    return encounters.roll_up_by_organization(
        feed.encounters, feed.table("organizations")
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients by facility and month, rolled up from stored sketches."""
    sketches = encounters.patient_sketches(Feed(spark, data_dir).encounters)
    return encounters.estimate_distinct_patients(stored(sketches, "patient-sketches"))


def length_of_stay_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum length of stay by encounter class."""
    return stays.compute_los_by_class(Feed(spark, data_dir).encounters)


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of length of stay by facility and class."""
    return stays.estimate_los_percentiles(Feed(spark, data_dir).encounters)


def geographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by state and postal code."""
    return demographics.count_by_postal_code(Feed(spark, data_dir).patients)


def demographic_breakdowns(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count patients by gender, age band and state, with subtotals and a grand total."""
    return demographics.compute_breakdowns(Feed(spark, data_dir).patients, as_of)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's episodes of care, merging transfers and nested visits."""
    return episodes.episodes(Feed(spark, data_dir).encounters)


def daily_inpatient_census(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count occupied beds, admissions and discharges by facility and day, this year and last."""
    first_day = date(_reporting_year(as_of) - 1, 1, 1)
    return episodes.compute_daily_census(
        Feed(spark, data_dir).encounters, first_day, as_of - timedelta(1)
    )


def observation_encounter_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each observation to the encounter during which it was made."""
    feed = Feed(spark, data_dir)
    return episodes.link_observations(feed.observations, feed.encounters)


def observation_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each measurement by month."""
    return vitals.compute_monthly_statistics(Feed(spark, data_dir).readings)


def patient_latest_vitals(
    spark: SparkSession, data_dir: str, *, as_of: date | datetime = AS_OF
) -> DataFrame:
    """Return one row per patient with their latest vital signs."""
    feed = Feed(spark, data_dir)
    return vitals.get_latest_vitals(feed.patients, feed.readings, as_of)


def blood_pressure_control(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of patients whose last blood pressure of the year is under 140/90."""
    feed = Feed(spark, data_dir)
    return vitals.compute_bp_control_rates(
        feed.patients, feed.readings, _reporting_year(as_of), as_of
    )


def patient_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build one dashboard row per patient with demographics, utilisation and observations."""
    feed = Feed(spark, data_dir)
    mart = patients.build_patient_summary(
        feed.patients, feed.encounters, feed.observations, as_of
    )
    return stored(mart, "patient-summary")


def top_emergency_users(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each facility's top ten patients by emergency visits in the reporting year."""
    feed = Feed(spark, data_dir)
    year = _reporting_year(as_of)
    return patients.get_top_emergency_patients(
        feed.patients, feed.encounters, year, as_of
    )


def discharge_feature_mart(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build point-in-time features and a readmission label for each inpatient discharge."""
    feed = Feed(spark, data_dir)
    mart = features.discharge_features(
        feed.patients, feed.encounters, feed.readings, as_of
    )
    return stored(mart, "discharge-features")


def person_readmission_rate(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute inpatient readmission rates by facility across each person's linked records."""
    feed = Feed(spark, data_dir)
    return outcomes.compute_person_readmission_rates(
        feed.encounters, persons(feed.landed(PATIENT)), as_of
    )


def time_to_readmission(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative inpatient readmission rate by days since discharge and stay type."""
    return outcomes.time_to_readmission(Feed(spark, data_dir).encounters, as_of)


def early_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's early warning score at every vital sign measurement time."""
    return early_warning.compute_warning_scores(Feed(spark, data_dir).readings)


def encounter_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join encounter facts to their dimensions, with patient attributes as of admission."""
    feed = Feed(spark, data_dir)
    output_dir = new_work_path(spark, "star")
    history = build_scd2_history(feed.landed(PATIENT), PATIENT)
    return star.publish(
        feed.encounters, history, feed.table("organizations"), output_dir
    )
