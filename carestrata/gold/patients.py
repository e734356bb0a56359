"""Patient-level summary and care utilisation marts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    min_by,
    row_number,
    struct,
    when,
)

from carestrata.functions.times import in_year
from carestrata.gold.demographics import with_age_band
from carestrata.gold.readmissions import select_timeline_columns, with_readmission_flag
from carestrata.gold.stays import EMERGENCY, is_finished, is_inpatient

_ENCOUNTER_COUNT_COLUMNS = (
    "encounter_count",
    "inpatient_count",
    "emergency_count",
    "readmission_count",
)


def _aggregate_utilisation(encounters: DataFrame) -> DataFrame:
    flagged = with_readmission_flag(
        select_timeline_columns(encounters, "class_code", "facility_id")
    )
    visit_counts = flagged.groupBy("patient_id", "facility_id").agg(
        count("*").alias("encounter_count"),
        count_if(is_inpatient()).alias("inpatient_count"),
        count_if(col("class_code") == EMERGENCY).alias("emergency_count"),
        count_if("is_readmission").alias("readmission_count"),
        F.max("admit_ts").alias("last_admit_ts"),
    )
    facility = col("facility_id")
    facility_sort_key = when(
        facility.isNotNull(), struct(-col("encounter_count"), facility)
    )
    return visit_counts.groupBy("patient_id").agg(
        *(F.sum(name).alias(name) for name in _ENCOUNTER_COUNT_COLUMNS),
        F.max("last_admit_ts").alias("last_admit_ts"),
        min_by(facility, facility_sort_key).alias("usual_facility_id"),
    )


def build_patient_summary(
    patients: DataFrame, encounters: DataFrame, observations: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per patient with demographics, utilisation and observation metrics."""
    observation_stats = observations.groupBy("patient_id").agg(
        count("*").alias("observation_count"),
        F.max("effective_datetime").alias("last_observed"),
    )
    count_cols = [*_ENCOUNTER_COUNT_COLUMNS, "observation_count"]
    timestamp_cols = ["last_admit_ts", "last_observed"]
    return (
        with_age_band(patients, as_of)
        .join(_aggregate_utilisation(encounters), "patient_id", "left")
        .join(observation_stats, "patient_id", "left")
        .select(
            "patient_id",
            "age_band",
            "gender",
            "state",
            *count_cols,
            *timestamp_cols,
            "usual_facility_id",
        )
        .fillna(0, count_cols)
    )


def get_top_emergency_patients(
    patients: DataFrame, encounters: DataFrame, year: int, as_of: date, top_n: int = 10
) -> DataFrame:
    """Return each facility's ``top_n`` registered patients by emergency visit count in a year."""
    emergency_visits = encounters.dropna(subset=["facility_id"]).where(
        (col("class_code") == EMERGENCY) & is_finished() & in_year("admit_ts", year)
    )
    visit_counts = emergency_visits.groupBy("facility_id", "patient_id").agg(
        count("*").alias("visit_count"), F.max("admit_ts").alias("last_visit")
    )
    rank_window = Window.partitionBy("facility_id").orderBy(
        desc("visit_count"), desc("last_visit"), "patient_id"
    )
    return (
        visit_counts.join(with_age_band(patients, as_of), "patient_id")
        .withColumn("visit_rank", row_number().over(rank_window))
        .where(col("visit_rank") <= top_n)
        .select(
            "facility_id",
            "visit_rank",
            "patient_id",
            "age_band",
            "visit_count",
            "last_visit",
        )
    )
