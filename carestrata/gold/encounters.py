"""Encounter marts: volumes, stays and readmissions by month, facility, type and population."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
)

from carestrata.functions.times import year_month
from carestrata.gold.demographics import with_demographics
from carestrata.gold.readmissions import select_timeline_columns, with_readmission_flag
from carestrata.operators.graphs import ancestors

SUMMARY_GROUP_KEYS = ("year_month", "class_code", "facility_name")
SUMMARY_SCHEMA = (
    "year_month string, class_code string, facility_name string, encounter_count bigint, "
    "avg_los_hours double, readmission_count bigint, readmission_rate double"
)

# 2^14 registers: a sketch of at most 8 kB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def with_month(encounters: DataFrame) -> DataFrame:
    """Add ``year_month``, the month of admission."""
    return encounters.withColumn("year_month", year_month("admit_ts"))


def summarise(flagged: DataFrame) -> DataFrame:
    """Build the encounter mart from rows that already have ``year_month`` and ``is_readmission``."""
    return flagged.groupBy(*SUMMARY_GROUP_KEYS).agg(
        count("*").alias("encounter_count"),
        avg("los_hours").alias("avg_los_hours"),
        count_if("is_readmission").alias("readmission_count"),
        (count_if("is_readmission") / count("*")).alias("readmission_rate"),
    )


def encounter_summary(encounters: DataFrame) -> DataFrame:
    """Aggregate volume, mean length of stay and readmissions by month, class and facility."""
    flagged = with_readmission_flag(
        select_timeline_columns(encounters, "class_code", "facility_name")
    )
    return summarise(with_month(flagged))


def summarise_by_type(encounters: DataFrame) -> DataFrame:
    """Count encounters and distinct patients by month, facility and primary encounter type."""
    grouped = with_month(encounters).groupBy("year_month", "facility_name", "type_code")
    return grouped.agg(
        count("*").alias("encounter_count"),
        count_distinct("patient_id").alias("patient_count"),
    )


def summarise_by_demographics(
    encounters: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate volume, mean length of stay and readmissions by age band, gender and class.

    Encounters are pre-aggregated by patient and class to avoid skew in the patient join.
    """
    flagged = with_readmission_flag(select_timeline_columns(encounters, "class_code"))
    patient_totals = flagged.groupBy("patient_id", "class_code").agg(
        count("*").alias("encounters"),
        count("los_hours").alias("measured"),
        F.sum("los_hours").alias("hours"),
        count_if("is_readmission").alias("readmissions"),
    )
    grouped = with_demographics(patient_totals, patients, as_of).groupBy(
        "age_band", "gender", "class_code"
    )
    return grouped.agg(
        F.sum("encounters").alias("encounter_count"),
        count("patient_id").alias("patient_count"),
        try_divide(F.sum("hours"), F.sum("measured")).alias("avg_los_hours"),
        F.sum("readmissions").alias("readmission_count"),
        (F.sum("readmissions") / F.sum("encounters")).alias("readmission_rate"),
    )


def roll_up_by_organization(
    encounters: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Roll up encounter, distinct patient and readmission counts over the organization hierarchy."""
    hierarchy = organizations.select(
        col("org_id").alias("node"), col("parent_id").alias("parent")
    )
    members = ancestors(hierarchy).toDF("facility_id", "org_id")
    count_cols = ("encounter_count", "readmission_count")
    sum_aggs = [F.sum(name).alias(name) for name in count_cols]
    totals = (
        with_readmission_flag(select_timeline_columns(encounters, "facility_id"))
        .groupBy("patient_id", "facility_id")
        .agg(
            count("*").alias(count_cols[0]),
            count_if("is_readmission").alias(count_cols[1]),
        )
        .join(members, "facility_id")
        .groupBy("patient_id", "org_id")
        .agg(*sum_aggs)
        .groupBy("org_id")
        .agg(*sum_aggs, count("patient_id").alias("patient_count"))
    )
    member_counts = members.groupBy("org_id").agg(count("*").alias("member_count"))
    metric_cols = [
        "member_count",
        "encounter_count",
        "patient_count",
        "readmission_count",
    ]
    joined = organizations.join(member_counts, "org_id").join(totals, "org_id", "left")
    return joined.select("org_id", "org_name", *metric_cols).fillna(0, metric_cols)


def patient_sketches(encounters: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of patient IDs for each facility and month."""
    valid_encounters = with_month(
        encounters.dropna(subset=["patient_id", "facility_id", "admit_ts"])
    )
    return valid_encounters.groupBy("facility_id", "year_month").agg(
        count("*").alias("encounter_count"),
        hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"),
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients by facility, month, both and overall from ``patient_sketches``."""
    levels = lit(["facility_month", "facility", "month", "all"])
    estimates = sketches.cube("facility_id", "year_month").agg(
        levels[grouping_id().cast("int")].alias("level"),
        F.sum("encounter_count").alias("encounter_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
    )
    return estimates.select(
        "level", "facility_id", "year_month", "encounter_count", "patient_estimate"
    )
