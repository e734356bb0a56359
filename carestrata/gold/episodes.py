"""Encounter interval analysis: episodes of care, bed occupancy and observation linkage."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from carestrata.functions.times import hours_between, utc_date
from carestrata.gold.readmissions import select_timeline_columns
from carestrata.gold.stays import (
    has_ordered_period,
    is_completed,
    is_finished,
    is_inpatient,
)
from carestrata.operators.intervals import find_containing_interval
from carestrata.operators.timelines import Timeline, running_max, total


def episodes(encounters: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or adjacent encounters, so a transfer is one episode."""
    completed = select_timeline_columns(
        encounters.where(is_completed()), "class_code", "facility_id"
    )
    is_episode_start = coalesce(col("admit_ts") > col("covered_until"), lit(True))
    timeline = (
        Timeline.of(completed, ["patient_id"], ["admit_ts", "encounter_id"])
        .before(covered_until=running_max(col("discharge_ts")))
        .before(opened_earlier=total(is_episode_start))
    )
    episode_no = (
        (col("opened_earlier") + is_episode_start.cast("int"))
        .cast("int")
        .alias("episode_no")
    )
    return timeline.rows.groupBy("patient_id", episode_no).agg(
        F.min("admit_ts").alias("start_ts"),
        F.max("discharge_ts").alias("end_ts"),
        count("*").alias("encounter_count"),
        count_distinct("facility_id").alias("facility_count"),
        (count_if(is_inpatient()) > 0).alias("has_inpatient"),
    )


def compute_daily_census(
    encounters: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily admissions, discharges and end-of-day bed occupancy for each facility.

    Each stay yields an admission and a discharge event regardless of its length, and the census is
    their running net total. Events before the period are clamped to the day before ``start_date``,
    where every facility's date spine starts.
    """
    is_open = (col("status") == "in-progress") & col("discharge_ts").isNull()
    stays = encounters.dropna(subset=["facility_id", "admit_ts"]).where(
        is_inpatient() & ((is_finished() & has_ordered_period()) | is_open)
    )
    baseline_date = lit(start_date - timedelta(1))

    def build_event(day: Column, admissions: int, discharges: int) -> Column:
        day = when(day < baseline_date, baseline_date).otherwise(day).alias("day")
        return struct(day, lit(admissions).alias("in"), lit(discharges).alias("out"))

    events = array(
        build_event(baseline_date, 0, 0),
        build_event(utc_date("admit_ts"), 1, 0),
        build_event(utc_date("discharge_ts"), 0, 1),
    )
    daily_counts = (
        stays.select("facility_id", inline(events))
        .where(col("day") <= end_date)
        .groupBy("facility_id", "day")
        .agg(F.sum("in").alias("in"), F.sum("out").alias("out"))
    )
    facility_window = Window.partitionBy("facility_id").orderBy("day")
    interval_end = coalesce(lead("day").over(facility_window) - 1, lit(end_date))
    census = F.sum(col("in") - col("out")).over(facility_window)
    intervals = daily_counts.withColumns({"until": interval_end, "census": census})
    daily_census = intervals.withColumn(
        "census_date", explode(sequence("day", "until"))
    )
    is_event_date = col("census_date") == col("day")
    return daily_census.where(col("census_date") > baseline_date).select(
        "facility_id",
        "census_date",
        when(is_event_date, col("in")).otherwise(0).alias("admissions"),
        when(is_event_date, col("out")).otherwise(0).alias("discharges"),
        "census",
    )


def link_observations(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Link each observation to the patient's encounter that was active at the observation time.

    When encounters overlap, the latest admission takes precedence. Observations link to a visit
    nested in a longer stay while that visit is active, and to the enclosing stay afterwards.
    """
    points = observations.select("patient_id", "observation_id", "effective_datetime")
    detail = struct("encounter_id", "class_code", "facility_id", "admit_ts")
    intervals = encounters.select(
        "patient_id", "encounter_id", "admit_ts", "discharge_ts", detail
    )
    linked = find_containing_interval(
        points.toDF("patient_id", "id", "at"),
        intervals.toDF("patient_id", "id", "start", "end", "detail"),
        "patient_id",
    )
    return linked.select(
        col("id").alias("observation_id"),
        "patient_id",
        col("at").alias("effective_datetime"),
        "detail.encounter_id",
        "detail.class_code",
        "detail.facility_id",
        hours_between("detail.admit_ts", "at").alias("hours_since_admit"),
    )
