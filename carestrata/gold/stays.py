"""Encounter classification predicates and length-of-stay statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from carestrata.functions.times import hours_between
from carestrata.operators.joins import join_null_safe
from carestrata.operators.ranks import approximate_quantiles, rank_values, value_at_rank
from carestrata.sources.workspace import materialise

# Encounter class codes; the outpatient ones are clinic, remote and home visits.
INPATIENT = "IMP"
EMERGENCY = "EMER"
OUTPATIENT_CLASSES = ("AMB", "VR", "HH")

# The statuses of an encounter that has started but not ended.
IN_PROGRESS_STATUSES = ("arrived", "triaged", "in-progress", "onleave")


def los_hours() -> Column:
    """Return the length of stay in hours; negative if the source has discharge before admission."""
    return hours_between("admit_ts", "discharge_ts")


def is_finished() -> Column:
    return col("status") == "finished"


def is_inpatient() -> Column:
    return col("class_code") == INPATIENT


def has_ordered_period() -> Column:
    return col("admit_ts") <= col("discharge_ts")


def is_completed() -> Column:
    """Match finished encounters with a patient and a discharge at or after admission."""
    return is_finished() & col("patient_id").isNotNull() & has_ordered_period()


def is_inpatient_stay() -> Column:
    return is_inpatient() & is_completed()


def is_inpatient_admission() -> Column:
    """Match inpatient stays that are completed or still in progress."""
    return is_inpatient() & (is_completed() | col("status").isin(*IN_PROGRESS_STATUSES))


def compute_los_by_class(encounters: DataFrame) -> DataFrame:
    """Compute the exact mean, median and maximum length of stay by encounter class."""
    counts = encounters.groupBy("class_code", los_hours().alias("value")).count()
    counts = materialise(counts, "stay-lengths")
    hours, group_size = col("value"), col("size")

    def count_stays(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    measured_count = count_stays(hours.isNotNull())
    totals = counts.groupBy("class_code").agg(
        F.sum("count").alias("encounter_count"),
        measured_count.alias("measured_count"),
        count_stays(hours < 0).alias("negative_count"),
        try_divide(F.sum(hours * col("count")), measured_count).alias("avg_los_hours"),
    )
    middle_sum = value_at_rank(ceil(group_size / 2)) + value_at_rank(
        floor(group_size / 2) + 1
    )
    ranked = rank_values(counts.where(hours.isNotNull()), ["class_code"])
    order_statistics = ranked.groupBy("class_code").agg(
        (middle_sum / 2).alias("median_los_hours"), F.max(hours).alias("max_los_hours")
    )
    return join_null_safe(totals, order_statistics, ["class_code"], "left")


def estimate_los_percentiles(encounters: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile length of stay by facility and class."""
    percentiles = (50, 90, 99)
    estimates = approximate_quantiles(los_hours(), [p / 100 for p in percentiles])
    per_group = encounters.where(has_ordered_period()).groupBy(
        "facility_id", "class_code"
    )
    return per_group.agg(
        count("*").alias("stay_count"),
        *(estimates[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
    )
