"""Plausibility checks for records that pass column-level validation but contradict other records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from carestrata.functions.times import hours_between, utc_date
from carestrata.operators.joins import join_skewed, union_with_labels
from carestrata.operators.timelines import Timeline, running_max
from carestrata.quality.integrity import READING_COLUMNS
from carestrata.silver.flatten import (
    EVENT_TIME_COLUMNS,
    INGESTION_ORDER,
    get_current_versions,
    versions,
)
from carestrata.silver.readings import not_withdrawn
from carestrata.sources.schemas import OBSERVATION, Resource

# Statuses for care that may be future-dated, unverified results, and verified results.
UPCOMING_STATUSES = ("planned", "cancelled")
PROVISIONAL_STATUSES = ("registered", "preliminary")
VERIFIED_STATUSES = ("final", "amended", "corrected")


def misdated_events(
    landed: Mapping[Resource, DataFrame], patients: DataFrame
) -> DataFrame:
    """Return current fact records dated before the patient's birth or after their ingestion time.

    The former suggests a wrong patient or birth date, the latter a clock error in the source
    system. Planned and cancelled care may be future-dated.
    """

    def select_events(resource: Resource) -> DataFrame:
        return get_current_versions(landed[resource], resource).select(
            col(resource.key).alias("resource_id"),
            "patient_id",
            "status",
            col(EVENT_TIME_COLUMNS[resource]).alias("event_ts"),
            "_ingest_timestamp",
        )

    events = union_with_labels(
        {resource.table: select_events(resource) for resource in landed}
    )
    allows_future_date = coalesce(col("status").isin(*UPCOMING_STATUSES), lit(False))
    reason = when(utc_date("event_ts") < col("birth_date"), "before_birth").when(
        (col("event_ts") > col("_ingest_timestamp")) & ~allows_future_date,
        "after_landing",
    )
    return (
        join_skewed(
            events, patients.select("patient_id", "birth_date"), ["patient_id"], "left"
        )
        .select(
            "table_name",
            "resource_id",
            "patient_id",
            "event_ts",
            reason.alias("reason"),
        )
        .where(col("reason").isNotNull())
    )


def repeated_readings(observations: DataFrame) -> DataFrame:
    """Find duplicate readings stored in silver under different ids, e.g. from two source systems.

    Deduplication by id misses these, and they give one reading extra weight in every mean.
    """
    content_columns = [name for name in READING_COLUMNS if name != OBSERVATION.key]
    complete_df = observations.where(not_withdrawn()).dropna(subset=content_columns)
    counts = complete_df.groupBy(*content_columns).agg(
        F.min(OBSERVATION.key).alias("first_observation_id"), count("*").alias("copies")
    )
    return counts.where(col("copies") > 1)


def summarise_status_transitions(landed: DataFrame) -> DataFrame:
    """Compute the count and average elapsed hours of each observation status transition.

    ``is_regression`` flags a transition from a verified to a provisional status. This usually means
    an old version was redelivered, which then overwrites the verified result in silver.
    """
    history = versions(landed, OBSERVATION).select(
        OBSERVATION.key, *INGESTION_ORDER, "status"
    )
    timeline = Timeline.of(history.distinct(), [OBSERVATION.key], INGESTION_ORDER)
    lagged_df = timeline.before(
        previous=running_max(struct(*INGESTION_ORDER, "status"))
    ).rows
    from_status = col("previous.status")
    to_status = col("status")
    transitions = lagged_df.where(
        col("previous").isNotNull() & ~from_status.eqNullSafe(to_status)
    )
    is_regression = from_status.isin(*VERIFIED_STATUSES) & to_status.isin(
        *PROVISIONAL_STATUSES
    )
    return transitions.groupBy(
        from_status.alias("from_status"), to_status.alias("to_status")
    ).agg(
        count("*").alias("transition_count"),
        avg(hours_between("previous._ingest_timestamp", "_ingest_timestamp")).alias(
            "avg_hours"
        ),
        (count_if(is_regression) > 0).alias("is_regression"),
    )
