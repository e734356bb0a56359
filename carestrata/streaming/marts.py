"""Streaming jobs that incrementally update marts. They are called like the jobs in ``ingest``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from carestrata.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    year_month,
)
from carestrata.gold.encounters import SUMMARY_GROUP_KEYS, with_month
from carestrata.gold.stays import los_hours
from carestrata.operators.columns import prevent_filter_pushdown
from carestrata.operators.merges import refresh_partitions, upsert_newer
from carestrata.quality.integrity import READING_COLUMNS
from carestrata.silver.flatten import INGESTION_ORDER, flatten, versions
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION
from carestrata.sources.tables import CommitMarkers, Table
from carestrata.sources.workspace import cached
from carestrata.streaming.runner import catch_up, deduplicate_stream

_SERIES_KEYS = ("patient_id", "loinc_code", "value_unit")


def _aggregate_monthly_encounters(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy(*SUMMARY_GROUP_KEYS).agg(
        count("*").alias("encounter_count"),
        count_if(col("discharge_ts").isNull()).alias("open_count"),
        avg(los_hours()).alias("avg_los_hours"),
    )


def summarise_encounters(landed: DataFrame, store: str) -> Table:
    """Maintain encounter counts and mean length of stay by month, class and facility.

    A correction can move an encounter to another group, and a streaming aggregate can't retract
    rows. The latest versions are therefore upserted into a table partitioned by month, and the
    changed partitions are re-aggregated.
    """
    encounters = Table(landed.sparkSession, f"{store}/encounters", "year_month")
    mart = Table(landed.sparkSession, f"{store}/encounter_summary", "year_month")

    def process_batch(batch_df: DataFrame, _: CommitMarkers) -> None:
        upsert_newer(encounters, batch_df, ENCOUNTER.key, INGESTION_ORDER)
        refresh_partitions(mart, encounters, _aggregate_monthly_encounters)

    encounter_versions = with_month(versions(landed, ENCOUNTER)).select(
        ENCOUNTER.key, *SUMMARY_GROUP_KEYS, "admit_ts", "discharge_ts", *INGESTION_ORDER
    )
    mart.create(_aggregate_monthly_encounters(encounter_versions).schema)
    catch_up(encounter_versions, store, process_batch)
    return mart


def _to_daily_windows(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial aggregate for its daily window."""
    value = col("value_numeric")
    return readings.select(
        *_SERIES_KEYS,
        utc_date("effective_datetime").alias("reading_date"),
        year_month("effective_datetime").alias("year_month"),
        lit(1).cast("bigint").alias("reading_count"),
        *(
            value.alias(name)
            for name in ("min_value", "max_value", "mean_value", "value_sum")
        ),
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_SERIES_KEYS, "reading_date", "year_month").agg(
        F.sum("reading_count").alias("reading_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("value_sum") / F.sum("reading_count")).alias("mean_value"),
        F.sum("value_sum").alias("value_sum"),
    )


def summarise_daily_vitals(
    landed: DataFrame, store: str, lateness_hours: int = 720
) -> Table:
    """Maintain the daily count, min, max and mean of final readings per patient and measurement.

    Readings ingested before their event time, or more than ``lateness_hours`` after it, are
    dropped, and redeliveries are deduplicated. Rows must arrive in ingestion order, so that the
    watermark never passes an on-time reading and Spark evicts a reading's state only once it can
    no longer be redelivered on time. New readings are merged into the stored windows, reading
    only the affected month partitions.
    """
    daily_vitals = Table(landed.sparkSession, f"{store}/daily_vitals", "year_month")
    delay = micros_between("effective_datetime", "_ingest_timestamp")
    on_time_readings = (
        flatten(landed, OBSERVATION)
        .withColumn(
            "effective_datetime", prevent_filter_pushdown(col("effective_datetime"))
        )
        .where(
            (col("status") == "final")
            & delay.between(0, lateness_hours * MICROS_PER_HOUR)
        )
        .select(*READING_COLUMNS)
        .dropna()
        .withWatermark("effective_datetime", f"{lateness_hours} hours 1 second")
    )

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        with cached(batch_df):
            if months := daily_vitals.partitions_of(batch_df):
                windows = _merge_windows(
                    daily_vitals.read(partitions=months).unionByName(batch_df)
                )
                daily_vitals.replace_partitions(windows, months, marks=markers)

    partial_aggregates = _to_daily_windows(deduplicate_stream(on_time_readings))
    daily_vitals.create(partial_aggregates.schema)
    catch_up(partial_aggregates, store, process_batch, "update")
    return daily_vitals
