"""Queries that replay the tables of a data folder through the streaming jobs.

A job is restarted for each replay wave, so every wave after the first resumes from a checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carestrata.feed import Feed
from carestrata.silver.flatten import INGESTION_ORDER, get_silver_column_names
from carestrata.sources.ndjson import stream_lines
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION, PATIENT, Resource
from carestrata.sources.tables import Table
from carestrata.sources.workspace import new_work_path
from carestrata.streaming import alerts, ingest, marts, monitors
from carestrata.streaming.replay import Replay
from carestrata.streaming.runner import stream_landed


def _replay_feed(
    feed: Feed, job: Callable[..., Table], *resources: Resource, **kwargs
) -> DataFrame:
    spark = feed.spark
    store = new_work_path(feed.spark, job.__name__)
    replay = Replay.of_landed(
        {resource.table: feed.landed(resource) for resource in resources}
    )
    streams = [
        stream_landed(spark, replay.inbox(resource.table), resource)
        for resource in resources
    ]
    for _ in replay:
        table = job(*streams, store=store, **kwargs)
    return table.read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only bronze table after replaying all delivered files."""
    replay = Replay.of_archive("deliveries", Feed(spark, data_dir).archive)
    lines = stream_lines(spark, replay.inbox("deliveries"))
    store = new_work_path(spark, "bronze")
    for _ in replay:
        bronze = ingest.land_lines(lines, store)
    return bronze.read().drop("_delivered_at", "ingest_date")


def stream_patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient dimension, built by upserting the stream of landed versions."""
    patients = _replay_feed(Feed(spark, data_dir), ingest.upsert_patients, PATIENT)
    return patients.select(*get_silver_column_names(PATIENT), *INGESTION_ORDER)


def stream_silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate observations on ingestion and return the latest valid version of each."""
    valid_df = _replay_feed(
        Feed(spark, data_dir), ingest.upsert_valid_observations, OBSERVATION
    )
    return valid_df.select(*get_silver_column_names(OBSERVATION))


def stream_encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly encounter counts and mean length of stay, with corrections applied."""
    return _replay_feed(Feed(spark, data_dir), marts.summarise_encounters, ENCOUNTER)


def stream_daily_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each patient's readings into daily event-time windows."""
    daily_vitals = _replay_feed(
        Feed(spark, data_dir), marts.summarise_daily_vitals, OBSERVATION
    )
    return daily_vitals.drop("year_month", "value_sum")


def stream_vital_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per out-of-range reading, deduplicated across redeliveries."""
    feed = Feed(spark, data_dir)
    return _replay_feed(
        feed, alerts.alert_on_vitals, OBSERVATION, ranges=feed.vital_ranges
    )


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inpatient readmission alerts still active after all late and corrected encounters."""
    active_alerts = _replay_feed(
        Feed(spark, data_dir), alerts.alert_on_readmissions, ENCOUNTER
    )
    return active_alerts.drop("year_month")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative quality check results for each observation load."""
    feed = Feed(spark, data_dir)
    return _replay_feed(
        feed, monitors.monitor_loads, OBSERVATION, ranges=feed.vital_ranges
    )


def stream_unregistered_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients whose results were ingested before their patient record."""
    return _replay_feed(
        Feed(spark, data_dir), monitors.track_unregistered, OBSERVATION, PATIENT
    )
