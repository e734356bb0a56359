"""Streaming ingestion into the bronze and silver layers.

Each job takes a stream and a folder for its tables and checkpoint. It processes the data that has
arrived since its last run, stops, and returns its main table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from carestrata.functions.times import utc_date
from carestrata.operators.merges import append_newer
from carestrata.privacy.raw_lines import protect_lines
from carestrata.quality.gate import split_failing
from carestrata.quality.suites import build_suite
from carestrata.settings import AS_OF
from carestrata.silver.flatten import INGESTION_ORDER, flatten, versions
from carestrata.silver.upserts import with_event_month
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import OBSERVATION, PATIENT
from carestrata.sources.tables import CommitMarkers, Table
from carestrata.sources.workspace import cached
from carestrata.streaming.runner import catch_up


def land_lines(lines: DataFrame, store: str, key: bytes | None = None) -> Table:
    """Append each file's lines exactly once to a bronze table partitioned by ingest date.

    If ``key`` is given, the identifiers in the lines are encrypted before anything is stored.
    """
    bronze = Table(lines.sparkSession, f"{store}/lines", "ingest_date")
    timestamped_df = lines.withColumn("_ingest_timestamp", current_timestamp())
    stream_df = timestamped_df.withColumn("ingest_date", utc_date("_ingest_timestamp"))

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        # A micro-batch has a single ingest date, so its tasks can write without a shuffle.
        bronze.append(
            protect_lines(batch_df, key) if key else batch_df,
            marks=marks,
            arranged=True,
        )

    bronze.create(stream_df.schema)
    catch_up(stream_df, store, process_batch)
    return bronze


def upsert_patients(landed: DataFrame, store: str) -> KeyedTable:
    """Upsert each patient's latest version, ignoring older versions that arrive late."""
    patients = KeyedTable(landed.sparkSession, f"{store}/patients")
    stream_df = versions(landed, PATIENT)
    patients.base.create(stream_df.schema)
    catch_up(
        stream_df,
        store,
        lambda batch_df, _: append_newer(patients, batch_df, INGESTION_ORDER),
    )
    return patients


def upsert_valid_observations(landed: DataFrame, store: str) -> KeyedTable:
    """Upsert each observation's latest valid version and quarantine rows that fail validation."""
    spark = landed.sparkSession
    observations = KeyedTable(spark, f"{store}/observations", "year_month")
    quarantine = Table(spark, f"{store}/quarantine")
    suite = build_suite(OBSERVATION, AS_OF)

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        with cached(batch_df):
            valid_df, invalid_df = split_failing(batch_df, suite.requiring_key())
            quarantine.append(invalid_df, marks=marks)
            append_newer(observations, valid_df, INGESTION_ORDER)

    stream_df = with_event_month(flatten(landed, OBSERVATION), OBSERVATION)
    observations.base.create(stream_df.schema)
    catch_up(stream_df, store, process_batch)
    return observations
