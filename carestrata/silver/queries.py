"""Silver jobs for the tables in a data directory. Any output is written to the work directory."""

from datetime import date, datetime
from operator import call

from pyspark.sql import DataFrame, SparkSession

from carestrata.bronze.ingest import parse_lines
from carestrata.feed import Feed
from carestrata.operators.columns import repartition_small_input
from carestrata.session import run_concurrently
from carestrata.silver import children, history, identity, layer, master_index, upserts
from carestrata.silver.flatten import to_silver
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.ndjson import read_archived_lines
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION, PATIENT, Resource
from carestrata.sources.tables import Table, stored
from carestrata.sources.workspace import cached, new_work_path


def _rebuild_silver_table(feed: Feed, resource: Resource) -> DataFrame:
    table = Table.scratch(feed.spark, f"silver-{resource.table}")
    layer.rebuild(feed.landed(resource), resource, table)
    return table.read()


def _build_silver_from_deliveries(feed: Feed, resource: Resource) -> DataFrame:
    lines = repartition_small_input(read_archived_lines(feed.archive, resource))
    return to_silver(parse_lines(lines, resource), resource)


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient dimension with one flat row per patient, from the latest version."""
    return _rebuild_silver_table(Feed(spark, data_dir), PATIENT)


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed row per observation from its latest version, with a patient join key."""
    return _rebuild_silver_table(Feed(spark, data_dir), OBSERVATION)


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed row per encounter from its latest version, with patient and facility join keys."""
    return _rebuild_silver_table(Feed(spark, data_dir), ENCOUNTER)


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three silver tables and reconcile their row counts with bronze."""
    return layer.run(spark, data_dir, new_work_path(spark, "silver"))


def standard_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid numeric observations, converted to the standard unit for each code."""
    return Feed(spark, data_dir).readings


def patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archived deliveries into the stored patient dimension and return the result."""
    feed = Feed(spark, data_dir)
    table = KeyedTable.scratch(spark, "patients")
    with cached(_build_silver_from_deliveries(feed, PATIENT)) as updates:
        run_concurrently(
            spark, call, [updates.count, lambda: table.replace(feed.patients)]
        )
        return upserts.merge_patients(table, updates)


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late, amended and withdrawn results into the month-partitioned observation table."""
    feed = Feed(spark, data_dir)
    table = Table.scratch(spark, "observations", "year_month")
    table.replace(upserts.to_monthly_observations(feed.observations, from_export=False))
    upserts.merge_observations(table, _build_silver_from_deliveries(feed, OBSERVATION))
    return table.read()


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 patient history, with a validity period for each state."""
    periods = history.build_scd2_history(Feed(spark, data_dir).landed(PATIENT), PATIENT)
    return stored(periods, "patient-history")


def patient_last_three_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recently ingested versions of each patient."""
    return history.get_recent_versions(
        Feed(spark, data_dir).landed(PATIENT), PATIENT, 3
    )


def patients_as_of(
    spark: SparkSession, data_dir: str, *, as_of: date | datetime = date(2024, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the patient dimension."""
    return history.snapshot(Feed(spark, data_dir).landed(PATIENT), PATIENT, as_of)


def encounter_changes_since(
    spark: SparkSession, data_dir: str, *, as_of: date | datetime = date(2024, 7, 1)
) -> DataFrame:
    """Return the encounters added or changed after ``as_of``."""
    return history.get_changes_since(
        Feed(spark, data_dir).landed(ENCOUNTER), ENCOUNTER, as_of
    )


def patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of all patient names, including former names and nicknames."""
    return stored(
        children.names(Feed(spark, data_dir).landed(PATIENT)), "patient-names"
    )


def patient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each patient's current and previous addresses."""
    return stored(
        children.addresses(Feed(spark, data_dir).landed(PATIENT)), "patient-addresses"
    )


def patient_identifiers_and_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each patient's identifiers, phone numbers and email addresses."""
    entries = children.identifiers_and_contacts(Feed(spark, data_dir).landed(PATIENT))
    return stored(entries, "patient-contacts")


def resource_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of all observation and encounter type codings."""
    feed = Feed(spark, data_dir)
    return stored(
        children.codings(feed.landed(OBSERVATION), feed.landed(ENCOUNTER)), "codings"
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a person ID to each patient record by clustering on shared identifiers."""
    return identity.persons(Feed(spark, data_dir).landed(PATIENT))


def patient_merge_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged patient record to its surviving record."""
    return identity.resolve_merge_survivors(Feed(spark, data_dir).landed(PATIENT))


def master_patient_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person from shared identifiers and merges, with utilisation counts."""
    feed = Feed(spark, data_dir)
    facts = {ENCOUNTER: feed.encounters, OBSERVATION: feed.observations}
    return master_index.publish(
        feed.landed(PATIENT), facts, new_work_path(spark, "persons")
    )
