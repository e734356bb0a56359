"""Upserts of incoming records into silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from carestrata.functions.times import year_month
from carestrata.operators.merges import merge_by_key
from carestrata.silver.flatten import EVENT_TIME_COLUMNS, get_silver_column_names
from carestrata.silver.readings import ENTERED_IN_ERROR
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import OBSERVATION, PATIENT, Resource
from carestrata.sources.tables import Table
from carestrata.sources.workspace import cached, sized


def with_event_month(df: DataFrame, resource: Resource) -> DataFrame:
    """Add ``year_month``, the partition column of large fact tables."""
    return df.withColumn("year_month", year_month(EVENT_TIME_COLUMNS[resource]))


def merge_patients(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert patients, overwriting all columns of matched rows. Nothing is deleted.

    Only new or changed rows are written. Returns the merged table with an ``action`` column that
    records what this merge did to each row: inserted, updated or unchanged.
    """
    new = struct(*get_silver_column_names(PATIENT))
    old = col("old")
    action = when(old.isNull(), "inserted").when(old != new, "updated").alias("action")
    table.base.create(incoming.schema)
    start_version = table.changes.version().number
    with sized(incoming):
        existing = table.read(incoming).select(PATIENT.key, new.alias("old"))
        compared = incoming.join(existing, PATIENT.key, "left").select(
            *incoming.columns, action
        )
        table.amend(compared.where(col("action").isNotNull()))
    actions = table.read_changed_since(start_version).select(PATIENT.key, "action")
    return (
        table.read().join(actions, PATIENT.key, "left").fillna({"action": "unchanged"})
    )


def to_monthly_observations(observations: DataFrame, from_export: bool) -> DataFrame:
    """Project silver observations to the monthly table schema, dropping those entered in error."""
    return observations.where(~col("status").eqNullSafe(ENTERED_IN_ERROR)).select(
        "observation_id",
        "patient_id",
        "status",
        "loinc_code",
        "value_numeric",
        "value_unit",
        "effective_datetime",
        year_month("effective_datetime").alias("year_month"),
        lit(from_export).alias("from_export"),
    )


def merge_observations(table: Table, incoming: DataFrame) -> int:
    """Insert late-arriving results, replace amended ones and delete those entered in error.

    Only partitions with an incoming id are rewritten; a result moves partition if its month changes.
    """
    with cached(incoming) as changes:
        upserts = to_monthly_observations(changes, from_export=True)
        return merge_by_key(table, OBSERVATION.key, replaced=changes, rows=upserts)
