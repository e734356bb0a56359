"""Historical views of silver, reconstructed from the versions in landed bronze tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, lit, struct, when

from carestrata.functions.times import timestamp_literal
from carestrata.operators.timelines import Timeline, running_max, least, total
from carestrata.operators.versions import (
    get_latest_records,
    latest_value,
    get_top_versions,
)
from carestrata.silver.flatten import INGESTION_ORDER, get_silver_column_names, versions
from carestrata.sources.schemas import Resource


def build_scd2_history(landed: DataFrame, resource: Resource) -> DataFrame:
    """Build an SCD Type 2 table with one row per resource state and its validity period.

    Only the last version in each load is used. An unchanged redelivery does not start a new period,
    but reverting to earlier values does. ``valid_to`` is exclusive, and null for the current state.
    """
    columns = get_silver_column_names(resource)
    ingested_at = col("_ingest_timestamp")
    version_key = [resource.key, "_ingest_timestamp"]
    latest_per_load = get_latest_records(
        versions(landed, resource), version_key, ["_row_id"]
    )
    state = struct(*columns)
    periods = (
        Timeline.of(
            latest_per_load, [resource.key], ["_ingest_timestamp"], identity=version_key
        )
        .before(previous=running_max(struct(ingested_at, state.alias("state"))))
        .where(~state.eqNullSafe(col("previous.state")))
        .before(earlier_periods=total(lit(1)))
        .after(valid_to=least(ingested_at))
    )
    return periods.rows.select(
        *columns,
        (col("earlier_periods") + 1).cast("int").alias("version_no"),
        ingested_at.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def get_recent_versions(
    landed: DataFrame, resource: Resource, max_versions: int
) -> DataFrame:
    """Return the latest ``max_versions`` versions of each resource, deduplicating retried writes."""
    deduplicated = versions(landed, resource).distinct()
    ranked = get_top_versions(
        deduplicated, [resource.key], INGESTION_ORDER, max_versions, "version_rank"
    )
    data_columns = [
        name
        for name in get_silver_column_names(resource)
        if name not in INGESTION_ORDER
    ]
    return ranked.select(*data_columns, "version_rank", *INGESTION_ORDER)


def snapshot(
    landed: DataFrame, resource: Resource, as_of: date | datetime
) -> DataFrame:
    """Return a point-in-time silver snapshot. ``superseded`` flags rows redelivered after ``as_of``."""
    ingested_by_cutoff = col("_ingest_timestamp") <= timestamp_literal(as_of)
    row = struct(
        *get_silver_column_names(resource),
        col("_ingest_timestamp").alias("ingested_at"),
    )
    versions_by_id = versions(landed, resource).groupBy(resource.key)
    states = versions_by_id.agg(
        latest_value(row, INGESTION_ORDER, among=ingested_by_cutoff).alias("then"),
        bool_or(~ingested_by_cutoff).alias("superseded"),
    )
    return states.where(col("then").isNotNull()).select("then.*", "superseded")


def get_changes_since(
    landed: DataFrame, resource: Resource, since: date | datetime
) -> DataFrame:
    """Return the silver records added or changed after ``since``, with the changed column names.

    The comparison uses silver values, so redeliveries, equivalent timestamp formats and reverted
    changes are not reported.
    """
    compared_columns = sorted(
        set(get_silver_column_names(resource)) - {resource.key, "_ingest_timestamp"}
    )
    row = struct(*compared_columns)
    ingested_by_cutoff = col("_ingest_timestamp") <= timestamp_literal(since)
    versions_by_id = versions(landed, resource).groupBy(resource.key)
    states = versions_by_id.agg(
        latest_value(row, INGESTION_ORDER, among=ingested_by_cutoff).alias("old"),
        latest_value(row, INGESTION_ORDER).alias("new"),
        F.max("_ingest_timestamp").alias("ingested_at"),
    )
    old, new = col("old"), col("new")
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in compared_columns
    )
    return states.where(~old.eqNullSafe(new)).select(
        resource.key,
        when(old.isNull(), "added").otherwise("changed").alias("change_type"),
        when(old.isNotNull(), concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        "ingested_at",
    )
