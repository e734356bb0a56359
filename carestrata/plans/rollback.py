"""Rollback of a faulty load from silver and gold. Bronze rows are retained."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from carestrata.bronze.stored import load_date, withdraw_load, exclude_loads
from carestrata.gold.layer import MARTS
from carestrata.lake import Lake
from carestrata.operators.joins import union_with_labels
from carestrata.operators.versions import latest_value
from carestrata.plans.run_log import WRITTEN, Outcome, RunLog
from carestrata.silver.flatten import (
    flatten,
    get_silver_column_names,
    get_version_order,
)
from carestrata.sources.schemas import RESOURCES_BY_TABLE, Resource
from carestrata.sources.workspace import sized


def _describe_changes(changes_df: DataFrame, resource: Resource) -> DataFrame:
    old, new = col("old"), col("new")
    compare_cols = sorted(
        set(get_silver_column_names(resource)) - {"_ingest_timestamp"}
    )
    changed_cols = (
        when(~old[name].eqNullSafe(new[name]), name) for name in compare_cols
    )
    has_row_id = "_row_id" in changes_df.schema["new"].dataType.names
    return changes_df.select(
        col(resource.key).alias("resource_id"),
        when(new.isNull(), "removed").otherwise("restored").alias("action"),
        (new["_row_id"] if has_row_id else lit(None).cast("bigint")).alias(
            "restored_row_id"
        ),
        new["_batch_id"].alias("restored_batch_id"),
        when(new.isNotNull(), concat_ws(",", *changed_cols)).alias("changed_columns"),
    )


def _restore_silver_rows(
    lake: Lake, resource: Resource, day: date, as_of: date
) -> Outcome:
    """Revert the silver rows that came from the load, shuffling only versions of affected IDs."""
    bronze_df = exclude_loads(lake.whole_bronze(resource), lake.withdrawn_loads - {day})
    versions_df = flatten(bronze_df, resource, "_batch_id")
    row = struct(versions_df.columns)
    order_by = get_version_order(versions_df)
    in_load = load_date(versions_df) == day
    with sized(versions_df.where(in_load).select(resource.key)) as affected_ids_df:
        by_id = versions_df.join(affected_ids_df, resource.key, "left_semi").groupBy(
            resource.key
        )
        changes_df = by_id.agg(
            latest_value(row, order_by).alias("old"),
            latest_value(row, order_by, among=~in_load).alias("new"),
            latest_value(in_load, order_by).alias("is_withdrawn"),
        ).where("is_withdrawn")
        with sized(changes_df):
            lake.table(f"rollbacks/{day}", resource.table).replace(
                _describe_changes(changes_df, resource)
            )
            restored_df = changes_df.where(col("new").isNotNull()).select("new.*")
            return Outcome(
                WRITTEN, *lake.amend_silver(resource, changes_df, restored_df, as_of)
            )


def roll_back(lake: Lake, day: date, as_of: date) -> DataFrame:
    """Roll back one UTC day's load and return the resources whose latest version came from it.

    Each is restored to its latest remaining version, or removed if it has none. Later replays also
    exclude the load. The call is idempotent, and repeating it completes an interrupted rollback.
    """
    withdraw_load(lake.spark, f"{lake.path}/bronze", day)
    run_log = RunLog(lake.spark, f"{lake.path}/run_log", f"rollback-{day}")
    run_log.layer(
        "silver",
        RESOURCES_BY_TABLE,
        lambda table: _restore_silver_rows(lake, RESOURCES_BY_TABLE[table], day, as_of),
    )
    run_log.layer(
        "gold", MARTS, lambda mart: Outcome(WRITTEN, lake.repair_mart(mart, as_of))
    )
    return union_with_labels(
        {
            name: lake.table(f"rollbacks/{day}", name).read()
            for name in RESOURCES_BY_TABLE
        }
    )
