"""Apply patient erasure requests to every layer of a stored lake."""

from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if

from carestrata.bronze.ingest import to_bronze
from carestrata.gold.encounters import SUMMARY_GROUP_KEYS
from carestrata.lake import Lake
from carestrata.operators.joins import join_null_safe, union_with_labels
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.silver.flatten import get_current_versions, flatten, silver_column
from carestrata.sources.files import Folder
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import PATIENT, RESOURCES, Resource
from carestrata.sources.workspace import sized, materialise

# The grouping keys and count column of each mart.
_MART_GROUPS = {
    "encounter_summary": (SUMMARY_GROUP_KEYS, "encounter_count"),
    "patient_demographics": (("age_band", "gender", "state"), "patient_count"),
}
_ERASURE_REPORT_SCHEMA = (
    "layer string, table_name string, rows_before bigint, rows_removed bigint, "
    "rows_changed bigint, rows_after bigint"
)


class ErasureError(RuntimeError):
    """Raised when a patient who requested erasure is still present in a stored table."""


class ErasureResult(NamedTuple):
    """Row counts per table before and after erasure, and superseded folders from other runs.

    Those folders still contain erased rows. The erasure is complete once they are deleted.
    """

    account: DataFrame
    folders_to_expire: list[str]


def _mark_bronze_for_erasure(
    lake: Lake, resource: Resource, patient_ids_df: DataFrame
) -> DataFrame:
    """Return all bronze rows, tagging those to erase with the requester's ID in ``_erased_for``."""
    current_df = get_current_versions(lake.bronze(resource), resource)
    matched_df = current_df.join(patient_ids_df, "patient_id", "left_semi")
    matched_df = materialise(
        matched_df.select(resource.key, "patient_id").toDF("_their_id", "_owner"),
        "erased",
    )
    patient_id = silver_column(resource, "patient_id")
    return (
        lake.whole_bronze(resource)
        .join(patient_ids_df.toDF("_named"), patient_id == col("_named"), "left")
        .join(
            matched_df,
            silver_column(resource, resource.key) == col("_their_id"),
            "left",
        )
        .withColumn("_erased_for", coalesce("_named", "_owner"))
        .drop("_named", "_their_id", "_owner")
    )


def _build_erasure_receipts(
    lake: Lake, requests_df: DataFrame, marked_dfs: dict[Resource, DataFrame]
) -> DataFrame:
    """Return each request with its patient's row count per table, omitting the patient ID."""
    tables = {
        f"bronze_{r.table}": df.select("_erased_for") for r, df in marked_dfs.items()
    }
    tables |= {
        f"silver_{r.table}": lake.silver(r).select("patient_id") for r in marked_dfs
    }
    patient_refs_df = union_with_labels(
        {name: df.toDF("patient_id") for name, df in tables.items()}
    )
    counts = (count_if(col("table_name") == name).alias(name) for name in tables)
    receipts_df = requests_df.join(
        patient_refs_df.groupBy("patient_id").agg(*counts), "patient_id", "left"
    )
    return receipts_df.select("request_id", "requested_at", *tables).fillna(
        0, list(tables)
    )


def _erase_resource(
    lake: Lake, resource: Resource, marked_df: DataFrame, as_of: date
) -> list[tuple]:
    bronze_table = lake.table("bronze", resource.table)
    counts_before = bronze_table.read().count(), lake.silver(resource).count()
    retained_df = marked_df.where(col("_erased_for").isNull()).drop("_erased_for")
    if lake.key:
        retained_df = to_bronze(retained_df, resource, lake.key).select(
            bronze_table.schema.names
        )
    counts_after = (
        bronze_table.replace(retained_df),
        lake.rebuild_silver(resource, as_of, lake.has("quarantine"))[0],
    )
    counts = zip(("bronze", "silver"), counts_before, counts_after)
    return [
        (layer, resource.table, before, before - after, 0, after)
        for layer, before, after in counts
    ]


def _correct_mart(lake: Lake, mart: str, as_of: date) -> tuple:
    table, (group_keys, count_col) = lake.table("gold", mart), _MART_GROUPS[mart]
    if not table.exists():
        return "gold", mart, 0, 0, 0, 0
    previous_df = table.read().select(*group_keys, col(count_col).alias("old_size"))
    lake.repair_mart(mart, as_of)
    joined_df = join_null_safe(table.read(), previous_df, group_keys, "left")
    rows_changed, rows_after = joined_df.agg(
        count_if(col(count_col) != col("old_size")), count("*")
    ).first()
    rows_before = previous_df.count()
    return "gold", mart, rows_before, rows_before - rows_after, rows_changed, rows_after


def _verify_erasure(lake: Lake, patient_ids_df: DataFrame) -> None:
    tables = {f"bronze/{r.table}": flatten(lake.whole_bronze(r), r) for r in RESOURCES}
    for layer in filter(lake.has, ("silver", "quarantine")):
        tables |= {f"{layer}/{r.table}": lake.keyed(layer, r).read() for r in RESOURCES}
    patient_refs_df = union_with_labels(
        {name: df.select("patient_id") for name, df in tables.items()}
    )
    if (
        remaining_row := patient_refs_df.join(patient_ids_df, "patient_id", "left_semi")
        .select("table_name")
        .first()
    ):
        raise ErasureError(f"a listed patient is still in {remaining_row.table_name}")


def erase(
    lake: Lake, requests_df: DataFrame, as_of: date, run_id: str | None = None
) -> ErasureResult:
    """Process the erasures in ``requests_df`` (``request_id``, ``patient_id``, ``requested_at``).

    Deletes every bronze row that references a requesting patient, and all versions of a resource
    whose latest version does. Silver and gold are updated to match the remaining data. Merge links
    are not followed, and malformed lines match no patient. Receipts are written to
    ``erasures/<run_id>`` before any data changes, so an interrupted erasure can be resumed by
    calling this again with the same ID.
    """
    spark = lake.spark
    folder = Folder(lake.spark, lake.path)
    rollback_layers = [f"rollbacks/{day}" for day in folder.names("rollbacks")]
    with sized(requests_df.select("patient_id").dropna().distinct()) as patient_ids_df:
        marked_dfs = run_concurrently(
            spark,
            lambda r: _mark_bronze_for_erasure(lake, r, patient_ids_df),
            RESOURCES,
        )
        marked_dfs = dict(zip(RESOURCES, marked_dfs))
        receipts_table = lake.table("erasures", run_id or uuid4().hex)
        if not receipts_table.exists():
            receipts_table.replace(
                _build_erasure_receipts(lake, requests_df, marked_dfs)
            )
        resource_stats = run_concurrently(
            spark, lambda r: _erase_resource(lake, r, marked_dfs[r], as_of), marked_dfs
        )
        mart_stats = run_concurrently(
            spark, lambda mart: _correct_mart(lake, mart, as_of), _MART_GROUPS
        )
        for rollback_table in (
            lake.table(layer, PATIENT.table) for layer in rollback_layers
        ):
            retained_df = rollback_table.read().join(
                patient_ids_df.toDF("resource_id"), "resource_id", "left_anti"
            )
            rollback_table.replace(retained_df)
        _verify_erasure(lake, patient_ids_df)

    folders_to_expire = [
        superseded
        for layer in (
            "bronze",
            "silver",
            "quarantine",
            "state",
            "gold",
            *rollback_layers,
        )
        for name in folder.names(layer)
        for superseded in KeyedTable(
            spark, f"{lake.path}/{layer}/{name}"
        ).discard_superseded()
    ]
    report_rows = [*(row for stats in resource_stats for row in stats), *mart_stats]
    return ErasureResult(
        create_small_dataframe(spark, report_rows, _ERASURE_REPORT_SCHEMA),
        folders_to_expire,
    )
