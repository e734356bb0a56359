"""Master patient index: one golden record per person, and fact tables keyed by master ID."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from carestrata.operators.graphs import connected_components
from carestrata.operators.versions import latest_value
from carestrata.session import run_concurrently
from carestrata.silver.flatten import INGESTION_ORDER, get_current_versions
from carestrata.silver.identity import (
    build_shared_identifier_edges,
    resolve_merge_survivors,
)
from carestrata.sources.schemas import PATIENT, Resource
from carestrata.sources.tables import Table
from carestrata.sources.workspace import materialise

_FIELD_SURVIVORSHIP_COLUMNS = ("first_name", "last_name", "gender", "birth_date", "mrn")
_ADDRESS_COLUMNS = ("city", "state", "postal_code")


def _assign_master_ids(landed: DataFrame) -> DataFrame:
    """Assign each current patient a ``master_id``: the lowest ID linked by identifiers or merges."""
    survivors = materialise(resolve_merge_survivors(landed), "survivors")
    edges = build_shared_identifier_edges(landed).union(
        survivors.select("patient_id", "survivor_id").dropna()
    )
    master_ids = connected_components(edges).toDF("patient_id", "master_id")
    is_active = (col("outcome") == "active").alias("is_active")
    return (
        get_current_versions(landed, PATIENT)
        .join(survivors.select("patient_id", is_active), "patient_id")
        .join(master_ids, "patient_id", "left")
        .withColumn("master_id", coalesce("master_id", "patient_id"))
    )


def _build_golden_records(records: DataFrame) -> DataFrame:
    """Build one record per person from non-null values, preferring active records, then the latest.

    All address fields come from the same record to avoid mixing different addresses.
    """
    priority_order = ["is_active", *INGESTION_ORDER]
    fields = (
        latest_value(name, priority_order, among=col(name).isNotNull()).alias(name)
        for name in _FIELD_SURVIVORSHIP_COLUMNS
    )
    address = latest_value(
        struct(*_ADDRESS_COLUMNS),
        priority_order,
        among=coalesce(*_ADDRESS_COLUMNS).isNotNull(),
    )
    return records.groupBy("master_id").agg(
        F.count("*").alias("record_count"),
        *fields,
        *(address[name].alias(name) for name in _ADDRESS_COLUMNS),
        (~F.min("birth_date").eqNullSafe(F.max("birth_date"))).alias(
            "birth_date_conflict"
        ),
    )


def publish(
    landed: DataFrame, facts: Mapping[Resource, DataFrame], output_dir: str
) -> DataFrame:
    """Write the ``crosswalk`` table, the silver facts with ``master_id``, and the ``persons`` table.

    Return the stored ``persons`` table, which includes each person's fact counts by resource type.
    """
    spark = landed.sparkSession
    records = materialise(_assign_master_ids(landed), "person-records")

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{output_dir}/{name}")
        table.replace(df)
        return table.read()

    def write_and_count_facts(resource: Resource) -> DataFrame:
        rekeyed = write_and_reload(
            resource.table, facts[resource].join(crosswalk, "patient_id", "left")
        )
        count = F.count("*").alias(f"{resource.label.lower()}_count")
        return rekeyed.groupBy("master_id").agg(count)

    crosswalk = write_and_reload("crosswalk", records.select("patient_id", "master_id"))
    persons = _build_golden_records(records)
    for counts in run_concurrently(spark, write_and_count_facts, facts):
        persons = persons.join(counts, "master_id", "left").fillna(
            0, counts.columns[1:]
        )
    return write_and_reload("persons", persons)
