"""Patient tables that require the full version history, built from a lake's bronze layer."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from carestrata.lake import Lake
from carestrata.operators.joins import union_with_labels
from carestrata.quality import integrity
from carestrata.session import run_concurrently
from carestrata.silver import children, history, identity
from carestrata.silver.flatten import flatten, to_silver
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION, PATIENT
from carestrata.sources.tables import Table

_ROW_COUNT_COLUMNS = {
    "history": "history_rows",
    "names": "name_rows",
    "addresses": "address_rows",
    "identifiers_and_contacts": "contact_rows",
    "orphan_records": "orphan_rows",
}


def _find_orphans(lake: Lake) -> DataFrame:
    fact_dfs = {
        resource: lake.landed(resource) for resource in (OBSERVATION, ENCOUNTER)
    }
    flattened_dfs = [flatten(df, resource) for resource, df in fact_dfs.items()]
    unknown_ids = integrity.find_unknown_patient_ids(
        flattened_dfs, flatten(lake.landed(PATIENT), PATIENT)
    )
    return integrity.orphans(
        {resource: to_silver(df, resource) for resource, df in fact_dfs.items()},
        unknown_ids,
    )


def build(
    lake: Lake, snapshot_at: date | datetime, target: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite and return the seven tables in ``target`` (default: ``<lake>/patient_tables``).

    Only bronze is read, so quarantined records are included. The tables contain plaintext
    identifiers, so an encrypted lake requires a ``target`` outside the lake.
    """
    if lake.key and not target:
        raise ValueError(
            "the patient tables of a protected lake need a target outside it"
        )
    patients_df, target = lake.landed(PATIENT), target or f"{lake.path}/patient_tables"
    builders = {
        "history": lambda: history.build_scd2_history(patients_df, PATIENT),
        "names": lambda: children.names(patients_df),
        "addresses": lambda: children.addresses(patients_df),
        "identifiers_and_contacts": lambda: children.identifiers_and_contacts(
            patients_df
        ),
        "orphan_records": lambda: _find_orphans(lake),
        "identity_clusters": lambda: identity.persons(patients_df),
        "snapshot": lambda: history.snapshot(patients_df, PATIENT, snapshot_at),
    }

    def write_table(name: str) -> DataFrame:
        table = Table(lake.spark, f"{target}/{name}")
        table.replace(builders[name]())
        return table.read()

    return dict(zip(builders, run_concurrently(lake.spark, write_table, builders)))


def summarise_per_patient(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one summary row for each patient ID in any of the tables returned by ``build``."""
    counts = (
        count_if(col("origin") == table).alias(name)
        for table, name in _ROW_COUNT_COLUMNS.items()
    )
    by_patient = union_with_labels(tables, "origin").groupBy("patient_id")
    return by_patient.agg(
        *counts,
        F.max("valid_from").alias("current_since"),
        F.max("person_id").alias("person_id"),
        F.max("ingested_at").alias("snapshot_ingested_at"),
    )
