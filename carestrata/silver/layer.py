"""Silver layer job: rebuild the tables from bronze and reconcile row counts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from carestrata.bronze.stored import read_bronze
from carestrata.functions.text import present
from carestrata.privacy.encryption import encrypt_silver_patients
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.silver.flatten import to_silver
from carestrata.sources.schemas import PATIENT, RESOURCES, Resource
from carestrata.sources.tables import Table

log = logging.getLogger(__name__)


class RowReconciliation(NamedTuple):
    """Bronze row counts by outcome: rejected (no ID), superseded (older or duplicate) or written."""

    table_name: str
    bronze_rows: int
    rejected_rows: int
    superseded_rows: int
    silver_rows: int


def rebuild(
    bronze: DataFrame,
    resource: Resource,
    target: Table,
    encryption_key: bytes | None = None,
) -> RowReconciliation:
    """Overwrite a silver table with the latest bronze versions.

    Patient identifiers are encrypted if ``encryption_key`` is provided.
    """
    silver = to_silver(bronze, resource)
    written_count = target.replace(
        encrypt_silver_patients(silver, encryption_key)
        if encryption_key and resource == PATIENT
        else silver
    )
    # This scans only the ID column. Metrics collected before the shuffle would double-count retries.
    bronze_count, valid_count = bronze.agg(count("*"), count(present("id"))).first()
    reconciliation = RowReconciliation(
        resource.table,
        bronze_count,
        bronze_count - valid_count,
        valid_count - written_count,
        written_count,
    )
    log.info(
        "silver %s: %d bronze rows, %d without id, %d superseded, %d written",
        *reconciliation,
    )
    return reconciliation


def run(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    encryption_key: bytes | None = None,
) -> DataFrame:
    """Rebuild all silver tables and return their row count reconciliations.

    ``bronze_dir`` is the bronze layer directory or a data directory of landed tables. Source files
    are not read, so silver can be rebuilt whenever its transformation rules change.
    """

    def rebuild_table(resource: Resource) -> RowReconciliation:
        target = Table(spark, f"{silver_dir}/{resource.table}")
        return rebuild(
            read_bronze(spark, bronze_dir, resource, encryption_key),
            resource,
            target,
            encryption_key,
        )

    count_columns_ddl = ", ".join(
        f"{name} bigint" for name in RowReconciliation._fields[1:]
    )
    reconciliations = run_concurrently(spark, rebuild_table, RESOURCES)
    return create_small_dataframe(
        spark, reconciliations, f"table_name string, {count_columns_ddl}"
    )
