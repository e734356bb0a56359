"""Gold layer job that builds the two persisted marts from stored silver tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.gold.demographics import patient_demographics
from carestrata.gold.encounters import encounter_summary
from carestrata.privacy.encryption import decrypt_silver_patients
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.sources.keyed import read_table
from carestrata.sources.tables import Table

MARTS = ("encounter_summary", "patient_demographics")


def build_mart(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    mart: str,
    as_of: date,
    encryption_key: bytes | None = None,
) -> int:
    """Overwrite one of the ``MARTS`` and return its row count."""
    if mart == "encounter_summary":
        summary = encounter_summary(read_table(spark, f"{silver_path}/encounters"))
        return Table(spark, f"{gold_path}/{mart}", "year_month").replace(summary)
    if mart == "patient_demographics":
        patients = decrypt_silver_patients(
            read_table(spark, f"{silver_path}/patients"), encryption_key
        )
        return Table(spark, f"{gold_path}/{mart}").replace(
            patient_demographics(patients, as_of)
        )
    raise ValueError(f"unknown mart {mart}")


def run(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    as_of: date,
    encryption_key: bytes | None = None,
) -> DataFrame:
    """Overwrite all marts and return their row counts."""
    row_counts = run_concurrently(
        spark,
        lambda mart: build_mart(
            spark, silver_path, gold_path, mart, as_of, encryption_key
        ),
        MARTS,
    )
    return create_small_dataframe(
        spark, zip(MARTS, row_counts), "table_name string, row_count bigint"
    )
