"""End-to-end jobs that load a data folder's archived deliveries into a new work-folder lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from carestrata.feed import Feed
from carestrata.lake import Lake
from carestrata.plans import patient_tables
from carestrata.plans.end_to_end import LakeRun
from carestrata.plans.incremental import DailyRun, ingest_new_lines
from carestrata.plans.rollback import roll_back
from carestrata.privacy.secrets import key_for_job
from carestrata.quality.production import Gate
from carestrata.session import run_concurrently
from carestrata.settings import AS_OF
from carestrata.sources.ndjson import read_lines
from carestrata.sources.schemas import RESOURCES, Resource
from carestrata.sources.workspace import new_work_path
from carestrata.streaming.replay import Replay


def _create_lake(spark: SparkSession, key: bytes | None = None) -> Lake:
    return Lake(spark, new_work_path(spark, "lake"), key)


def _create_full_run(
    lake: Lake, data_dir: str, as_of: date, quarantine: bool
) -> LakeRun:
    source = Feed(lake.spark, data_dir).unpacked_deliveries(*RESOURCES)
    return LakeRun(source, Gate(lake, as_of), quarantine)


def end_to_end_run(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Run all layers and return each table's status and rows written (failing rows for checks)."""
    run_log = _create_full_run(
        _create_lake(spark), data_dir, as_of, quarantine=False
    ).run()
    row_count = when(col("layer") == "quality", col("failing_rows")).otherwise(
        col("row_count")
    )
    return run_log.read().select(
        "layer", "table_name", "status", row_count.alias("row_count")
    )


def end_to_end_quarantine_run(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Run all layers, quarantining invalid rows, and return the encounter mart."""
    lake = _create_lake(spark)
    _create_full_run(lake, data_dir, as_of, quarantine=True).run()
    return lake.table("gold", "encounter_summary").read()


def restart_with_run_log(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Stop a run after silver, resume it, and return its run log."""
    job = _create_full_run(_create_lake(spark), data_dir, as_of, quarantine=True)
    partial_log = job.run(stop_after="silver")
    return job.run(partial_log.run_id).read().drop("status", "failing_rows", "options")


def protected_lake_run(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, trial: bool = True
) -> DataFrame:
    """Run all layers with identifiers encrypted at ingestion, and return the demographics mart."""
    lake = _create_lake(spark, key_for_job(spark, trial))
    _create_full_run(lake, data_dir, as_of, quarantine=True).run()
    return lake.table("gold", "patient_demographics").read()


def incremental_lake_run(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Update all layers with each batch of new files, and return the encounter mart."""
    replay = Replay.of_archive(
        "deliveries", Feed(spark, data_dir).archive, in_order=True
    )
    lake = _create_lake(spark)
    job = DailyRun(replay.inbox("deliveries"), Gate(lake, as_of))
    for _ in replay:
        job.update()
    return lake.table("gold", "encounter_summary").read()


def lake_patient_tables_run(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_at: date | datetime = date(2025, 1, 4)
) -> DataFrame:
    """Ingest deliveries as the daily run does, then build and summarise the patient tables."""
    source = Feed(spark, data_dir).unpacked_deliveries(*RESOURCES)
    lake = _create_lake(spark)

    def ingest_bronze(resource: Resource) -> int:
        return ingest_new_lines(
            lake, read_lines(spark, source, resource), resource, marks={}
        )

    run_concurrently(spark, ingest_bronze, RESOURCES)
    return patient_tables.summarise_per_patient(patient_tables.build(lake, snapshot_at))


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2024, 5, 14),
    as_of: date = AS_OF
) -> DataFrame:
    """Create a lake, roll back one day's load, and return the restored or removed resources."""
    return roll_back(Feed(spark, data_dir).copied_lake(as_of), day, as_of)
