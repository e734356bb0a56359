"""Access to the input tables in a data directory."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carestrata.gold.layer import MARTS
from carestrata.lake import Lake
from carestrata.privacy.encryption import decrypt_silver_patients
from carestrata.privacy.secrets import get_encryption_key
from carestrata.session import run_concurrently, configure
from carestrata.settings import STORED_SILVER
from carestrata.silver.flatten import to_silver
from carestrata.silver.readings import standardise
from carestrata.sources.keyed import read_table
from carestrata.sources.ndjson import unpack_archive
from carestrata.sources.schemas import (
    ENCOUNTER,
    INPUT_SCHEMAS,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from carestrata.sources.workspace import new_work_path


class Feed:
    """A directory of Parquet input tables, loaded lazily.

    ``landed_<table>.parquet`` holds the current bronze data and ``export_lines.parquet`` archives
    the NDJSON deliveries. ``organizations``, ``vital_ranges`` and ``unit_conversions`` are lookup
    tables. If the directory is a lake, its bronze layer is used in place of the landed tables.
    Silver is derived from these inputs unless ``STORED_SILVER`` points to a persisted silver layer.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self.stored_silver = spark.conf.get(STORED_SILVER, None)

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def landed_in_full(self, resource: Resource) -> DataFrame:
        """Read a landed table, including columns that are not in its declared schema."""
        if self._lake:
            return self.landed(resource)
        path = f"{self.data_dir}/landed_{resource.table}.parquet"
        return self.spark.read.parquet(path, mergeSchema=True)

    def landed(self, resource: Resource) -> DataFrame:
        return (
            self._lake.landed(resource)
            if self._lake
            else self.table(f"landed_{resource.table}")
        )

    def silver(self, resource: Resource) -> DataFrame:
        if self.stored_silver:
            silver_df = read_table(self.spark, f"{self.stored_silver}/{resource.table}")
            return decrypt_silver_patients(silver_df, get_encryption_key(self.spark))
        return to_silver(self.landed(resource), resource)

    def copied_lake(self, as_of: date, marts: tuple[str, ...] = MARTS) -> Lake:
        """Copy the landed tables to a new lake in the work directory and build silver and marts."""
        lake = Lake(self.spark, new_work_path(self.spark, "lake"))

        def load_resource(resource: Resource) -> None:
            lake.table("bronze", resource.table).replace(self.landed_in_full(resource))
            lake.rebuild_silver(resource, as_of, quarantine=False)

        run_concurrently(self.spark, load_resource, RESOURCES)
        run_concurrently(self.spark, lambda mart: lake.build_mart(mart, as_of), marts)
        return lake

    def unpacked_deliveries(self, *resources: Resource) -> str:
        """Extract the resources' archived deliveries to NDJSON files and return the directory."""
        is_requested = self.archive["resource_type"].isin(
            [resource.label for resource in resources]
        )
        return unpack_archive(
            self.archive.where(is_requested), new_work_path(self.spark, "deliveries")
        )

    @cached_property
    def _lake(self) -> Lake | None:
        lake = Lake(self.spark, self.data_dir, get_encryption_key(self.spark))
        return (
            lake
            if lake.has("bronze") and not lake.has("landed_patients.parquet")
            else None
        )

    @cached_property
    def archive(self) -> DataFrame:
        return self.table("export_lines")

    @cached_property
    def patients(self) -> DataFrame:
        return self.silver(PATIENT)

    @cached_property
    def observations(self) -> DataFrame:
        return self.silver(OBSERVATION)

    @cached_property
    def encounters(self) -> DataFrame:
        return self.silver(ENCOUNTER)

    @cached_property
    def vital_ranges(self) -> DataFrame:
        return self.table("vital_ranges")

    @cached_property
    def readings(self) -> DataFrame:
        return standardise(
            self.observations, self.table("unit_conversions"), self.vital_ranges
        )
