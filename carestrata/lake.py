"""A data lake stored as a directory with one subdirectory per layer.

``bronze``, ``silver`` and ``gold`` are for consumers. ``quarantine``, if enabled, holds the current
versions that fail a quality check. ``state`` is internal to the daily run.
"""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aes_decrypt, aes_encrypt, coalesce, lit, size

from carestrata.bronze.ingest import decrypt_bronze
from carestrata.bronze.stored import to_landed_schema, read_bronze, withdrawn_loads
from carestrata.gold.encounters import encounter_summary
from carestrata.gold.layer import build_mart
from carestrata.gold.refresh import IncrementalSummary
from carestrata.privacy.encryption import (
    decrypt_silver_patients,
    encrypt_silver_patients,
)
from carestrata.privacy.secrets import MissingSecret, secret_column
from carestrata.quality.gate import split_failing
from carestrata.quality.suites import build_suite
from carestrata.session import run_concurrently
from carestrata.settings import ENCRYPTION_KEY
from carestrata.silver.flatten import (
    get_current_versions,
    get_silver_column_names,
    get_version_order,
)
from carestrata.sources.files import Folder
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import ENCOUNTER, PATIENT, Resource
from carestrata.sources.tables import Table
from carestrata.sources.workspace import cached


@dataclass(frozen=True)
class Lake:
    """A data lake. With a ``key``, direct identifiers are encrypted at rest and decrypted on read."""

    spark: SparkSession
    path: str
    key: bytes | None = field(default=None, repr=False)

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path).exists(name)

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.path}/{layer}/{name}", partition_by)

    def keyed(self, layer: str, resource: Resource) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{layer}/{resource.table}")

    def check_key(self) -> None:
        """Verify that the encryption key, or its absence, is unchanged since the lake's creation."""
        key_check = Table(self.spark, f"{self.path}/key_check")
        if key_check.exists() and not self.key:
            raise MissingSecret(ENCRYPTION_KEY)
        if key_check.exists():
            key_check.read().select(
                aes_decrypt("proof", secret_column(self.spark, self.key))
            ).first()
        elif self.key and self.has("bronze"):
            raise ValueError(
                f"{self.path} already holds identifiers in clear; start a new lake"
            )
        elif self.key:
            ciphertext = aes_encrypt(lit("proof"), secret_column(self.spark, self.key))
            key_check.replace(
                self.spark.range(1, numPartitions=1).select(ciphertext.alias("proof"))
            )

    @property
    def withdrawn_loads(self) -> set[date]:
        return withdrawn_loads(self.spark, f"{self.path}/bronze")

    def bronze(self, resource: Resource) -> DataFrame:
        """Read a resource's bronze rows, excluding withdrawn loads."""
        return read_bronze(self.spark, f"{self.path}/bronze", resource, self.key)

    def whole_bronze(self, resource: Resource) -> DataFrame:
        return decrypt_bronze(
            self.table("bronze", resource.table).read(), resource, self.key
        )

    def landed(self, resource: Resource) -> DataFrame:
        return to_landed_schema(self.bronze(resource), resource)

    def silver(self, resource: Resource, layer: str = "silver") -> DataFrame:
        return decrypt_silver_patients(self.keyed(layer, resource).read(), self.key)

    def _by_layer(
        self, resource: Resource, current: DataFrame, as_of: date, quarantine: bool
    ) -> dict[str, DataFrame]:
        """Split current versions into the rows to write to silver and, if enabled, quarantine."""
        layers = {"silver": current.select(get_silver_column_names(resource))}
        if quarantine:
            split = split_failing(layers["silver"], build_suite(resource, as_of))
            layers = dict(zip(("silver", "quarantine"), split))
        if self.key and resource == PATIENT:
            layers = {
                layer: encrypt_silver_patients(df, self.key)
                for layer, df in layers.items()
            }
        return layers

    def rebuild_silver(
        self, resource: Resource, as_of: date, quarantine: bool
    ) -> list[int]:
        """Rebuild a silver table from bronze. Return row counts for silver and any quarantine."""
        current = get_current_versions(self.bronze(resource), resource)
        layers = self._by_layer(resource, current, as_of, quarantine)
        if not quarantine:
            return [self.keyed("silver", resource).replace(layers["silver"])]
        with cached(current):
            if self.has("state"):
                version_state = current.select(
                    resource.key, *get_version_order(current)
                )
                self.keyed("state", resource).replace(version_state)
            return [
                self.keyed(layer, resource).replace(df) for layer, df in layers.items()
            ]

    def amend_silver(
        self, resource: Resource, ids: DataFrame, current: DataFrame, as_of: date
    ) -> list[int]:
        """Upsert the ``current`` versions of ``ids`` and delete ids that have none.

        Both DataFrames must be cached. The daily run's state is written last, so an interrupted
        run repeats this step on retry.
        """
        layers = self._by_layer(resource, current, as_of, self.has("quarantine"))

        def merge_layer(layer: str) -> int:
            table = self.keyed(layer, resource)
            df = layers[layer]
            if table.is_empty():
                return table.replace(df)
            return table.amend(
                df, removed=table.read(ids).join(df, resource.key, "left_anti")
            )

        row_counts = run_concurrently(self.spark, merge_layer, layers)
        if self.has("state"):
            deleted_ids = ids.join(
                current.select(resource.key), resource.key, "left_anti"
            )
            state = self.keyed("state", resource)
            version_state = current.select(resource.key, *get_version_order(current))
            if state.is_empty():
                state.replace(version_state)
            else:
                state.amend(version_state, removed=deleted_ids)
        return row_counts

    def running_summary(self) -> IncrementalSummary:
        return IncrementalSummary(self.spark, f"{self.path}/gold", f"{self.path}/state")

    def build_mart(self, mart: str, as_of: date) -> int:
        layer_paths = f"{self.path}/silver", f"{self.path}/gold"
        return build_mart(self.spark, *layer_paths, mart, as_of, self.key)

    def repair_mart(self, mart: str, as_of: date) -> int:
        """Reconcile a published mart with silver, skipping month partitions that already match."""
        table = self.table("gold", mart)
        if not table.exists():
            return 0
        if mart != "encounter_summary":
            return self.build_mart(mart, as_of)
        if self.has("state"):
            current = get_current_versions(self.bronze(ENCOUNTER), ENCOUNTER)
            self.running_summary().take_in(
                current, passes_checks(ENCOUNTER, as_of), afresh=True
            )
        with cached(encounter_summary(self.silver(ENCOUNTER))) as rebuilt:
            combined = rebuilt.unionByName(table.read())
            combined = combined.withColumn("avg_los_hours", F.round("avg_los_hours", 9))
            months = table.partitions_of(
                combined.groupBy(combined.columns).count().where("count = 1")
            )
            is_stale = coalesce("year_month", lit("")).isin([m or "" for m in months])
            return (
                table.replace_partitions(rebuilt.where(is_stale), months)
                if months
                else 0
            )


def passes_checks(resource: Resource, as_of: date) -> Column:
    return size(build_suite(resource, as_of).broken_rules()) == 0
