"""Merge-on-read tables with one row per key, where an update writes only the changed rows.

Each has a ``base`` table and an append-only ``changes`` log. On read, the latest change for each
key overrides its base row. This avoids shuffling the base only while the changed keys are few
enough to broadcast, so compact the table with ``fold`` when the change log grows large.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from carestrata.operators.versions import get_latest_records
from carestrata.settings import DEFAULT_TABLE_FORMAT, TABLE_FORMAT
from carestrata.sources.files import Folder
from carestrata.sources.tables import Table
from carestrata.sources.workspace import new_work_path


class KeyedTable:
    """A table keyed by its first column. Any table unique on that column can be the base."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.base = Table(spark, path, partition_by)
        self.spark, self.path = spark, self.base.path

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "KeyedTable":
        """Return a new table in the shared work folder."""
        return cls(spark, new_work_path(spark, name))

    @property
    def changes(self) -> Table:
        """The current base's change log. Replacing the base atomically starts a new log."""
        return Table(
            self.spark, f"{self.path}/changes/{self.base.version().replaced_at}"
        )

    def is_empty(self) -> bool:
        return self.base.is_empty() and self.changes.is_empty()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only for the keys in the first column of ``keys``."""
        base_df = _filter_by_keys(self.base.read(), keys)
        changes = self.changes
        if changes.is_empty():
            return base_df
        changes_df = _filter_by_keys(changes.read(), keys)
        unchanged_df = base_df.join(changes_df, base_df.columns[0], "left_anti")
        return unchanged_df.unionByName(
            _resolve_current_rows(changes_df).select(base_df.columns)
        )

    def read_recent(self) -> DataFrame:
        """Read rows upserted since the base was written, or the base if there is no change log."""
        changes = self.changes
        return (
            _resolve_current_rows(changes.read())
            if changes.exists()
            else self.base.read()
        )

    def read_changed_since(self, version: int) -> DataFrame:
        """Read rows upserted after the given version of ``changes`` (not of the base)."""
        return _resolve_current_rows(
            self.changes.read().where(col("_change") >= version)
        )

    def replace(self, rows: DataFrame) -> int:
        return self.base.replace(rows)

    def amend(self, rows: DataFrame, removed: DataFrame | None = None) -> int:
        """Upsert ``rows`` and delete ``removed`` keys in one commit. Return the upsert count."""
        self.base.create(rows.schema)
        changes = self.changes
        key = rows.columns[0]
        metrics = Observation()
        entries = rows.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.select(key, lit(True).alias("_removed"))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        entries = entries.withColumn("_change", lit(changes.version().number))
        changes.append(
            entries.observe(metrics, count_if(~col("_removed")).alias("rows"))
        )
        return metrics.get["rows"]

    def fold(self) -> None:
        """Compact the base and its change log into a new base."""
        if not self.changes.is_empty():
            self.replace(self.read())

    def discard_superseded(self) -> list[str]:
        """Run ``Table.discard_superseded`` on the base and on current and earlier change logs."""
        skipped = self.base.discard_superseded()
        current_path = self.changes.path
        for name in Folder(self.spark, self.path).names("changes"):
            changes = Table(self.spark, f"{self.path}/changes/{name}")
            skipped += changes.discard_superseded(
                everything=changes.path != current_path
            )
        return skipped


def _filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    key = df.columns[0]
    return (
        df
        if keys is None
        else df.join(keys.select(keys[0].alias(key)), key, "left_semi")
    )


def _resolve_current_rows(changes_df: DataFrame) -> DataFrame:
    latest_df = get_latest_records(changes_df, changes_df.columns[:1], ["_change"])
    return latest_df.where("NOT _removed").drop("_removed", "_change")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any table written by this library, or plain data files written by another tool."""
    if any(map(Folder(spark, path).exists, ("versions", "data"))):
        return KeyedTable(spark, path).read()
    return spark.read.load(
        path, format=spark.conf.get(TABLE_FORMAT, DEFAULT_TABLE_FORMAT)
    )
