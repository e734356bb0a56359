"""Compaction of the small files produced by frequent appends."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from carestrata.sources.tables import Table

TARGET_FILE_BYTES = 256 * 1024**2


class CompactionError(RuntimeError):
    """Raised when row counts differ after compaction. The table is left unchanged."""


class PartitionLayout(NamedTuple):
    """File count, total size and row count of a partition."""

    files: int
    size_bytes: int
    rows: int

    def files_needed(self, target_bytes: int) -> int:
        return ceil(self.size_bytes / target_bytes)


PartitionLayouts = dict[str | None, PartitionLayout]


def get_partition_layouts(table: Table) -> PartitionLayouts:
    """Return the layout of each table partition, reading only the file footers."""
    if table.is_empty():
        return {}
    partition = table.partition_name.alias("partition")
    files = (
        table.read()
        .groupBy(partition, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    totals = files.groupBy("partition").agg(
        count("*"), F.sum("file_size"), F.sum("count")
    )
    return {name: PartitionLayout(*stats) for name, *stats in totals.collect()}


def _regrouped(table: Table, partition: str | None, num_files: int) -> DataFrame:
    """Read a table partition and repartition it to one task per output file."""
    df = table.read(partitions=[partition])
    if num_files == 1:
        return df.coalesce(1)
    # Hashing the source file and block is deterministic on retry and spreads even identical rows.
    row_hash = xxhash64("_metadata.file_path", "_metadata.file_block_start", df[0])
    return df.repartitionById(num_files, pmod(row_hash, lit(num_files)).cast("int"))


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> PartitionLayouts:
    """Rewrite the partitions that have more files than the target file size requires.

    The new files replace the old ones atomically, and only if the row counts match. Returns the
    pre-compaction layout of each rewritten partition.
    """
    fragmented = {
        name: layout
        for name, layout in get_partition_layouts(table).items()
        if layout.files > layout.files_needed(target_bytes)
    }

    def read_partition(partition: str | None) -> DataFrame:
        return _regrouped(
            table, partition, fragmented[partition].files_needed(target_bytes)
        )

    def verify_row_counts(rewritten: DataFrame) -> None:
        counts = rewritten.groupBy(table.partition_name).count()
        if dict(counts.collect()) != {
            name: layout.rows for name, layout in fragmented.items()
        }:
            raise CompactionError(f"row counts of {table.path} changed in compaction")

    if fragmented:
        table.rewrite_partitions(read_partition, fragmented, verify=verify_row_counts)
    return fragmented
