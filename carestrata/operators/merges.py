"""Incremental merges and upserts that rewrite as little data as possible.

Existing rows are first filtered to the incoming keys, whose size Spark already knows. A small
increment therefore scans the key column of a large table but doesn't shuffle it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carestrata.operators.versions import get_latest_records, filter_newer_versions
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.tables import Table
from carestrata.sources.workspace import cached, sized


def rewrite(table: Table, key: str, replaced: DataFrame, rows: DataFrame) -> int:
    """Delete the ``replaced`` rows, identified by key and partition, and insert ``rows`` in one write.

    Only partitions that contain a replaced key are rewritten, each by the tasks that read it. Rows
    for other partitions are appended as new files.
    """
    affected_partitions = table.partitions_of(replaced)
    unchanged_df = table.read(partitions=affected_partitions).join(
        replaced.select(key), key, "left_anti"
    )
    new_df = rows.hint("rebalance", *filter(None, [table.partition_by]))
    return table.replace_partitions(
        new_df.unionByName(unchanged_df), affected_partitions, arranged=True
    )


def merge_by_key(table: Table, key: str, replaced: DataFrame, rows: DataFrame) -> int:
    """Look up the partitions of the ``replaced`` keys, then apply ``rewrite``."""
    if table.is_empty():
        return table.replace(rows)
    with sized(replaced.select(key)) as keys_df:
        existing_df = table.read().join(keys_df, key, "left_semi")
        with cached(
            existing_df.select(*filter(None, (key, table.partition_by)))
        ) as matched_df:
            return rewrite(table, key, matched_df, rows)


def append_newer(table: KeyedTable, updates_df: DataFrame, order: Sequence[str]) -> int:
    """Append the latest version of each key if it is new or supersedes the stored version.

    Calls are idempotent and can be made in any order.
    """
    key = updates_df.columns[0]
    latest_df = get_latest_records(updates_df, [key], order)
    if table.is_empty():
        return table.replace(latest_df)
    with sized(latest_df):
        return table.amend(
            filter_newer_versions(latest_df, table.read(latest_df), key, order).drop(
                "replaced"
            )
        )


def upsert_newer(
    table: Table, updates_df: DataFrame, key: str, order: Sequence[str]
) -> int:
    """Like ``append_newer``, but upsert into a table whose changed partitions are re-aggregated."""
    latest_df = get_latest_records(updates_df, [key], order)
    if table.is_empty():
        return table.replace(latest_df)
    with sized(latest_df):
        existing_df = table.read().join(latest_df.select(key), key, "left_semi")
        with cached(
            filter_newer_versions(
                latest_df, existing_df, key, order, table.partition_by
            )
        ) as newer_df:
            replaced = newer_df.where(col("replaced").isNotNull()).select(
                key, "replaced.*"
            )
            return rewrite(table, key, replaced, newer_df.drop("replaced"))


def refresh_partitions(
    target: Table, source: Table, transform: Callable[[DataFrame], DataFrame]
) -> set[str | None]:
    """Rebuild the partitions of ``target`` that have changed in ``source``, and return their names.

    Both tables must have the same partitioning. The target records which source version it
    reflects, so a job that fails between the two writes catches up on the next run.
    """
    changed_partitions = source.partitions_changed_since(
        target.version().marks.get("source", 0)
    )
    rebuilt_df = transform(source.read(partitions=changed_partitions))
    target.replace_partitions(
        rebuilt_df, changed_partitions, marks={"source": source.version().number}
    )
    return changed_partitions
