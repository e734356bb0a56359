"""Idempotent loads into an append-only table of deduplicated raw lines."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from carestrata.operators.joins import join_null_safe
from carestrata.silver.flatten import content_key
from carestrata.sources.tables import Table
from carestrata.sources.workspace import sized

_LINE_KEY = ["resource_type", "content_key"]


def deliveries(lines: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the ID and lines of each batch, in arrival order."""
    for (batch_id,) in sorted(lines.select("_batch_id").distinct().collect()):
        yield batch_id, lines.where(col("_batch_id") == batch_id)


@contextmanager
def unseen(store: Table, offered: DataFrame, key: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the rows of ``offered`` whose key is not yet in ``store``.

    A semi join filters the stored keys before they can be shuffled for the anti join.
    """
    if store.is_empty():
        yield offered
        return
    with sized(offered):
        existing_keys = (
            store.read().select(*key).join(offered.select(*key), list(key), "left_semi")
        )
        yield join_null_safe(offered, existing_keys, key, "left_anti")


def insert_new_lines(store: Table, lines: DataFrame) -> int:
    """Append the lines that are not yet in ``store`` and return the number inserted.

    Lines are deduplicated by resource type and content hash, keeping the first batch and source
    file. The append is atomic, so a load can be retried at any point.
    """
    incoming = lines.select(
        col("_resource_type").alias("resource_type"),
        content_key("_raw").alias("content_key"),
        col("_batch_id").alias("batch_id"),
        col("_source_file").alias("source_file"),
        col("_raw").alias("raw"),
    )
    first_occurrence = F.min(struct("batch_id", "source_file", "raw")).alias("first")
    deduplicated = (
        incoming.groupBy(*_LINE_KEY).agg(first_occurrence).select(*_LINE_KEY, "first.*")
    )
    with unseen(store, deduplicated, _LINE_KEY) as new_lines:
        return store.append(new_lines)
